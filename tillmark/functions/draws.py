"""Deterministic pseudorandom values generated by hashing a key.

Unlike `rand()`, they do not depend on partitioning or row order, so reruns and task retries produce the same values.
Values from different `stream` names are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def random_bits(key: Column, stream: str, seed: int) -> Column:
    """Return 64 pseudorandom bits. Hashing a bigint is one-to-one, so distinct keys never collide."""
    return F.xxhash64(F.lit(f"{stream}:{seed}"), key.cast("bigint"))


def random_index(key: Column, size: int, stream: str, seed: int) -> Column:
    """Return a uniformly distributed integer in [0, `size`)."""
    return F.pmod(random_bits(key, stream, seed), F.lit(size))


def random_fraction(key: Column, stream: str, seed: int) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(
        random_bits(key, stream, seed), 64 - _FRACTION_BITS
    ) / float(2**_FRACTION_BITS)
