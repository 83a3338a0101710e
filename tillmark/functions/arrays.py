"""Column helpers for array literals, constant lookup tables and sparse vectors."""

import json
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding the per-element JVM calls that `lit` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_values(tables: Sequence[dict[int, int]], keys: Column) -> Column:
    """Look up each element of `keys` in the table at the same index, returning null for missing keys.

    Spark scans map literals linearly, so each table is split into small buckets by the low bits of its keys.
    """
    mask = 2 ** max(map(len, tables)).bit_length() - 1
    buckets = [[{} for _ in range(mask + 1)] for _ in tables]
    for table, table_buckets in zip(tables, buckets):
        for key, value in table.items():
            table_buckets[key & mask][key] = value
    bucketed_tables = array_literal(buckets, "array<map<string,int>>").cast(
        "array<array<map<bigint,int>>>"
    )
    return F.zip_with(
        bucketed_tables,
        keys,
        lambda maps, key: F.try_element_at(maps[key.bitwiseAND(mask)], key),
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector of length `size` from ascending `indices` and their `values`.

    Spark cannot cast a struct to `VectorUDT`, so the struct goes through an identity Arrow UDF with that return type.
    """
    fields = {
        "type": F.lit(0).cast("tinyint"),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    as_vector = F.arrow_udf(lambda structs: structs, VectorUDT())
    return as_vector(F.struct(*(field.alias(name) for name, field in fields.items())))
