"""Exact-size random splits, folds and resamples that are deterministic regardless of input partitioning."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.draws import random_bits, random_index
from tillmark.operators.ordering import with_row_number
from tillmark.settings import NUM_FOLDS, SEED, TEST_FRACTION

_BITS_PER_PASS = 11
_DRAWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class _Cut:
    """A partially resolved cut point in a stratum, located after the `skip` lowest draws with bit prefix `prefix`."""

    stratum: int
    prefix: int
    skip: int

    def narrowed(self, histogram: Sequence[tuple[int, int]]) -> "_Cut":
        """Return this cut point refined to one bucket of an ascending (prefix, count) histogram."""
        skip = self.skip
        for prefix, count in histogram:
            if skip < count:
                return replace(self, prefix=prefix, skip=skip)
            skip -= count
        return replace(self, prefix=histogram[-1][0] + 1, skip=0)


def _histograms(draws: DataFrame, shift: int) -> dict[int, list[tuple[int, int]]]:
    """Count each stratum's draws by the prefix that remains after a right shift of `shift` bits."""
    histograms = defaultdict(list)
    for stratum, prefix, count in sorted(
        draws.groupBy("stratum", F.shiftright("draw", shift)).count().collect()
    ):
        histograms[stratum].append((prefix, count))
    return histograms


def _find_split_thresholds(
    draws: DataFrame, shares: Sequence[Fraction]
) -> list[tuple[int, int]]:
    """Return (stratum, threshold) pairs with exactly ceil(share * n) of the stratum's n distinct draws below each.

    Uses radix selection: each pass counts draws by their next bits, only in buckets with an unresolved cut point,
    and collects at most 2 ** `_BITS_PER_PASS` counts per cut point. The rows are neither sorted nor shuffled.
    """
    shift = 64 - _BITS_PER_PASS
    cuts = [
        _Cut(
            stratum, 0, math.ceil(share * sum(count for _, count in histogram))
        ).narrowed(histogram)
        for stratum, histogram in _histograms(draws, shift).items()
        for share in shares
    ]
    thresholds = []
    while True:
        thresholds += [
            (cut.stratum, min(cut.prefix << shift, 2**63 - 1))
            for cut in cuts
            if cut.skip == 0
        ]
        cuts = [cut for cut in cuts if cut.skip]
        if not cuts:
            return thresholds
        if shift == 0:
            raise ValueError("rows can only be split by a key that is unique")
        bucket_filters = [
            (F.col("stratum") == cut.stratum)
            & (F.shiftright("draw", shift) == cut.prefix)
            for cut in cuts
        ]
        step = min(shift, _BITS_PER_PASS)
        shift -= step
        histograms = _histograms(draws.where(reduce(or_, bucket_filters)), shift)
        cuts = [
            cut.narrowed(
                [
                    bucket
                    for bucket in histograms[cut.stratum]
                    if bucket[0] >> step == cut.prefix
                ]
            )
            for cut in cuts
        ]


def _assign_random_split(
    rows: DataFrame, draw: Column, shares: Sequence[Fraction], stratum: Column
) -> Column:
    """Return each row's split index within its stratum, with cut points at `shares`; null if the stratum is null."""
    draws = rows.select(stratum.alias("stratum"), draw.alias("draw")).dropna()
    indicators = [
        ((stratum == value) & (draw >= threshold)).cast("int")
        for value, threshold in _find_split_thresholds(draws, shares)
    ]
    return F.when(stratum.isNotNull(), sum(indicators, F.lit(0)))


def holdout_condition(
    rows: DataFrame,
    key: str = "row_id",
    share: float = TEST_FRACTION,
    seed: int = SEED,
    stream: str = "holdout",
) -> Column:
    """Return a predicate on the unique bigint `key` that randomly selects exactly ceil(share * n) of the n rows.

    It depends only on the key, so it can also split other tables with that key, without a join.
    """
    return (
        _assign_random_split(
            rows,
            random_bits(F.col(key), stream, seed),
            [Fraction(str(share))],
            F.lit(0),
        )
        == 0
    )


def assign_random_fold(
    rows: DataFrame,
    stratum: Column | None = None,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> Column:
    """Return each row's fold number. Fold sizes differ by at most 1 per `stratum`, which must be low-cardinality."""
    shares = [Fraction(fold, num_folds) for fold in range(1, num_folds)]
    if stratum is None:
        return _assign_random_split(
            rows, random_bits(F.col("row_id"), "fold", seed), shares, F.lit(0)
        )
    return _assign_random_split(
        rows, random_bits(F.col("row_id"), "stratified fold", seed), shares, stratum
    )


def draw_with_replacement(
    population: DataFrame, population_size: int, num_draws: int, stream: str, seed: int
) -> DataFrame:
    """Sample `num_draws` rows uniformly with replacement, numbered from 0 in `draw_no`.

    `population` must have a consecutive `position` column from 0 to `population_size` - 1.
    """
    spark = population.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_draws // _DRAWS_PER_TASK
    )
    draws = spark.range(0, num_draws, 1, num_partitions).toDF("draw_no")
    draws = draws.withColumn(
        "position",
        random_index(F.col("draw_no"), max(population_size, 1), stream, seed),
    )
    return draws.join(population, "position").drop("position")


def resample(rows: DataFrame, num_draws: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `num_draws` rows with replacement; `DataFrame.sample` only gives an approximate size."""
    population = with_row_number(rows, ["row_id"], "position")
    return draw_with_replacement(
        population, population.count(), num_draws, "resample", seed
    )


def count_rows_by_class(rows: DataFrame) -> tuple[int, int]:
    """Return the row counts for churn labels 0 and 1."""
    return tuple(
        rows.agg(
            F.count_if(F.col("churn") == 0), F.count_if(F.col("churn") == 1)
        ).first()
    )
