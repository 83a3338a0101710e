"""Splits, folds and resamples have exact sizes and are independent of partitioning and row order."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_frames
from tillmark.operators.sampling import holdout_condition, assign_random_fold, resample


def ids(spark, num_rows: int, num_partitions: int = 3):
    return spark.range(0, num_rows, 1, num_partitions).toDF("row_id")


@pytest.mark.parametrize("count", [0, 1, 2, 10, 11, 3_000_001])
def test_holdout_has_exact_size(spark, count):
    df = ids(spark, count)
    assert df.where(holdout_condition(df)).count() == math.ceil(3 * count / 10)


@pytest.mark.parametrize(("share", "expected"), [(0, 0), (0.07, 7), (1, 100)])
def test_holdout_fraction_is_treated_as_exact_decimal(spark, share, expected):
    df = ids(spark, 100)
    assert df.where(holdout_condition(df, share=share)).count() == expected


def test_holdout_depends_only_on_seed(spark):
    def collect_holdout(df, **options):
        return set(df.where(holdout_condition(df, **options)).collect())

    df = ids(spark, 1000)
    assert collect_holdout(df) == collect_holdout(
        ids(spark, 1000, 11).orderBy(F.desc("row_id"))
    )
    assert 50 < len(collect_holdout(df) & collect_holdout(df, seed=7)) < 130


def test_holdout_rejects_non_unique_key(spark):
    with pytest.raises(ValueError, match="unique"):
        holdout_condition(ids(spark, 10).withColumn("row_id", F.lit(1)))


def test_folds_are_balanced_within_each_stratum(spark):
    df = ids(spark, 100_003).withColumn(
        "churn", F.expr("case when row_id < 2 then 1 when row_id > 9 then 0 end")
    )
    folds_df = df.withColumn("fold", assign_random_fold(df, F.col("churn")))
    fold_sizes = {
        (churn, fold): count
        for churn, fold, count in folds_df.groupBy("churn", "fold").count().collect()
    }
    assert fold_sizes == {
        (None, None): 8,
        (1, 0): 1,
        (1, 1): 1,
        (0, 0): 33_331,
        (0, 1): 33_331,
        (0, 2): 33_331,
    }


def test_resample_is_exact_and_deterministic(spark):
    sampled_df = resample(ids(spark, 20), 500)
    assert (
        sampled_df.count() == 500
        and sampled_df.select("row_id").distinct().count() == 20
    )
    assert_same_frames(
        resample(ids(spark, 20, 7).orderBy(F.desc("row_id")), 500), sampled_df
    )
