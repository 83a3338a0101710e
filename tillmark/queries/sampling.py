"""Queries for train/test splits, cross-validation folds, resampling and class balancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.purchase import has_churn_label
from tillmark.operators.features import usable_for_churn
from tillmark.operators.neighbours import approximate_neighbours, nearest_neighbours
from tillmark.operators.oversampling import balanced_rows, minority_points
from tillmark.operators.sampling import (
    count_rows_by_class,
    holdout_condition,
    assign_random_fold,
    resample,
)
from tillmark.queries.common import build_history_features, read_raw_purchases
from tillmark.session import scratch_folder
from tillmark.sources.versions import write_parquet


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of the purchases, with exactly 30% in the test set."""
    purchases = read_raw_purchases(spark, data_dir)
    return purchases.select(
        "row_id", "customer_id", holdout_condition(purchases).alias("is_test")
    )


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign three evenly sized random folds: churn-stratified for the classifier, unstratified for the regressor."""
    purchases = read_raw_purchases(spark, data_dir)
    churn_fold = assign_random_fold(
        purchases, F.when(has_churn_label(), F.col("churn"))
    )
    return purchases.select(
        "row_id",
        "churn",
        churn_fold.alias("churn_fold"),
        assign_random_fold(purchases).alias("clv_fold"),
    )


def bootstrap_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample purchases with replacement to match the size of a balanced training set."""
    purchases = read_raw_purchases(spark, data_dir)
    return resample(
        purchases.select("row_id", "customer_id"),
        2 * max(count_rows_by_class(purchases)),
    )


def _build_churn_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    features, encoding = build_history_features(spark, data_dir)
    return encoding.encode(features.where(usable_for_churn()))


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each purchase in the minority churn class."""
    return nearest_neighbours(minority_points(_build_churn_vectors(spark, data_dir)))


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each purchase in the minority churn class, at a fixed cost each."""
    return approximate_neighbours(
        minority_points(_build_churn_vectors(spark, data_dir))
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the usable purchases by churn with SMOTE, write them to Parquet, and return the synthetic samples."""
    balanced_df = write_parquet(
        balanced_rows(_build_churn_vectors(spark, data_dir)),
        scratch_folder(spark, "balanced"),
    )
    return balanced_df.where("is_synthetic").select(
        "sample_no",
        "churn",
        "base_row_id",
        "neighbour_row_id",
        "gap",
        "slots",
        "slot_values",
    )
