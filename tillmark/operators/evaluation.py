"""Model evaluation metrics and reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.purchase import UNKNOWN, age_group
from tillmark.functions.targets import exceeds_cap, residual, from_log_scale
from tillmark.functions.text import format_two_decimals
from tillmark.operators.ordering import with_quantile_bands
from tillmark.settings import NUM_FOLDS, MAX_CLV

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")

# Churn confusion matrix cells, as (actual, predicted) class pairs.
_OUTCOMES = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.zeroifnull(F.try_divide(numerator, denominator))


def accuracy(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg((actual == predicted).cast("double"))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for 1 - MSE / variance of the actual values; null if they are constant."""
    r2 = 1 - F.try_divide(F.avg(F.pow(actual - predicted, 2)), F.var_pop(actual))
    return F.when(F.min(actual) < F.max(actual), r2)


def mean_squared_error() -> Column:
    """Aggregate: the mean squared residual of lifetime value, in money."""
    return F.avg(F.pow(residual(), 2)).alias("mse")


def classification_report(scores: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per churn class, plus accuracy and macro and weighted averages."""
    actual = F.col("actual_churn")
    predicted = F.col("predicted_churn")
    count = F.col("count")
    confusion = scores.groupBy(actual, predicted).count().dropna()
    exploded_df = confusion.select(
        "*", F.posexplode(F.array(actual, predicted)).alias("is_predicted", "label")
    )
    tp = F.sum(F.when(actual == predicted, count * F.col("is_predicted")))
    predicted_count = F.sum(count * F.col("is_predicted"))
    support = F.sum(count) - predicted_count
    per_class = exploded_df.groupBy(
        F.col("label").cast("string").alias("report_row")
    ).agg(
        safe_divide(tp, predicted_count).alias("precision_score"),
        safe_divide(tp, support).alias("recall_score"),
        safe_divide(2 * tp, predicted_count + support).alias("f1_score"),
        support.alias("support"),
    )

    total = F.sum("support")
    weighted = {
        metric: F.try_divide(F.sum(F.col(metric) * F.col("support")), total)
        for metric in _METRIC_COLUMNS
    }
    null_metric = F.lit(None).cast("double")
    summaries = {
        "accuracy": [null_metric, null_metric, weighted["recall_score"]],
        "macro avg": [F.avg(metric) for metric in _METRIC_COLUMNS],
        "weighted avg": weighted.values(),
    }
    summary_rows = F.array(
        *(F.struct(F.lit(name), *values, total) for name, values in summaries.items())
    )
    return per_class.unionByName(
        per_class.agg(F.inline(summary_rows))
        .toDF(*per_class.columns)
        .dropna(subset="support")
    )


def inverse_transform_clv(clv_scores: DataFrame, max_clv: float = MAX_CLV) -> DataFrame:
    """Replace `predicted_log_clv` with the capped `predicted_clv`, a `was_capped` flag and the `residual`."""
    log_value = F.col("predicted_log_clv")
    clv_cols = {
        "predicted_clv": from_log_scale(log_value, max_clv),
        "was_capped": exceeds_cap(log_value, max_clv),
    }
    return (
        clv_scores.withColumns(clv_cols)
        .drop("predicted_log_clv")
        .select("*", residual())
    )


def error_report(predictions: DataFrame) -> DataFrame:
    """One row for lifetime value predictions in money: rows used, skipped and capped, and the mean squared error."""
    has_residual = residual().isNotNull()
    return predictions.agg(
        F.count_if(has_residual).alias("row_count"),
        F.count_if(~has_residual).alias("skipped_rows"),
        F.count_if(has_residual & F.col("was_capped")).alias("capped_rows"),
        mean_squared_error(),
        format_two_decimals(mean_squared_error()).alias("mse_text"),
    )


def calibration(predictions: DataFrame) -> DataFrame:
    """Residuals by exact decile of predicted lifetime value. Equal predictions share a decile."""
    valid_df = predictions.dropna(subset=["actual_clv", "predicted_clv"])
    return (
        with_quantile_bands(valid_df, {"decile": F.col("predicted_clv")}, 10)
        .groupBy("decile")
        .agg(
            F.count("*").alias("row_count"),
            F.min("predicted_clv").alias("min_predicted"),
            F.max("predicted_clv").alias("max_predicted"),
            F.avg("predicted_clv").alias("mean_predicted"),
            F.avg("actual_clv").alias("mean_actual"),
            F.avg(residual()).alias("mean_residual"),
            mean_squared_error(),
        )
    )


def quality_by_segment(churn_scores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the churn confusion matrix, precision, recall and accuracy by each purchase's age group and gender."""
    actual = F.col("actual_churn")
    predicted = F.col("predicted_churn")
    per_purchase = (
        churn_scores.where(actual.isin(0, 1) & predicted.isin(0, 1))
        .groupBy("row_id")
        .agg(
            *(
                F.count_if((actual == a) & (predicted == p)).alias(name)
                for name, (a, p) in _OUTCOMES.items()
            )
        )
    )
    segments = (
        per_purchase.join(purchases, "row_id")
        .groupBy(
            age_group(F.col("customer_age")),
            F.coalesce("gender", F.lit(UNKNOWN)).alias("gender"),
        )
        .agg(*(F.sum(name).alias(name) for name in _OUTCOMES))
    )
    tp, fp, fn, tn = map(F.col, _OUTCOMES)
    return segments.withColumns(
        {
            "precision_score": safe_divide(tp, tp + fp),
            "recall_score": safe_divide(tp, tp + fn),
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        }
    )


def rank_trials(
    trials: DataFrame, predictions: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Rank tuning trials by out-of-fold accuracy or R-squared, and flag the best trial for each model type.

    Trials with fewer than `num_folds` scored folds get a null score and rank.
    """
    actual = F.col("actual")
    predicted = F.col("predicted")
    per_fold = (
        predictions.dropna(subset="predicted")
        .dropDuplicates(["trial_id", "fold", "row_id"])
        .groupBy("trial_id", "fold")
        .agg(
            accuracy(actual, predicted).alias("accuracy"),
            r_squared(actual, predicted).alias("r_squared"),
        )
    )
    score = F.when(F.col("model_type") == "classifier", F.col("accuracy")).otherwise(
        F.col("r_squared")
    )
    trial_scores = (
        trials.join(per_fold, "trial_id", "left")
        .groupBy(*trials.columns)
        .agg(
            F.count(score).cast("int").alias("folds_scored"),
            F.when(F.count(score) >= num_folds, F.avg(score)).alias("mean_score"),
        )
    )
    model_window = Window.partitionBy("model_type")
    score_desc = F.round("mean_score", 9).desc()
    has_score = F.isnotnull("mean_score")
    return trial_scores.withColumns(
        {
            "score_rank": F.when(
                has_score, F.rank().over(model_window.orderBy(score_desc))
            ),
            "is_best": has_score
            & (F.row_number().over(model_window.orderBy(score_desc, "trial_id")) == 1),
        }
    )


def holdout_leakage(holdouts: dict[str, DataFrame], purchases: DataFrame) -> DataFrame:
    """Measure how much of each model's holdout set belongs to customers who also have purchases outside it."""
    tagged_dfs = [
        df.select("row_id", F.lit(model).alias("model"))
        for model, df in holdouts.items()
    ]
    holdout_flags = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("row_id")
        .agg(*(F.max(F.col("model") == model).alias(model) for model in holdouts))
    )
    customer_counts = (
        purchases.join(holdout_flags, "row_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("all_rows"),
            *(F.count_if(holdout_flags[model]).alias(model) for model in holdouts)
        )
    )

    def summarise_leakage(model: str) -> Column:
        in_holdout = F.isnotnull("customer_id") & (F.col(model) > 0)
        is_shared = in_holdout & (F.col(model) < F.col("all_rows"))
        holdout_rows = F.zeroifnull(F.sum(model))
        shared_rows = F.zeroifnull(F.sum(F.when(is_shared, F.col(model))))
        return F.struct(
            F.lit(model).alias("model_name"),
            holdout_rows.alias("holdout_rows"),
            F.count_if(in_holdout).alias("holdout_customers"),
            F.count_if(is_shared).alias("shared_customers"),
            shared_rows.alias("shared_rows"),
            F.try_divide(shared_rows, holdout_rows).alias("shared_row_share"),
        )

    return customer_counts.agg(F.inline(F.array(*map(summarise_leakage, holdouts))))
