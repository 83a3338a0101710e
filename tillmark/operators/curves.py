"""ROC and precision-recall curves at every threshold. MLlib's versions bin the scores and do not expose counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.evaluation import safe_divide
from tillmark.operators.ordering import with_running_totals


def confusion_by_threshold(
    predictions: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix at each distinct score per `by` group, predicting 1 when score >= threshold.

    `by` should have low cardinality. `positives` and `negatives` count the rows with exactly that score. Rows with a
    null score or a label other than 0 or 1 are excluded. Equal scores are aggregated before sorting, so a very common
    score does not become a hot key.
    """
    score_counts = (
        predictions.where(F.isnotnull(score_col) & F.col(label_col).isin(0, 1))
        .groupBy(*by, F.col(score_col).alias("threshold"))
        .agg(
            F.count_if(F.col(label_col) == 1).alias("positives"),
            F.count_if(F.col(label_col) == 0).alias("negatives"),
        )
        .withColumn("steps", F.lit(1))
    )
    return with_running_totals(
        score_counts, [F.desc("threshold")], ["steps", "positives", "negatives"], by
    ).select(
        *by,
        F.col("steps_so_far").alias("threshold_rank"),
        "threshold",
        "positives",
        "negatives",
        F.col("positives_so_far").alias("true_positives"),
        F.col("negatives_so_far").alias("false_positives"),
        (F.col("positives_total") - F.col("positives_so_far")).alias("false_negatives"),
        (F.col("negatives_total") - F.col("negatives_so_far")).alias("true_negatives"),
    )


def area_under_roc() -> Column:
    """Return the ROC AUC as an aggregate over `confusion_by_threshold` output, or 0 if either class is absent."""
    trapezoids = F.col("negatives") * (F.col("true_positives") - F.col("positives") / 2)
    return safe_divide(
        F.sum(trapezoids), F.sum("positives").cast("double") * F.sum("negatives")
    ).alias("roc_auc")


def threshold_curve(
    predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Compute precision, recall, F1 and false positive rate at every threshold, along with the ROC AUC.

    `is_best` flags the highest F1, rounded to nine decimals. Ties go to the highest threshold.
    """
    tp = F.col("true_positives")
    fp = F.col("false_positives")
    fn = F.col("false_negatives")
    curve = confusion_by_threshold(predictions, label_col, score_col).withColumns(
        {
            "precision_score": safe_divide(tp, tp + fp),
            "recall_score": safe_divide(tp, tp + fn),
            "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
            "false_positive_rate": safe_divide(fp, fp + F.col("true_negatives")),
        }
    )
    sort_key = F.struct(F.round("f1_score", 9), "threshold")
    best_rank, auc = curve.agg(
        F.max_by("threshold_rank", sort_key), area_under_roc()
    ).first()
    summary_cols = {
        "is_best": F.col("threshold_rank") == best_rank,
        "roc_auc": F.lit(auc),
    }
    return curve.drop("positives", "negatives").withColumns(summary_cols)
