"""Queries over logged predictions from earlier models: inverse transforms, customer lookups and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.targets import cap_log
from tillmark.operators import evaluation
from tillmark.operators.predictions import (
    counted_pairs,
    tally_logs,
    trace_customers,
    value_at_risk,
)
from tillmark.queries.common import AGE_GROUP, PREDICTED_CLV, read_raw_purchases
from tillmark.session import scratch_folder
from tillmark.sources.tables import read_table
from tillmark.sources.versions import write_parquet

_MONEY = f"(SELECT *, {PREDICTED_CLV} AS predicted_clv, actual_clv - {PREDICTED_CLV} AS residual FROM clv_scores)"


def _read_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_scores")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per churn class, plus accuracy and macro and weighted averages."""
    return evaluation.classification_report(_read_churn_scores(spark, data_dir))


CLASSIFICATION_REPORT_SQL = """
WITH used AS (SELECT actual_churn AS a, predicted_churn AS p FROM churn_scores WHERE a + p IS NOT NULL),
counts AS (
    SELECT label, (SELECT count(*) FROM used WHERE a = label AND p = label) AS hits,
        (SELECT count(*) FROM used WHERE p = label) AS predictions,
        (SELECT count(*) FROM used WHERE a = label) AS support
    FROM (SELECT a AS label FROM used UNION SELECT p FROM used)),
classes AS (
    SELECT label::VARCHAR AS report_row, coalesce(hits / nullif(predictions, 0), 0) AS precision_score,
        coalesce(hits / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score, support
    FROM counts)
FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, avg((a = p)::INTEGER), count(*) FROM used HAVING count(*) > 0
UNION ALL SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
    FROM classes HAVING count(*) > 0
UNION ALL SELECT 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
    weighted_avg(f1_score, support), sum(support)::BIGINT FROM classes HAVING count(*) > 0"""


def churn_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn model's confusion matrix, precision and recall by age group and gender."""
    return evaluation.quality_by_segment(
        _read_churn_scores(spark, data_dir), read_raw_purchases(spark, data_dir)
    )


CHURN_QUALITY_BY_SEGMENT_SQL = f"""
SELECT {AGE_GROUP} AS age_group, coalesce(gender, 'Unknown') AS gender,
    count(*) FILTER (actual_churn = 1 AND predicted_churn = 1) AS true_positives,
    count(*) FILTER (actual_churn = 0 AND predicted_churn = 1) AS false_positives,
    count(*) FILTER (actual_churn = 1 AND predicted_churn = 0) AS false_negatives,
    count(*) FILTER (actual_churn = 0 AND predicted_churn = 0) AS true_negatives,
    coalesce(avg(actual_churn) FILTER (predicted_churn = 1), 0) AS precision_score,
    coalesce(avg(predicted_churn) FILTER (actual_churn = 1), 0) AS recall_score,
    avg((actual_churn = predicted_churn)::INTEGER) AS accuracy
FROM churn_scores JOIN purchases USING (row_id) WHERE actual_churn IN (0, 1) AND predicted_churn IN (0, 1)
GROUP BY 1, 2"""


def clv_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged lifetime value prediction in money, capped, with its residual."""
    return evaluation.inverse_transform_clv(read_table(spark, data_dir, "clv_scores"))


CLV_RESIDUALS_SQL = f"""
SELECT row_id, actual_clv, predicted_clv, coalesce(predicted_log_clv > ln(160001), false) AS was_capped, residual
FROM {_MONEY}"""


def cap_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged lifetime value prediction, capped but still on the log scale."""
    capped = cap_log(F.col("predicted_log_clv")).alias("capped_log_clv")
    return read_table(spark, data_dir, "clv_scores").select(
        "row_id", "predicted_log_clv", capped
    )


CAP_PREDICTION_SQL = """
SELECT row_id, predicted_log_clv, if(predicted_log_clv > ln(160001), ln(160001), predicted_log_clv) AS capped_log_clv
FROM clv_scores"""


def inverse_log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted lifetime value side by side, both in money."""
    return clv_residuals(spark, data_dir).select(
        "row_id", "actual_clv", "predicted_clv"
    )


INVERSE_LOG_TARGET_SQL = f"SELECT row_id, actual_clv, predicted_clv FROM {_MONEY}"


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions and residuals for a residual plot, dropping rows with a null actual or predicted value."""
    return clv_residuals(spark, data_dir).select("predicted_clv", "residual").dropna()


RESIDUALS_SQL = (
    f"SELECT predicted_clv, residual FROM {_MONEY} WHERE residual IS NOT NULL"
)


def regression_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean squared error of lifetime value in money. The stored report also has it to two decimals."""
    report_df = evaluation.error_report(clv_residuals(spark, data_dir))
    return write_parquet(report_df, scratch_folder(spark, "clv-report")).drop(
        "mse_text"
    )


REGRESSION_MSE_SQL = f"""
SELECT count(residual) AS row_count, count(*) - count(residual) AS skipped_rows,
    count(residual) FILTER (predicted_log_clv > ln(160001)) AS capped_rows, avg(residual ^ 2) AS mse FROM {_MONEY}"""


def clv_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals by decile of predicted lifetime value, to show where the model runs high or low."""
    return evaluation.calibration(clv_residuals(spark, data_dir))


CLV_CALIBRATION_SQL = f"""
SELECT decile, count(*) AS row_count, min(predicted_clv) AS min_predicted, max(predicted_clv) AS max_predicted,
    avg(predicted_clv) AS mean_predicted, avg(actual_clv) AS mean_actual, avg(residual) AS mean_residual,
    avg(residual ^ 2) AS mse
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY predicted_clv) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM {_MONEY} WHERE residual IS NOT NULL) GROUP BY decile"""


def cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged tuning trial on its out-of-fold predictions and flag the best trial per model."""
    trials = read_table(spark, data_dir, "tuning_trials")
    return evaluation.rank_trials(trials, read_table(spark, data_dir, "tuning_scores"))


CV_SCORE_SQL = """
WITH folds AS (
    SELECT trial_id, CASE WHEN model_type = 'classifier' THEN avg((actual = predicted)::INTEGER)
        WHEN min(actual) < max(actual) THEN 1 - sum((actual - predicted) ^ 2) / (count(*) * var_pop(actual))
        END AS score
    FROM (SELECT DISTINCT * FROM tuning_scores WHERE predicted IS NOT NULL) JOIN tuning_trials USING (trial_id)
    GROUP BY trial_id, model_type, fold),
scored AS (
    SELECT tuning_trials.*, count(score)::INTEGER AS folds_scored, if(count(score) >= 3, avg(score), NULL) AS mean_score
    FROM tuning_trials LEFT JOIN folds USING (trial_id) GROUP BY ALL),
ranked AS (
    SELECT *, CASE WHEN mean_score IS NOT NULL
        THEN rank() OVER (PARTITION BY model_type ORDER BY round(mean_score, 9) DESC) END::INTEGER AS score_rank
    FROM scored)
SELECT *, coalesce(trial_id = min(trial_id) FILTER (score_rank = 1) OVER (PARTITION BY model_type), false) AS is_best
FROM ranked"""


def holdout_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's holdout rows whose customer also appears outside the holdout set."""
    holdouts = {
        model: read_table(spark, data_dir, f"{model}_scores")
        for model in ("churn", "clv")
    }
    return evaluation.holdout_leakage(holdouts, read_raw_purchases(spark, data_dir))


HOLDOUT_LEAKAGE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{model}' AS model_name, count(*) AS holdout_rows, count(DISTINCT held.customer_id) AS holdout_customers,
        count(DISTINCT rest.customer_id) AS shared_customers, count(rest.customer_id) AS shared_rows,
        count(rest.customer_id) / nullif(count(*), 0) AS shared_row_share
    FROM (FROM purchases SEMI JOIN {model}_scores USING (row_id)) held
    LEFT JOIN (SELECT DISTINCT customer_id FROM purchases ANTI JOIN {model}_scores USING (row_id)) rest
        ON held.customer_id = rest.customer_id"""
    for model in ("churn", "clv")
)


def prediction_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer for each churn prediction, recording the reason for unmatched rows."""
    return trace_customers(
        _read_churn_scores(spark, data_dir), read_raw_purchases(spark, data_dir)
    )


PREDICTION_CUSTOMER_LOOKUP_SQL = """
SELECT s.row_id, customer_id, actual_churn, predicted_churn,
    CASE WHEN s.row_id IS NULL THEN 'synthetic' WHEN p.row_id IS NULL THEN 'unknown_row'
        WHEN customer_id IS NULL THEN 'no_customer' ELSE 'matched' END AS match_status
FROM churn_scores s LEFT JOIN purchases p ON s.row_id = p.row_id"""


def combine_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged churn and lifetime value predictions paired by customer, equal pairs once and counted."""
    prediction_logs = _read_churn_scores(spark, data_dir), clv_residuals(
        spark, data_dir
    )
    return counted_pairs(
        tally_logs(*prediction_logs, read_raw_purchases(spark, data_dir))
    )


PREDICTION_PAIRS = f"""(SELECT customer_id, actual_churn, predicted_churn, actual_clv, predicted_clv
    FROM (FROM churn_scores JOIN purchases USING (row_id))
    JOIN (FROM {_MONEY} JOIN purchases USING (row_id)) USING (customer_id))"""
COMBINE_PREDICTIONS_SQL = (
    f"SELECT *, count(*) AS pair_count FROM {PREDICTION_PAIRS} GROUP BY ALL"
)


def clv_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by the predicted lifetime value that their predicted churn puts at risk."""
    return value_at_risk(
        _read_churn_scores(spark, data_dir),
        clv_residuals(spark, data_dir),
        read_raw_purchases(spark, data_dir),
    )


CLV_AT_RISK_SQL = f"""
SELECT customer_id, churn_rows, clv_rows, churn_share, mean_predicted_clv,
    churn_share * mean_predicted_clv AS value_at_risk,
    row_number() OVER (ORDER BY round(churn_share * mean_predicted_clv, 2) DESC, customer_id) AS risk_rank
FROM (SELECT customer_id, count(*) AS churn_rows, avg((predicted_churn = 1)::INTEGER) AS churn_share
    FROM churn_scores JOIN purchases USING (row_id) WHERE predicted_churn IS NOT NULL GROUP BY customer_id)
JOIN (SELECT customer_id, count(*) AS clv_rows, avg(predicted_clv) AS mean_predicted_clv
    FROM {_MONEY} JOIN purchases USING (row_id) WHERE predicted_clv IS NOT NULL GROUP BY customer_id)
    USING (customer_id)"""
