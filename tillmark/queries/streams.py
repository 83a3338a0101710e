"""Queries that run each streaming job over all available feed data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.boosting import Churn
from tillmark.plans.scoring import train_and_save
from tillmark.plans.training import model_path
from tillmark.queries.common import (
    ALL_PURCHASES,
    CUSTOMERS,
    KPIS,
    cleaned_sql,
    customers_sql,
    days_between_sql,
    read_raw_purchases,
)
from tillmark.session import scratch_folder
from tillmark.settings import HISTORY_AS_OF
from tillmark.sources.tables import table_path
from tillmark.streaming.alerts import WinBackAlerts
from tillmark.streaming.feed import Feed, FeedJob
from tillmark.streaming.ingest import CleanIngest
from tillmark.streaming.scoring import ChurnScores
from tillmark.streaming.totals import CustomerValues, DailyKpis

_DELIVERED = cleaned_sql("(SELECT DISTINCT * FROM purchase_feed)")


def _open_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(spark, table_path(data_dir, "purchase_feed"))


def _run_and_read(job: FeedJob) -> DataFrame:
    job.start().awaitTermination()
    return job.read()


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the feed into a table, flagging purchases sent more than a day late."""
    return _run_and_read(
        CleanIngest(_open_feed(spark, data_dir), scratch_folder(spark, "clean-feed"))
    )


STREAM_CLEAN_INGEST_SQL = f"""
SELECT *, coalesce(sent_at > purchase_date + INTERVAL 24 HOUR, false) AS is_late FROM {_DELIVERED}"""


def stream_customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's lifetime value, started from the history and kept current from the feed."""
    history = read_raw_purchases(spark, data_dir)
    return _run_and_read(
        CustomerValues(
            _open_feed(spark, data_dir),
            history,
            scratch_folder(spark, "customer-values"),
        )
    )


STREAM_CUSTOMER_CLV_SQL = f"""
SELECT customer_id, coalesce(past.row_count, 0) AS history_rows, now.row_count - history_rows AS feed_rows,
    now.total_purchase, now.total_returns, now.customer_lifetime_value
FROM {customers_sql(ALL_PURCHASES)} now LEFT JOIN {CUSTOMERS} past USING (customer_id)"""


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's revenue, churn rate and conversion rate per purchase day, updated as late rows arrive."""
    return _run_and_read(
        DailyKpis(_open_feed(spark, data_dir), scratch_folder(spark, "daily-kpis"))
    )


STREAM_DAILY_KPIS_SQL = f"""
SELECT purchase_date::DATE AS purchase_day, coalesce(sum(total_purchase_amount), 0) AS revenue, {KPIS}
FROM {_DELIVERED} WHERE purchase_date IS NOT NULL GROUP BY 1"""


def stream_winback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's paid purchases by churned customers, with past lifetime value and days since last purchase."""
    history = read_raw_purchases(spark, data_dir)
    return _run_and_read(
        WinBackAlerts(
            _open_feed(spark, data_dir), history, scratch_folder(spark, "win-backs")
        )
    )


STREAM_WINBACK_ALERTS_SQL = f"""
SELECT row_id, customer_id, sent_at, total_purchase_amount, customer_lifetime_value AS past_clv,
    {days_between_sql("last_purchase_date", "sent_at")} AS days_away
FROM {_DELIVERED} JOIN {CUSTOMERS} USING (customer_id)
WHERE total_purchase_amount > 0 AND row_id NOT IN (SELECT row_id FROM purchases) AND customer_id IN (
    SELECT customer_id FROM purchases WHERE churn IS NOT NULL GROUP BY customer_id HAVING arg_max(churn, row_id) = 1)"""


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a churn model on the history, then score each purchase in the feed with the saved model."""
    history = read_raw_purchases(spark, data_dir)
    output_dir = scratch_folder(spark, "churn-scores")
    train_and_save(history, f"{output_dir}/models", HISTORY_AS_OF, (Churn(),))
    churn_model_path = model_path(f"{output_dir}/models", Churn())
    return _run_and_read(
        ChurnScores(
            _open_feed(spark, data_dir),
            history,
            output_dir,
            churn_model_path,
            HISTORY_AS_OF,
        )
    )
