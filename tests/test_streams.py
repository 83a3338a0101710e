"""Streaming jobs match the batch results despite out-of-order data, duplicates and restarts."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_tables, run_sql
from tests.shops import EDGE_CASE_DATASET, create_arrow_table
from tillmark.plans.training import model_path
from tillmark.queries import streams
from tillmark.sources.tables import read_table
from tillmark.streaming.alerts import WinBackAlerts
from tillmark.streaming.feed import Feed
from tillmark.streaming.ingest import CleanIngest
from tillmark.streaming.totals import CustomerValues, DailyKpis


@pytest.fixture
def history(spark, odd_dir):
    return read_table(spark, odd_dir, "purchases")


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Run a job on three overlapping micro-batches, simulating a crash after the first is written but not committed."""

    def run(job_factory):
        feed_dir = tmp_path / "feed"
        rows = EDGE_CASE_DATASET["purchase_feed"]
        feed_dir.mkdir()
        feed = Feed(spark, str(feed_dir), files_per_batch=1)
        pq.write_table(
            create_arrow_table("purchase_feed", rows[2::2]), feed_dir / "1.parquet"
        )
        job_factory(feed, str(tmp_path / "job")).start().awaitTermination()
        shutil.rmtree(tmp_path / "job" / "progress" / "commits")

        pq.write_table(
            create_arrow_table("purchase_feed", rows[:4:-1]), feed_dir / "2.parquet"
        )
        pq.write_table(
            create_arrow_table("purchase_feed", rows[:6]), feed_dir / "3.parquet"
        )
        job = job_factory(feed, str(tmp_path / "job"))
        query = job.start()
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2]
        return job

    return run


def test_clean_ingest(run_with_a_crash, odd_dir):
    job = run_with_a_crash(CleanIngest)
    assert_same_tables(
        job.read().toArrow(), run_sql(streams.STREAM_CLEAN_INGEST_SQL, odd_dir)
    )
    assert job.unreadable_dates().collect() == [(205, "pending")]


def test_daily_kpis(run_with_a_crash, odd_dir):
    assert_same_tables(
        run_with_a_crash(DailyKpis).read().toArrow(),
        run_sql(streams.STREAM_DAILY_KPIS_SQL, odd_dir),
    )


def test_customer_values(run_with_a_crash, history, odd_dir):
    job = run_with_a_crash(lambda feed, job_dir: CustomerValues(feed, history, job_dir))
    assert_same_tables(
        job.read().toArrow(), run_sql(streams.STREAM_CUSTOMER_CLV_SQL, odd_dir)
    )


def test_win_back_alerts(run_with_a_crash, history, odd_dir):
    job = run_with_a_crash(lambda feed, job_dir: WinBackAlerts(feed, history, job_dir))
    assert_same_tables(
        job.read().toArrow(), run_sql(streams.STREAM_WINBACK_ALERTS_SQL, odd_dir)
    )
    assert sorted(row.row_id for row in job.read().collect()) == [200, 201, 203]
