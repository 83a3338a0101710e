"""Tests that incrementally updated tables are unaffected by batch boundaries, ordering, replays and failures."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_tables, run_sql
from tests.shops import EDGE_CASE_DATASET, create_df
from tests.stops import stopped_before_completing
from tillmark.plans.ingest import IncrementalExportLoader
from tillmark.queries import exports
from tillmark.sources.tables import read_table


def test_each_file_is_loaded_once(spark, odd_dir, tmp_path):
    loader = IncrementalExportLoader(spark, str(tmp_path))
    lines = read_table(spark, odd_dir, "export_lines")
    loader.ingest(lines.where("file_id <= 2"))
    with stopped_before_completing("v000001"):
        loader.ingest(lines)
    assert loader.ledger().count() == 2
    loader.ingest(lines)
    loader.ingest(lines)

    assert_same_tables(
        loader.ledger().toArrow(), run_sql(exports.INCREMENTAL_FILE_INGEST_SQL, odd_dir)
    )
    assert dict(
        loader.ledger().select("file_id", "duplicate_of").dropna().collect()
    ) == {8: 1, 10: 5, 11: 4}
    assert loader.rows().count() == loader.ledger().agg(F.sum("loaded_rows")).first()[0]
    quarantine_sql = (
        f"FROM ({exports.CSV_QUARANTINE_SQL}) WHERE file_id NOT IN (8, 10, 11)"
    )
    assert_same_tables(loader.quarantine().toArrow(), run_sql(quarantine_sql, odd_dir))
