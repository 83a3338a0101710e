"""Outputs are written atomically, and scratch data goes to the shared directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.stops import stopped_before_completing
from tillmark.session import collect_at_most, scratch_folder, shared_folder
from tillmark.sources.versions import read_parquet, write_parquet


def test_interrupted_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "an output")
    with stopped_before_completing("v000000"):
        write_parquet(spark.range(1), path)
    with pytest.raises(FileNotFoundError, match="no complete output"):
        read_parquet(spark, path)

    write_parquet(spark.range(2), path)
    with stopped_before_completing("v000001"):
        write_parquet(spark.range(3), path)
    assert read_parquet(spark, path).count() == 2
    write_parquet(spark.range(4), path)
    assert read_parquet(spark, path).count() == 4


def test_write_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_parquet(spark.range(2), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_folder_respects_session_config(spark):
    assert scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir", shared_folder(spark))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")
