"""Tests for reading and writing CSV files. All malformed input is synthetic."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.stops import stopped_before_completing
from tillmark.functions.text import split_fields
from tillmark.schema import MissingColumnsError, schema_ddl
from tillmark.session import create_local_df
from tillmark.sources import files
from tillmark.sources.csv_files import read_csv, scan_csv, write_csv

_COLUMNS = ("customer_name", "quantity", "product_price", "gender")
_TEXT = st.none() | st.text(
    st.sampled_from("\",\\\r\n \t#'aé \x85\U0001f4e6") | st.characters(codec="utf-8")
)
_INTEGER = st.none() | st.integers(-(2**63), 2**63 - 1)
_FLOAT = st.none() | st.floats(allow_nan=False, allow_infinity=False)
_ROW = st.tuples(_TEXT, _INTEGER, _FLOAT, _TEXT)
_RECORD = st.lists(st.text('",\\ a'), min_size=2)
_HYPOTHESIS_SETTINGS = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
_EDGE_CASE_STRINGS = [
    "\r",
    "a\rb",
    "a\r\nb",
    "\n",
    '"',
    '""',
    "\\",
    '\\"',
    "#",
    " ",
    "NaN",
]
_EDGE_CASE_STRINGS += ["\x00", "\x00a", '\x00"', "\ufeffa", None]


@_HYPOTHESIS_SETTINGS
@example([(text, None, None, text) for text in _EDGE_CASE_STRINGS])
@given(st.lists(_ROW, min_size=40, max_size=80))
def test_values_round_trip_through_read_csv_and_stdlib_reader(
    spark, tmp_path_factory, rows
):
    output_dir = write_csv(
        create_local_df(spark, rows, schema_ddl(_COLUMNS)).coalesce(1),
        str(tmp_path_factory.mktemp("csv")),
    )
    expected = [
        (name or None, quantity, price, gender or None)
        for name, quantity, price, gender in rows
    ]
    assert read_csv(spark, output_dir, _COLUMNS).collect() == expected

    with next(Path(output_dir).glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        header, *records = csv.reader(file)
    assert header == ["Customer Name", "Quantity", "Product Price", "Gender"]
    assert [(record[0], record[3]) for record in records] == [
        (row[0] or "", row[3] or "") for row in rows
    ]


@_HYPOTHESIS_SETTINGS
@given(
    st.lists(_RECORD, min_size=40), st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
)
def test_split_fields_parses_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = create_local_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        fields for (fields,) in lines.select(split_fields(F.col("line"))).collect()
    ] == records


def test_write_csv_overwrites_previous_export(spark, tmp_path):
    for row_count in (5, 3):
        write_csv(spark.range(row_count).toDF("row_id"), str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), ["row_id"]).collect(), [(0,), (1,), (2,)]
    )


def _read_ids_via_glob(spark, output_dir):
    """Concatenate the sorted IDs in `*.csv`, asserting Spark reads the same IDs with and without recursive lookup."""
    ids = sorted(
        line
        for path in output_dir.glob("*.csv")
        for line in path.read_text().splitlines()[1:]
    )
    for recursive in (False, True):
        df = spark.read.csv(
            str(output_dir),
            header=True,
            pathGlobFilter="*.csv",
            recursiveFileLookup=recursive,
        )
        assert sorted(row_id for (row_id,) in df.collect()) == ids
    return "".join(ids)


def test_external_readers_see_only_latest_committed_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_csv(spark.range(5).toDF("row_id"), str(tmp_path))
    with stopped_before_completing("v000001"):
        write_csv(spark.range(9).toDF("row_id"), str(tmp_path))
    assert _read_ids_via_glob(spark, tmp_path) == "01234"
    write_csv(spark.range(3).toDF("row_id"), str(tmp_path))
    assert (
        _read_ids_via_glob(spark, tmp_path) == "012"
        and (tmp_path / "notes.txt").read_text() == "keep"
    )


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_failure_during_file_renames_loses_no_rows(spark, tmp_path, moves):
    write_csv(spark.range(0, 4, 1, 2).toDF("row_id"), str(tmp_path))
    allowed_moves = iter([files.move] * moves)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(files, "move", lambda *args: next(allowed_moves)(*args))
        write_csv(spark.range(4, 8, 1, 2).toDF("row_id"), str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), ["row_id"]).collect(), [(4,), (5,), (6,), (7,)]
    )
    write_csv(spark.range(8, 10).toDF("row_id"), str(tmp_path))
    assert _read_ids_via_glob(spark, tmp_path) == "89"


def test_external_csv_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'Till,Quantity,Gender,Customer ID\r\n3,24.0,"a,b",1\r\n4,NaN,,2\r\n'
    )
    df = read_csv(
        spark,
        str(tmp_path / "a.csv"),
        ["customer_id", "quantity"],
        optional=["gender", "churn"],
    )
    assert df.collect() == [(1, 24, "a,b"), (2, None, None)]
    inferred_df = scan_csv(spark, str(tmp_path), infer_types=True)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "bigint",
    ]
    assert inferred_df.collect() == [(3, 24.0, "a,b", 1), (4, None, None, 2)]


def test_invalid_input_raises_descriptive_errors(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Quantity,Customer ID\n2.5,1\n")
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent"), ["quantity"])
    with pytest.raises(MissingColumnsError, match="Churn"):
        read_csv(spark, str(tmp_path), ["quantity", "churn"])
    with pytest.raises(PySparkException, match="unreadable Quantity: 2.5"):
        read_csv(spark, str(tmp_path), ["quantity"]).collect()
