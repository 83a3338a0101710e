"""CSV queries: validate, ingest and prepare raw exports, and write files for downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators.batching import split_into_batches
from tillmark.operators.profiling import numeric_profile
from tillmark.plans.ingest import IncrementalExportLoader, load_exports
from tillmark.plans.preparation import prepare_exports, prepared_rows
from tillmark.queries.common import metrics_sql, prepared_sql, read_raw_purchases
from tillmark.schema import CLEAN_COLUMNS, HEADERS, PREPARED_COLUMNS, RAW_COLUMNS, TYPES
from tillmark.session import materialise, scratch_folder, store
from tillmark.sources import exports
from tillmark.sources.csv_files import (
    read_csv,
    scan_csv,
    with_column_names,
    with_display_headers,
    write_csv,
)
from tillmark.sources.tables import read_table
from tillmark.sources.versions import write_parquet

_EXPECTED = str([HEADERS[name] for name in RAW_COLUMNS])
_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_SPLIT_LINES = f"""(SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD}(?:,{_FIELD})*')
    THEN [if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(line || ',', '{_FIELD},')] END AS fields FROM export_lines)"""
_HEADERS = f"""(SELECT file_id, line_no AS header_no, line AS header, coalesce(fields, []) AS names
    FROM {_SPLIT_LINES} QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id))"""
_RECORDS = f"(FROM {_SPLIT_LINES} JOIN {_HEADERS} USING (file_id) WHERE line_no > header_no AND line <> '')"

_TEXTS = ", ".join(
    f"nullif(nullif(fields[list_position(names, '{HEADERS[name]}')], ''), 'NaN') AS {name}"
    for name in RAW_COLUMNS
)
_BAD_NUMBER = " OR ".join(
    [
        f"NOT regexp_full_match({name}, '{_NUMBER}')"
        for name in RAW_COLUMNS
        if TYPES[name] != "string"
    ]
    + [
        f"try_cast({name} AS BIGINT) IS DISTINCT FROM try_cast({name} AS DOUBLE)"
        for name in RAW_COLUMNS
        if TYPES[name] == "bigint"
    ]
)
_JUDGED = f"""(SELECT *, CASE WHEN NOT list_has_all(names, {_EXPECTED}) THEN 'missing_columns'
    WHEN line = header THEN 'repeated_header' WHEN fields IS NULL THEN 'bad_quoting'
    WHEN len(fields) <> len(names) THEN 'field_count' WHEN {_BAD_NUMBER} THEN 'bad_number' END AS reason
    FROM (SELECT *, {_TEXTS} FROM {_RECORDS}))"""
_TYPED = ", ".join(
    f"try_cast({name} AS {TYPES[name]}) AS {name}" for name in RAW_COLUMNS
)
_ACCEPTED = f"(SELECT file_id, line_no, {_TYPED} FROM {_JUDGED} WHERE reason IS NULL)"


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file's header against the expected columns before ingestion."""
    return exports.check_headers(_read_export_lines(spark, data_dir))


EXPORT_HEADER_CHECK_SQL = f"""
SELECT file_id, [name FOR name IN {_EXPECTED} IF NOT list_contains(names, name)] AS missing_headers,
    [name FOR name IN names IF NOT list_contains({_EXPECTED}, name)] AS extra_headers,
    list_has_all(names, {_EXPECTED}) AS loadable, names = {_EXPECTED} AS standard_layout,
    coalesce(records, 0) AS data_lines
FROM {_HEADERS} LEFT JOIN (SELECT file_id, count(*) AS records FROM {_RECORDS} GROUP BY file_id) USING (file_id)"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export file's column types to detect schema drift between files."""
    return exports.infer_column_types(_read_export_lines(spark, data_dir))


CSV_SCHEMA_INFERENCE_SQL = rf"""
SELECT file_id, column_position::INTEGER AS column_position, column_name,
    CASE WHEN bool_and(regexp_full_match(field, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(field IN ('', 'NaN') OR regexp_full_match(field, '{_NUMBER}')) THEN 'real'
        ELSE 'text' END AS inferred_type,
    count(*) FILTER (field NOT IN ('', 'NaN')) AS value_count, count(*) FILTER (field IN ('', 'NaN')) AS missing_count
FROM (SELECT file_id, generate_subscripts(names, 1) AS column_position, unnest(names) AS column_name
    FROM {_HEADERS} WHERE header <> '')
LEFT JOIN (SELECT file_id, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS field
    FROM {_RECORDS} WHERE line <> header AND len(fields) = len(names)) USING (file_id, column_position)
GROUP BY file_id, column_position, column_name"""


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each export file's rows with their inferred types and profile its numeric columns."""
    lines = _read_export_lines(spark, data_dir)
    column_types = store(exports.infer_column_types(lines), "column-types")
    typed_df = write_parquet(
        exports.typed_records(lines, column_types),
        scratch_folder(spark, "typed-exports"),
    )
    return numeric_profile(typed_df, column_types)


EXPORT_COLUMN_PROFILE_SQL = f"""
SELECT file_id, column_position::INTEGER AS column_position, column_name, value_count, missing_count,
    count(*) FILTER (number > 0) AS positive_count, min(number) AS min_value, max(number) AS max_value,
    avg(number) AS mean_value, median(number) AS median_value
FROM ({CSV_SCHEMA_INFERENCE_SQL}) LEFT JOIN (
    SELECT file_id, generate_subscripts(fields, 1) AS column_position,
        unnest([try_cast(nullif(field, 'NaN') AS DOUBLE) FOR field IN fields]) AS number
    FROM {_RECORDS} WHERE line <> header AND len(fields) = len(names)) USING (file_id, column_position)
WHERE inferred_type <> 'text' GROUP BY ALL"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid export lines with their rejection reasons, so they can be fixed upstream."""
    validated_df = materialise(
        exports.judge_lines(_read_export_lines(spark, data_dir)).drop(*RAW_COLUMNS)
    )
    return write_parquet(
        exports.rejected_lines(validated_df), scratch_folder(spark, "quarantine")
    )


CSV_QUARANTINE_SQL = (
    f"SELECT file_id, line_no, reason, line FROM {_JUDGED} WHERE reason IS NOT NULL"
)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into a single typed Parquet table with a contiguous row index in file order."""
    return load_exports(
        _read_export_lines(spark, data_dir), scratch_folder(spark, "raw-purchases")
    )


CSV_INGEST_SQL = f"""
SELECT file_id, line_no, row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_index, * EXCLUDE (file_id, line_no)
FROM {_ACCEPTED}"""


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation stage on the exports, and return the cleaned purchases with their lifetime value."""
    return prepare_exports(
        _read_export_lines(spark, data_dir), scratch_folder(spark, "preparation")
    )


PREPARE_DATASET_SQL = f"WITH accepted AS {_ACCEPTED} FROM {prepared_sql('accepted')}"


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export files in two batches in arrival order, skipping duplicate files, and return the ledger."""
    loader = IncrementalExportLoader(spark, scratch_folder(spark, "inbox"))
    for batch_df in split_into_batches(
        _read_export_lines(spark, data_dir), F.col("file_id"), 2
    ):
        loader.ingest(batch_df)
    return loader.ledger()


INCREMENTAL_FILE_INGEST_SQL = f"""
WITH originals AS (
    SELECT file_id, nullif(min(file_id) OVER (PARTITION BY content), file_id) AS duplicate_of
    FROM (SELECT file_id, list(line ORDER BY line_no) AS content FROM export_lines GROUP BY file_id)),
files AS (
    SELECT file_id, CASE WHEN duplicate_of IS NOT NULL THEN 'duplicate'
        WHEN list_has_all(names, {_EXPECTED}) THEN 'loaded' ELSE 'rejected' END AS file_status, duplicate_of
    FROM originals JOIN {_HEADERS} USING (file_id))
SELECT files.*, count(line_no) - count(reason) AS loaded_rows,
    coalesce(sum(try_cast(total_purchase_amount AS DOUBLE)) FILTER (reason IS NULL), 0) AS loaded_amount,
    count(reason) AS rejected_lines
FROM files LEFT JOIN {_JUDGED} judged ON files.file_id = judged.file_id AND file_status = 'loaded' GROUP BY ALL"""


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw purchases to CSV with a header and read them back.

    The round trip is lossless, except that empty strings become null.
    """
    columns = ["row_id", *RAW_COLUMNS]
    path = scratch_folder(spark, "export")
    write_csv(read_raw_purchases(spark, data_dir).select(*columns), path)
    return read_csv(spark, path, columns)


def csv_round_trip_sql(source: str, columns: tuple[str, ...]) -> str:
    """Build SQL that selects `columns` from `source`, converting empty strings to null as a CSV round trip does."""
    select_exprs = (
        f"nullif({name}, '') AS {name}" if TYPES[name] == "string" else name
        for name in columns
    )
    return f"SELECT {', '.join(select_exprs)} FROM {source}"


CSV_ROUND_TRIP_SQL = csv_round_trip_sql("purchases", ("row_id", *RAW_COLUMNS))


def export_prepared(spark: SparkSession, data_dir: str) -> str:
    """Write the prepared purchase history to CSV and return the output path."""
    return write_csv(
        prepared_rows(read_raw_purchases(spark, data_dir)),
        scratch_folder(spark, "prepared"),
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared purchases to CSV with a header and read them back."""
    return read_csv(spark, export_prepared(spark, data_dir), PREPARED_COLUMNS)


CSV_SINK_SQL = csv_round_trip_sql(metrics_sql(), PREPARED_COLUMNS)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared CSV and read it back, inferring the schema from all rows."""
    return with_column_names(
        scan_csv(spark, export_prepared(spark, data_dir), infer_types=True)
    )


CSV_SCAN_SQL = CSV_SINK_SQL


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shareable purchase columns and rename them to the display headers used in dashboards."""
    return with_display_headers(
        read_raw_purchases(spark, data_dir).select("row_id", *CLEAN_COLUMNS)
    )


RENAME_COLUMNS_SQL = "SELECT {} FROM purchases".format(
    ", ".join(f'{name} AS "{HEADERS[name]}"' for name in ("row_id", *CLEAN_COLUMNS))
)
