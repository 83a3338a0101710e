"""Read and write CSV files with headers, in the RFC 4180 dialect used by spreadsheets and DataFrame libraries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tillmark.functions.dates import TIMESTAMP_FORMAT
from tillmark.functions.text import is_missing, parse_number
from tillmark.schema import HEADERS, TYPES, require_columns
from tillmark.sources.versions import FlatDirectoryOutput

# By default Spark escapes quotes with a backslash and trims the values it writes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}
# Multiline CSV is not splittable (one task reads each file), so keep files small.
_ROWS_PER_FILE = 1_000_000


def with_display_headers(rows: DataFrame) -> DataFrame:
    """Rename columns to their display headers, where defined."""
    return rows.toDF(*(HEADERS.get(name, name) for name in rows.columns))


def with_column_names(rows: DataFrame) -> DataFrame:
    """Rename display headers back to column names."""
    header_to_name = {header: name for name, header in HEADERS.items()}
    return rows.toDF(*(header_to_name.get(header, header) for header in rows.columns))


def write_csv(rows: DataFrame, path: str) -> str:
    """Write `rows` as CSV with display headers to the directory `path`, replacing any previous export."""
    writer = with_display_headers(rows).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    with FlatDirectoryOutput(rows.sparkSession, path).writing() as staging_dir:
        writer.csv(staging_dir, emptyValue="")
    return path


def _widen_type(inferred_type: DataType) -> DataType:
    if isinstance(inferred_type, IntegralType):
        return LongType()
    return DoubleType() if isinstance(inferred_type, NumericType) else StringType()


def scan_csv(
    spark: SparkSession, path: str, infer_types: bool = False, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or directory, keeping its headers, which must match across files. Empty fields become null.

    Columns are strings by default. With `infer_types`, which requires an extra pass over the data, numeric columns
    become bigint or double, and their `NaN` values become null. Disable `multiline` when no value contains a line
    break, so that Spark can split large files.
    """
    paths = FlatDirectoryOutput(spark, path).patterns()
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", multiLine=multiline
    )
    if not infer_types:
        return reader.csv(paths)
    inferred_schema = reader.csv(paths, inferSchema=True).schema
    df = reader.csv(
        paths,
        schema=StructType(
            [StructField(f.name, _widen_type(f.dataType)) for f in inferred_schema]
        ),
    )
    quoted_names = {
        name: "`" + name.replace("`", "``") + "`"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.withColumns(
        {name: F.nanvl(column, F.lit(None)) for name, column in quoted_names.items()}
    )


def _parse_numeric_column(raw_col: Column, name: str) -> Column:
    if TYPES[name] == "string":
        return F.when(raw_col != "", raw_col).alias(name)
    parse_error = F.raise_error(
        F.concat(F.lit(f"unreadable {HEADERS[name]}: "), raw_col)
    )
    return F.when(
        ~is_missing(raw_col),
        F.coalesce(parse_number(raw_col, TYPES[name]), parse_error),
    ).alias(name)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    optional: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read `columns` and any available `optional` columns by display header, casting them to their schema types.

    A missing required header raises immediately. A malformed number fails the job when it is evaluated.
    """
    raw_df = scan_csv(spark, path, multiline=multiline)
    require_columns(raw_df.columns, (HEADERS[name] for name in columns), path)
    selected_columns = [
        *columns,
        *(name for name in optional if HEADERS[name] in raw_df.columns),
    ]
    return raw_df.select(
        *(
            _parse_numeric_column(F.col(f"`{HEADERS[name]}`"), name)
            for name in selected_columns
        )
    )
