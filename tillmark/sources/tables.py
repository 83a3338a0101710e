"""The shop's input tables, each stored as a Parquet file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without an explicit schema, so that missing columns are detected instead of read as nulls."""
    return spark.read.parquet(table_path(data_dir, name))
