"""Batch and incremental ingestion of export files into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.operators.joins import matching
from tillmark.operators.ordering import with_row_number
from tillmark.schema import RAW_COLUMNS, schema_ddl
from tillmark.session import run_concurrently, create_local_df, materialise
from tillmark.sources.exports import (
    LINE_KEY,
    accepted_rows,
    check_headers,
    file_fingerprints,
    judge_lines,
    read_lines_with_paths,
    rejected_lines,
)
from tillmark.sources.files import escape_glob
from tillmark.sources.versions import VersionedOutput, write_parquet

# Larger backlogs are split across sequential runs.
_FILES_PER_RUN = 10_000

_OUTPUT_SCHEMAS = {
    "rows": f"file_id bigint, line_no bigint, {schema_ddl(RAW_COLUMNS)}",
    "quarantine": "file_id bigint, line_no bigint, reason string, line string",
    "ledger": (
        "file_id bigint, file_status string, duplicate_of bigint, loaded_rows bigint, loaded_amount double, "
        "rejected_lines bigint, fingerprint string, path string"
    ),
}


def load_exports(lines: DataFrame, path: str) -> DataFrame:
    """Write valid lines to Parquet as typed rows with a zero-based `row_index` in file order, and return them."""
    indexed_df = with_row_number(
        accepted_rows(materialise(judge_lines(lines))), LINE_KEY, "row_index"
    )
    return write_parquet(indexed_df.select(*LINE_KEY, "row_index", *RAW_COLUMNS), path)


class IncrementalExportLoader:
    """Incremental loader that ingests each export file exactly once.

    Each run commits its rows, quarantine and ledger entries atomically, so a restart cannot load duplicates.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.runs = VersionedOutput(spark, root)

    def rows(self) -> DataFrame:
        """Return the typed rows from all loaded files."""
        return self._read("rows")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from loaded files and all lines from rejected files."""
        return self._read("quarantine")

    def ledger(self, with_paths: bool = False) -> DataFrame:
        """Return one entry per processed file with its status: loaded, rejected or duplicate."""
        ledger_df = self._read("ledger").drop("fingerprint")
        return ledger_df if with_paths else ledger_df.drop("path")

    def ingest_files(self, input_dir: str) -> None:
        """Ingest CSV files whose paths are not yet in the ledger, assigning IDs after its highest `file_id`."""
        listing_df = self.spark.read.format("binaryFile").load(input_dir)
        files_df = listing_df.select(
            F.col("path").alias("location"), F.col("_metadata.file_path").alias("path")
        )
        while True:
            ledger_df = self._read("ledger")
            pending = (
                files_df.join(ledger_df, "path", "left_anti")
                .orderBy("path")
                .limit(_FILES_PER_RUN)
                .collect()
            )
            if not pending:
                return
            first_id = (ledger_df.agg(F.max("file_id")).first()[0] or 0) + 1
            source_paths = [escape_glob(file.location) for file in pending]
            self.ingest(
                materialise(read_lines_with_paths(self.spark, source_paths, first_id))
            )
            files_df = files_df.where(F.col("path") > pending[-1].path)

    def ingest(self, lines: DataFrame) -> None:
        """Ingest the files in `lines` that are not yet in the ledger. `lines` must contain complete files."""
        ledger_df = self._read("ledger")
        new_df = matching(
            lines,
            lines.select("file_id").distinct().join(ledger_df, "file_id", "left_anti"),
            "file_id",
        )
        if new_df.isEmpty():
            return
        path_col = (
            F.min("path") if "path" in lines.columns else F.lit(None).cast("string")
        )
        paths_df = new_df.groupBy("file_id").agg(path_col.alias("path"))
        files_df = materialise(
            _classify_files(new_df, ledger_df).join(paths_df, "file_id")
        )
        validated_df = materialise(
            judge_lines(
                matching(lines, files_df.where(F.isnull("duplicate_of")), "file_id")
            )
        )
        with self.runs.writing() as run_dir:
            run_concurrently(
                self.spark,
                lambda: accepted_rows(validated_df).write.parquet(f"{run_dir}/rows"),
                lambda: rejected_lines(validated_df).write.parquet(
                    f"{run_dir}/quarantine"
                ),
                lambda: _build_ledger_entries(files_df, validated_df).write.parquet(
                    f"{run_dir}/ledger"
                ),
            )

    def _read(self, output_name: str) -> DataFrame:
        paths = [
            f"{run_dir}/{output_name}" for run_dir in self.runs.complete().values()
        ]
        if not paths:
            return create_local_df(self.spark, [], _OUTPUT_SCHEMAS[output_name])
        return self.spark.read.schema(_OUTPUT_SCHEMAS[output_name]).parquet(*paths)


def _classify_files(lines: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Fingerprint each new file and classify it as loaded, rejected or duplicate."""
    fingerprints_df = materialise(file_fingerprints(lines))
    all_fingerprints_df = fingerprints_df.unionByName(
        ledger_df.select(*fingerprints_df.columns)
    )
    originals_df = all_fingerprints_df.groupBy("fingerprint").agg(
        F.min("file_id").alias("original")
    )
    is_duplicate = F.col("original") < F.col("file_id")
    status = (
        F.when(is_duplicate, "duplicate")
        .when(F.col("loadable"), "loaded")
        .otherwise("rejected")
    )
    duplicate_of = F.when(is_duplicate, F.col("original")).alias("duplicate_of")
    files_df = fingerprints_df.join(originals_df, "fingerprint").join(
        check_headers(lines), "file_id"
    )
    return files_df.select(
        *fingerprints_df.columns, status.alias("file_status"), duplicate_of
    )


def _build_ledger_entries(files_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    is_valid = F.isnull("reason")
    amounts_df = validated_df.withColumn(
        "total_purchase_amount", F.when(is_valid, F.col("total_purchase_amount"))
    )
    totals_df = amounts_df.groupBy("file_id").agg(
        F.count_if(is_valid).alias("loaded_rows"),
        measures.total_purchase().alias("loaded_amount"),
        F.count_if(F.col("reason") != "missing_columns").alias("rejected_lines"),
    )
    return files_df.join(totals_df, "file_id", "left").fillna(0, totals_df.columns)
