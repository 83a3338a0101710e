"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

The data directory contains the `documents`, `labels` and `benchmark` tables. Each stage reads the full output of the
previous one. All but the last preserve the input schema, including extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm.decontamination import drop_contaminated
from tillmark.llm.minhash import drop_near_duplicates
from tillmark.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack,
    packing_manifest,
)
from tillmark.llm.queries import SCORE_THRESHOLD, train_quality_classifier
from tillmark.llm.secret_scan import redact_secrets
from tillmark.session import get_session, store
from tillmark.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Rows are scored independently, and null text is treated as empty."""
    return train_quality_classifier(spark, sf_dir).keep(docs, SCORE_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80% or more, keeping the lowest id.

    Exact duplicate rows are reduced to one. Documents without words are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected credentials and update `n_chars`. All rows are kept, and null text remains null."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's pieces into 2,048-token sequences. Null or empty text becomes a single EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def _apply_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    df = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        df = store(stage(spark, df, sf_dir), name)
    return df


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result as Parquet in the shared directory."""
    return _apply_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but return sequences of token ids instead of the manifest of piece positions and checksums."""
    return assemble_sequences(
        pack(split_into_pieces(_apply_stages(STAGES[:-1], spark, sf_dir)))
    )


def main() -> None:
    """Build training sequences from a data directory and write them as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    training_sequences(get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
