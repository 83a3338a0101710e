"""Hold-out splits and size-limited training samples of labelled documents for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.runtime import broadcast_if_small, select_id_and_text
from tillmark.session import store


def is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def consistent_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 `label` per `doc_id`, ignoring nulls and dropping documents with conflicting labels."""
    label = F.col("label").cast("int")
    by_id = (
        labels.select(F.col("doc_id").cast("long"), label).dropna().groupBy("doc_id")
    )
    return by_id.agg(
        F.when(F.min(label) == F.max(label), F.min(label)).alias("label")
    ).dropna()


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` documents by id hash and materialise their distinct `text` and `label` pairs."""
    docs = select_id_and_text(docs)
    matched_labels = consistent_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    sample = (
        docs.join(broadcast_if_small(sampled_labels, max_documents), "doc_id")
        .select("text", "label")
        .distinct()
    )
    return store(sample, "labelled-sample")
