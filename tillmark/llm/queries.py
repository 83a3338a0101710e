"""Predefined corpus queries over a data directory. Each applies one operator to an entire table.

A `<QUERY>_SQL` constant is a brute-force DuckDB reference implementation of that query, and assumes unique ids.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm import (
    decontamination,
    minhash,
    packing,
    pii,
    pii_rules,
    quality,
    repetition,
    secret_scan,
    site_templates,
    token_counts,
    toxicity,
)
from tillmark.llm.labels import is_held_out
from tillmark.llm.spans import span_report
from tillmark.sources.tables import read_table

TOKEN_LIMIT = 1024

# Classifiers predict label 1 for scores at or above this threshold.
SCORE_THRESHOLD = 0.3

# The number of folds, and the index of the fold held out from training.
QUALITY_HOLD_OUT = (5, 0)
TOXICITY_HOLD_OUT = (4, 2)

_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def _training_labels(
    spark: SparkSession, data_dir: str, label_column: str, hold_out: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(*hold_out))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _select_predictions(scores_df: DataFrame, hold_out: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id",
        is_held_out(*hold_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_classifier(
    spark: SparkSession, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the `QUALITY_HOLD_OUT` fold."""
    labels = _training_labels(spark, data_dir, "quality", QUALITY_HOLD_OUT)
    return quality.train_quality_model(read_table(spark, data_dir, "documents"), labels)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its position in a packed 2,048-token sequence and its token id checksum."""
    return packing.packing_manifest(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    counts_df = token_counts.count_tokens(read_table(spark, data_dir, "documents"))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts_df = site_templates.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, where pairs of words must overlap by 80% for a link."""
    return minhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        minhash.SimilarityConfig(shingle_words=2),
    )


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
neighbours AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM neighbours WHERE next_word IS NOT NULL OR n_words = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id WHERE origin < other
)
SELECT doc_id, n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without the `TOXICITY_HOLD_OUT` fold."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        docs, _training_labels(spark, data_dir, "toxic", TOXICITY_HOLD_OUT)
    )
    return _select_predictions(model.score(docs), TOXICITY_HOLD_OUT)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, treating its source as the owner and the document as the repository."""
    spans_df = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return span_report(spans_df, [rule.kind for rule in secret_scan.BASE_RULES])


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, detected by the rules and by a tagger trained on the rule matches."""
    docs = read_table(spark, data_dir, "documents")
    return span_report(
        pii.find_personal_data(docs, pii.train_tagger(pii.label_by_rules(docs))),
        pii_rules.KINDS,
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a digest of the matching item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


CONTAMINATION_REPORT_SQL = rf"""
WITH
both_sides AS (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id,
        regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM both_sides
),
placed AS (
    SELECT text_no, doc_id, item_id, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
phrases AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM placed
),
items AS (SELECT DISTINCT item_id, phrase FROM phrases WHERE doc_id IS NULL AND len(phrase) = least(n_words, 10)),
probes AS (
    SELECT doc_id, place, phrase[:unnest((SELECT list(DISTINCT len(phrase)) FROM items))] AS phrase
    FROM phrases WHERE doc_id IS NOT NULL
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit FROM probes JOIN items USING (phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using the model from `train_quality_classifier`."""
    scores_df = train_quality_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _select_predictions(scores_df, QUALITY_HOLD_OUT)


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the repetition rules."""
    metrics_df = repetition.apply_repetition_rules(
        read_table(spark, data_dir, "documents")
    )
    coverage_columns = [
        name for name in metrics_df.columns if name.endswith("_coverage")
    ]
    return metrics_df.select(
        *metrics_df.drop(*coverage_columns).columns, *coverage_columns
    )
