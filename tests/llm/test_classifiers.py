"""Tests for the quality and toxicity classifiers: holdout accuracy, label leakage and edge-case rows.

The toxic remarks in this file are synthetic test data.
"""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    create_df,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm import lexicon, queries
from tillmark.llm.label_model import LabelModel
from tillmark.llm.labels import sample_labelled_documents
from tillmark.llm.lexicon import mine_terms
from tillmark.llm.quality import QualityModel, TrainingConfig, train_quality_model
from tillmark.llm.toxicity import train_toxicity_model

_LABELS_SCHEMA = "doc_id long, label int"
_TASKS = {
    "quality": (queries.quality_scores, 5, 0),
    "toxic": (queries.toxicity_scores, 4, 2),
}


def _holdout_mask(doc_ids, num_folds, holdout_fold):
    return np.array(
        [
            zlib.crc32(str(doc_id).encode()) % num_folds == holdout_fold
            for doc_id in doc_ids
        ]
    )


@pytest.mark.parametrize(
    ("column", "least_recall"), [("quality", 0.95), ("toxic", 0.93)]
)
def test_holdout_accuracy_and_per_class_recall_meet_thresholds(
    spark, corpus_dir, column, least_recall
):
    (query, num_folds, holdout_fold), sf_dir = _TASKS[column], corpus_dir.replace(
        "sf0.01", "sf0.1"
    )
    scored = query(spark, sf_dir).toArrow().to_pandas()
    assert (
        scored.doc_id.is_unique
        and len(scored) == 10_000
        and scored.score.between(0, 1).all()
    )
    assert (
        scored.held_out == _holdout_mask(scored.doc_id, num_folds, holdout_fold)
    ).all()
    assert (scored.predicted == (scored.score >= 0.3)).all()
    holdout = scored[scored.held_out].merge(pd.read_parquet(f"{sf_dir}/labels.parquet"))
    is_correct = holdout.predicted == holdout[column]
    assert (
        is_correct.mean() >= 0.98
        and is_correct.groupby(holdout[column]).mean().min() >= least_recall
    )


@pytest.mark.parametrize("column", _TASKS)
def test_scores_are_independent_of_holdout_labels_and_metadata(
    spark, corpus_dir, tmp_path, column
):
    query, num_folds, holdout_fold = _TASKS[column]
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    labels.loc[_holdout_mask(labels.doc_id, num_folds, holdout_fold), column] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    documents = pd.read_parquet(f"{corpus_dir}/documents.parquet")
    documents.assign(lang="", source="").to_parquet(tmp_path / "documents.parquet")
    assert sorted_rows(query(spark, str(tmp_path))) == sorted_rows(
        query(spark, corpus_dir)
    )


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark, train):
    docs = with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS), "votes", "draw")
    label_rows = [
        (-1, 0),
        (-2, 0),
        (-3, None),
        (-4, 1),
        (-4, 0),
        (-5, 1),
        (-5, 1),
        (-6, 0),
        (None, 1),
    ]
    labels = create_df(spark, label_rows, _LABELS_SCHEMA)
    scored = sorted_rows(train(docs, labels).score(docs))
    assert [row[0] for row in scored] == [row[0] for row in sorted_rows(EDGE_CASE_ROWS)]
    assert (
        all(0 <= score <= 1 for _, score in scored)
        and dict(scored)[-1] == dict(scored)[-2] == dict(scored)[-3]
    )


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
def test_model_trained_on_empty_tables_returns_neutral_scores(spark, train):
    model = train(create_df(spark, []), create_df(spark, [], _LABELS_SCHEMA))
    assert model.score(create_df(spark, [])).count() == 0
    assert sorted_rows(
        model.score(create_df(spark, [(1, "some words"), (2, None)]))
    ) == [(1, 0.5), (2, 0.5)]


def test_sample_respects_limit_and_excludes_null_or_conflicting_labels(spark):
    docs = create_df(spark, [(n, f"text {n}") for n in range(40)])
    labels = create_df(
        spark,
        [(n, n % 2) for n in range(2, 500)]
        + [(0, None), (1, 0), (1, 1), (2, None), (3, 1)],
        _LABELS_SCHEMA,
    )
    assert sample_labelled_documents(docs, labels, 10).count() == 10
    assert sorted_rows(sample_labelled_documents(docs, labels, 100)) == sorted_rows(
        (f"text {n}", n % 2) for n in range(2, 40)
    )


def test_shard_averaged_model_generalizes_to_unseen_words_via_subwords(spark):
    def make_text(doc_id):
        return (
            generate_text(doc_id, 60)
            if doc_id % 2
            else " ".join(
                f"{word}q{doc_id}xz" for word in generate_text(doc_id, 60).split()
            )
        )

    docs = create_df(spark, [(n, make_text(n)) for n in range(300)])
    labels = create_df(spark, [(n, n % 2) for n in range(200)], _LABELS_SCHEMA)
    model = train_quality_model(
        docs, labels, TrainingConfig(shard_documents=50, min_steps_per_epoch=200)
    )
    holdout_df = with_conflicting_columns(docs.where("doc_id >= 200"))
    filtered_df = QualityModel.from_bytes(model.to_bytes()).keep(holdout_df, 0.5)
    assert filtered_df.dtypes == holdout_df.dtypes and sorted_rows(
        filtered_df
    ) == sorted_rows(holdout_df.where("doc_id % 2 = 1"))


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.10, 0.03, 0.30], [0.80, 0.60, 0.70, 0.50, 0.30]]
    )
    votes = rng.random((len(y_true), 5)) < vote_rates[y_true.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 2] ^ (rng.random(len(y_true)) < 0.01)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns.sum(axis=1) >= 3
    )

    assert model.accuracies == pytest.approx(
        [y_true[column == 1].mean() for column in votes.T], abs=0.04
    )
    assert model.correlations[2, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 1, 0, 0, 1], [1, 0, 1, 0, 0, 1]])
    )
    assert p_correlated < 0.15 and p_independent > 0.85
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.sum(axis=1) >= 3) == y_true
    ).mean()


def test_mine_terms_finds_stem_and_ignores_words_from_near_duplicates(spark):
    rng = random.Random(0)

    def generate_toxic_words():
        return " ".join(f"grmp{rng.getrandbits(16):x}" for _ in range(2))

    rows = [(generate_text(n, 40), 0) for n in range(300)] + [
        (f"{generate_text(n, 40)} {generate_toxic_words()}", 1) for n in range(300, 320)
    ]
    rows += [
        (
            f"{replace_random_words(generate_text(999, 100), n, 2)} {generate_toxic_words()}",
            1,
        )
        for n in range(30)
    ]
    assert mine_terms(create_df(spark, rows, "text string, label int")) == {
        b"grmp*": 1.0
    }


def test_mine_terms_finds_toxic_term_despite_long_near_duplicates(spark):
    # The long text and the toxic term "grmp" are synthetic test data.
    long_text = " ".join(f"w{n:05}" for n in range(21_000))
    rows = [(generate_text(n, 40), 0) for n in range(300)] + [
        (replace_random_words(long_text, n, 2), 1) for n in range(12)
    ]
    rows += [(f"{generate_text(n, 40)} grmp", 1) for n in range(300, 308)]
    mined_terms = mine_terms(create_df(spark, rows, "text string, label int"))
    assert mined_terms.get(b"grmp") == 1.0 and len(mined_terms) == 2


def test_mined_terms_are_independent_of_fetch_batch_size(spark, monkeypatch):
    rng = random.Random(0)
    toxic_terms = [f"q{n}" for n in range(8)]
    rows = [
        (f"{generate_text(n, 5)} {rng.choice(toxic_terms) if n < 10 else ''}", 0)
        for n in range(600)
    ]
    rows += [
        (" ".join([generate_text(n, 5), *rng.sample(toxic_terms, 2)]), 1)
        for n in range(600, 660)
    ]
    sample_df = create_df(spark, rows, "text string, label int")
    expected = list(mine_terms(sample_df).items())
    monkeypatch.setattr(lexicon, "_FETCHED_AT_ONCE", 2)
    assert list(mine_terms(sample_df).items()) == expected and len(expected) > 2


def test_builtin_labelling_functions_detect_toxicity_without_labels(spark):
    remarks = [
        "you are such an idiot, you moron",
        "shut up, worthless loser",
        "what a pathetic, stupid clown",
    ]
    docs = create_df(
        spark,
        [
            (n, f"{generate_text(n, 50)} {remarks[n % 3] if n % 10 == 0 else ''}")
            for n in range(300)
        ],
    )
    scored_df = train_toxicity_model(docs, create_df(spark, [], _LABELS_SCHEMA)).score(
        docs
    )
    assert sorted(
        row.doc_id for row in scored_df.where("score > 0.5").collect()
    ) == list(range(0, 300, 10))


def test_training_collects_only_averaged_weights_in_small_chunks(spark, monkeypatch):
    docs = create_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(40)]
    )
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(40)], _LABELS_SCHEMA
    )
    original_collect = type(docs).collect
    chunk_sizes = []

    def collect_spy(df):
        rows = original_collect(df)
        chunk_sizes.extend(
            len(value)
            for row in rows
            for value in row
            if isinstance(value, bytes | bytearray)
        )
        return rows

    monkeypatch.setattr(type(docs), "collect", collect_spy)
    model = train_quality_model(
        docs,
        labels,
        TrainingConfig(shard_documents=10, epochs=1, min_steps_per_epoch=10),
    )
    assert model.embeddings.any()
    assert (
        sum(chunk_sizes) == sum(weights.nbytes for weights in model)
        and max(chunk_sizes) < 100_000
    )
