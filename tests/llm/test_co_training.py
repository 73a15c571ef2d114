"""Tests for the quality classifier: held-out accuracy and co-training between views."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from termsieve.llm import queries
from termsieve.llm.co_training import (
    CoTrainingConfig,
    fit_quality_model,
    score_documents,
)
from termsieve.llm.sparse_logistic import fit_scorer
from tests.llm import corpora
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, spam boolean"


def test_held_out_accuracy_and_calibration_on_sample_dataset(spark, large_dir):
    docs = queries.load(spark, large_dir, "documents")
    labels = queries.fault_labels(spark, large_dir)
    held_out = docs.where("pmod(hash(text), 5) = 0")
    model = fit_quality_model(docs, labels.join(held_out, "doc_id", "left_anti"))
    scored = score_documents(held_out, model).join(labels, "doc_id").toPandas()
    assert scored.kept[~scored.low_quality & ~scored.toxic].mean() > 0.99
    assert scored.kept[scored.low_quality].mean() < 0.03
    assert scored.kept[scored.toxic].mean() < 0.2
    for label in ("low_quality", "toxic"):
        assert abs(scored[f"p_{label}"].mean() - scored[label].mean()) < 0.02
        assert np.mean((scored[f"p_{label}"] - scored[label]) ** 2) < 0.025


def test_co_training_learns_features_absent_from_labelled_data(spark):
    # Synthetic spam. Labels cover one spam word and one spam host; the others co-occur with them.
    cases = [
        ("news", "paper"),
        ("casino", "farm"),
        ("pills", "farm"),
        ("casino", "mill"),
    ]
    cases = (
        cases[:2] * 150
        + cases * 60
        + [("pills", "new"), ("other", "mill"), ("news", "new")]
    )
    rng = random.Random(17)
    texts = [f"{word} {corpora.generate_text(rng, 30)}" for word, _ in cases]
    docs = corpora.documents(spark, texts, sources=[host for _, host in cases])
    labels = spark.createDataFrame([(n, n % 2 == 1) for n in range(300)], LABELS_SCHEMA)
    eval_df = docs.where(f"doc_id >= {len(cases) - 3}")
    probabilities = []
    for rounds in (0, 2):
        model = fit_quality_model(
            docs, labels, CoTrainingConfig(exchanges=rounds, confidence=0.8)
        )
        probabilities.append(
            [
                p
                for _, p in collect_sorted_rows(
                    score_documents(eval_df, model), "doc_id", "p_spam"
                )
            ]
        )
    assert min(model.faults["spam"].taught.values()) >= 60
    (pills_baseline, mill_baseline, _), (p_pills, p_mill, p_news) = probabilities
    assert (
        p_pills > max(pills_baseline, 0.9)
        and p_mill > max(mill_baseline, 0.9)
        and p_news < 0.5
    )


def test_few_markers_predict_positive_and_duplicated_words_are_not_markers():
    def encode_features(feature_sets):
        return pa.array(
            [np.array(features, np.int32).tobytes() for features in feature_sets]
        )

    rng = random.Random(22)
    insults = range(40)
    duplicated = range(40, 60)
    neutral = range(60, 500)
    toxic = [rng.sample(insults, 10) + rng.sample(neutral, 20) for _ in range(200)]
    near_duplicates = [
        [*insults[:10], *duplicated, *rng.sample(neutral, 1)] for _ in range(20)
    ]
    clean = [rng.sample(neutral, 30) for _ in range(1800)]
    scorer = fit_scorer(
        encode_features(toxic + near_duplicates + clean), np.arange(2020) < 220
    )
    assert sorted(scorer.features[scorer.is_marker]) == list(insults)
    mildly_toxic = [
        rng.sample(insults, 2) + rng.sample(neutral, 28) for _ in range(200)
    ]
    non_toxic = [
        rng.sample(duplicated, 5) + rng.sample(neutral, 25) for _ in range(200)
    ]
    assert scorer.log_odds(encode_features(mildly_toxic)).min() > 0
    assert scorer.log_odds(encode_features(non_toxic)).max() < 0


def test_handles_edge_case_rows_with_capped_training_sample(spark):
    rng = random.Random(18)
    texts = [corpora.generate_text(rng, 30) + " casino" * (n % 2) for n in range(200)]
    edge_cases = [
        *corpora.EDGE_CASE_TEXTS[:3] * 2,
        corpora.generate_text(rng, 200_000),
        texts[0],
        texts[1],
    ]
    ids = [*range(200), *[None] * 7, 0, 1]
    hosts = [None] * 209
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, texts + edge_cases, ids, hosts), "kept", "p_spam"
    )
    label_rows = [(n, n % 2 == 1) for n in range(200)]
    label_rows += [(1, False), (2, None), (None, True), (999, True)]
    config = CoTrainingConfig(max_labelled=80, exchanges=1)
    model = fit_quality_model(
        docs, spark.createDataFrame(label_rows, LABELS_SCHEMA), config
    )
    result_df = score_documents(docs, model)
    predictions = result_df.select("text", "kept").collect()
    assert len(predictions) == 209
    for text, kept in predictions:
        assert kept == bool(text and text.strip() and "casino" not in text)
    corpora.assert_conflicting_columns_preserved(result_df)


def test_keeps_non_empty_texts_when_there_are_no_labels(spark):
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    for texts, expected in (
        ([], []),
        (["some words", None], [(0, True, 0.5), (1, False, 0.5)]),
    ):
        docs = corpora.documents(spark, texts)
        result_df = score_documents(docs, fit_quality_model(docs, labels))
        assert collect_sorted_rows(result_df, "doc_id", "kept", "p_spam") == expected
