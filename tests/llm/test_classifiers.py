"""Tests for the toxicity and quality classifiers: gradients, held-out accuracy and edge cases.

All texts are synthetic.
"""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from candleworks.llm import attention, queries, text_cnn
from candleworks.llm.passages import passage_bags
from candleworks.llm.quality import fit_quality_model, score_quality
from candleworks.llm.toxicity import calibrate_thresholds, classify_toxicity
from candleworks.llm.training import SampleLimits, sample_labelled_texts
from tests.comparing import rows_of
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    table,
)

LABEL_SCHEMA = "doc_id long, label int"


def make_labeled_texts(
    marker_tokens: list[str], n_texts: int, seed: int
) -> tuple[list[str], np.ndarray]:
    """Generate texts and binary labels. Every third text is positive and has `marker_tokens` at a random position."""
    rng, texts = random.Random(seed), []
    for i in range(n_texts):
        tokens = generate_words(rng, rng.randrange(5, 400))
        position = rng.randrange(len(tokens))
        texts.append(
            " ".join(
                tokens[:position] + marker_tokens * (i % 3 == 0) + tokens[position:]
            )
        )
    return texts, (np.arange(n_texts) % 3 == 0).astype(int)


def assert_gradients(
    weights: dict, gradients: dict, predict_fn, labels: np.ndarray
) -> None:
    def loss(name: str, step: np.ndarray) -> float:
        predicted = predict_fn(weights | {name: weights[name] + step})
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    for name, gradient in gradients.items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert loss(name, step) - loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=0.02
        ), name


def test_attention_gradients_match_finite_differences():
    texts, labels = make_labeled_texts(["###"] * 30, 12, seed=1)
    bags = passage_bags(pa.array(texts))
    weights = attention.fit(bags, labels, steps=5)
    gradients = attention.compute_gradients(weights, bags, labels)
    assert_gradients(
        weights,
        gradients,
        lambda perturbed: attention.forward(perturbed, bags).scores,
        labels,
    )


def test_cnn_gradients_match_finite_differences(monkeypatch):
    original_embed = text_cnn._embed
    texts, labels = make_labeled_texts(["blorf"], 12, seed=1)
    weights = text_cnn.fit(pa.array(texts), labels, steps=3)
    monkeypatch.setattr(
        text_cnn,
        "_embed",
        lambda weights, hashes, own_labels=None: original_embed(weights, hashes),
    )
    gradients, hashes, token_gradients = text_cnn.gradients(
        weights, text_cnn.words_of(pa.array(texts)), labels
    )
    gradients["embeddings"] = np.zeros_like(weights["embeddings"])
    for indices in text_cnn._double_hash_indices(hashes, text_cnn.EMBEDDING_ROWS):
        np.add.at(gradients["embeddings"], indices, token_gradients)
    assert_gradients(
        weights,
        gradients,
        lambda perturbed: text_cnn.predict(perturbed, pa.array(texts)),
        labels,
    )


def test_wide_cnn_filters_capture_word_order():
    def make_examples(seed: int) -> tuple[pa.Array, np.ndarray]:
        rng = random.Random(seed)
        labels = np.arange(400) % 2
        phrases = ("rot go" if label == 0 else "go rot" for label in labels)
        return (
            pa.array(
                " ".join(
                    [*generate_words(rng, 4, 20), phrase, *generate_words(rng, 4, 20)]
                )
                for phrase in phrases
            ),
            labels,
        )

    texts, labels = make_examples(2)
    assert (
        (text_cnn.predict(text_cnn.fit(*make_examples(1)), texts) > 0.5) == labels
    ).mean() > 0.95


def test_attention_focuses_on_discriminative_passage():
    texts, labels = make_labeled_texts(["$$$", "WIN!!"] * 20, 300, seed=1)
    weights = attention.fit(passage_bags(pa.array(texts)), labels)
    tokens = generate_words(random.Random(0), 64 * 12)
    tokens[64 * 9 : 64 * 10] = ["$$$", "WIN!!"] * 32
    result = attention.forward(weights, passage_bags(pa.array([" ".join(tokens)])))
    assert (
        result.attention.argmax() == 9
        and result.attention[9] > 0.5
        and result.scores[0] > 0.9
    )


def test_detects_toxicity_at_end_of_long_text_and_accepts_edge_cases(spark):
    texts, labels = make_labeled_texts(["blorf"], 200, seed=1)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9100, f"{LONG_TEXT} “BLORF”!", "unlabelled language"),
    ]
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [*enumerate(labels.tolist()), (1, None), (None, 1), (0, 1), (77777, 1)],
    )
    classified = classify_toxicity(documents(spark, rows), labels_df)
    toxic_ids = {9100, *np.flatnonzero(labels)}
    assert rows_of(classified, "doc_id", "rejected") == Counter(
        (row[0], row[0] in toxic_ids) for row in rows
    )
    assert len(rows_of(classified.filter("doc_id IN (9001, 9002, 9003)"), "score")) == 1


def test_quality_scores_cover_edge_cases_and_depend_only_on_text(spark):
    texts, labels = make_labeled_texts(["###"] * 60, 90, seed=1)
    docs = documents(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS, (9100, texts[0], "de", "elsewhere")]
    )
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [*enumerate(labels.tolist()), (9001, 0), (1, None), (None, 1)],
    )
    scored_rows = (
        score_quality(docs, fit_quality_model(docs, labels_df))
        .select("doc_id", "score")
        .collect()
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[9001] == scores[9002] and scores[0] == scores[9100] > 0.9


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_empty_labels_give_no_rejections_and_neutral_quality_scores(spark, rows):
    docs = documents(spark, rows)
    empty_labels = table(spark, LABEL_SCHEMA, [])
    assert list(rows_of(classify_toxicity(docs, empty_labels), "rejected")) == [
        (False,)
    ] * len(rows)
    assert list(
        rows_of(score_quality(docs, fit_quality_model(docs, empty_labels)), "score")
    ) == [(0.5,)] * len(rows)


def test_calibrates_thresholds_per_language_with_fallback_for_few_labels(spark):
    rows = 20 * [
        ("high", 0.555, 0),
        ("high", 0.9, 1),
        (None, 0.01, 0),
        (None, 0.125, 1),
    ] + [("few", 0.8, 0)]
    scores = table(
        spark,
        "doc_id long, lang string, score double",
        [(n, *row[:2]) for n, row in enumerate(rows)],
    )
    labels = table(spark, LABEL_SCHEMA, [(n, row[2]) for n, row in enumerate(rows)])
    assert dict(calibrate_thresholds(scores, labels).collect()) == {
        "high": 0.56,
        None: 0.12,
        "few": 0.3,
    }


@pytest.mark.parametrize(
    ("bound", "size"), [(SampleLimits(rows=7), 7), (SampleLimits(bytes=205), 20)]
)
def test_sample_respects_limits_and_is_independent_of_partitioning(spark, bound, size):
    rows = [(n, f"text {n % 50:5}") for n in range(99)]
    labels = table(spark, LABEL_SCHEMA, [(n, 1) for n in range(99)])
    sample_a, sample_b = (
        rows_of(
            sample_labelled_texts(
                documents(spark, rows, n_partitions), labels, bound, seed=0
            )
        )
        for n_partitions in (1, 5)
    )
    assert sample_a == sample_b and len(sample_a) == sample_a.total() == size


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(queries.toxicity, "toxic", 0.93), (queries.quality, "quality", 0.97)],
)
def test_balanced_accuracy_on_held_out_labels(spark, large_tables, query, label, least):
    labels = queries.read_corpus_table(spark, large_tables, "labels")
    confusion = rows_of(
        query(spark, large_tables).filter("held_out").join(labels, "doc_id"),
        label,
        "predicted",
    )
    assert (
        np.mean(
            [
                confusion[cls, cls] / (confusion[cls, 0] + confusion[cls, 1])
                for cls in (0, 1)
            ]
        )
        >= least
    )
