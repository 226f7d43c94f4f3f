"""Tests for n-gram backoff scores against a recursive reference implementation."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candleworks.llm.hashed_words import hash_words
from candleworks.llm.language_model import compute_backoff_scores
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words, words

RNG = random.Random(1)
ROWS = [
    *((n, " ".join(generate_words(RNG, RNG.randrange(60), 30))) for n in range(80)),
    (90, "W1\tw1\nW2"),
    *EDGE_CASE_ROWS,
]


def count_ngrams(texts, order: int) -> Counter:
    """Count n-grams up to the given order. The empty n-gram holds the total word count."""
    spans = (
        (tokens, end, n)
        for tokens in map(words, texts)
        for end in range(len(tokens))
        for n in range(order + 1)
    )
    return Counter(
        tuple(tokens[end + 1 - n : end + 1]) for tokens, end, n in spans if n <= end + 1
    )


def reference_score(
    text: str | None, counts: Counter, held_out_counts: Counter, order: int
) -> tuple:
    def count(ngram: tuple) -> int:
        return counts[ngram] - held_out_counts[ngram]

    def score(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (count(ngram) + 1) / (count(()) + 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    tokens = words(text)
    ngrams = [
        tuple(tokens[max(0, end + 1 - order) : end + 1]) for end in range(len(tokens))
    ]
    n_backoffs = sum(len(ngram) > 1 and not count(ngram) for ngram in ngrams)
    return (
        len(tokens),
        n_backoffs,
        sum(not count((t,)) for t in tokens),
        sum(math.log10(score(g)) for g in ngrams),
    )


def assert_scores(scores_df, expected: list[tuple]) -> None:
    actual = sorted(scores_df.collect(), key=lambda row: str(row[:2]))
    for row, expected_row in zip(
        actual, sorted(expected, key=lambda row: str(row[:2])), strict=True
    ):
        perplexity = (
            10 ** (-expected_row[-1] / expected_row[1]) if expected_row[1] else None
        )
        assert tuple(row) == pytest.approx((*expected_row, perplexity))


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(3, 4000), (1, 1 << 20), (4, 1 << 20)]
)
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    counts = count_ngrams((text for _, text in ROWS), order)
    expected = [
        (doc_id, *reference_score(text, counts, count_ngrams([text], order), order))
        for doc_id, text in ROWS
    ]
    assert_scores(
        compute_backoff_scores(
            documents(spark, ROWS), order=order, block_bytes=block_bytes
        ),
        expected,
    )


@pytest.mark.parametrize("training", [ROWS[:40], []])
def test_scores_with_separate_training_corpus(spark, training):
    counts = count_ngrams((text for _, text in training), 3)
    expected = [
        (doc_id, *reference_score(text, counts, Counter(), 3))
        for doc_id, text in ROWS[30:]
    ]
    assert_scores(
        compute_backoff_scores(
            documents(spark, ROWS[30:]), documents(spark, training), block_bytes=50_000
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert_scores(
        compute_backoff_scores(documents(spark, rows)), [(1, 0, 0, 0, 0)] * len(rows)
    )


@given(st.lists(st.text("aAbé \n\x00😀", max_size=40), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = hash_words(pa.array(texts, pa.string()))
    expected = [words(text) for text in texts]
    assert actual.sizes.tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(actual.hashes.tolist(), sum(expected, []), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})
