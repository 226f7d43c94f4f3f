"""Tests for PII span detection and redaction. All names, addresses, numbers and secrets here are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from candleworks.llm.label_model import fit_label_model
from candleworks.llm.personal_data import (
    detect_pii_spans,
    redact,
    collect_spans_by_document,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, table


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    checksum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@b.c _d @ . . - + ( ) 0 7 00 255 256 0255 😀 é \n 1.2.3.4 10.0.300.1 12.5 4111111111111111 123456789".split(
        " "
    ),
    *(
        " ",
        " ",
        "4111 1111-1111 1111",
        "+1 (586) 555-8430",
        "jo.81@mail7.example.com",
        "4222222222222",
    ),
]
EXTRA_PII_CASES = {
    "Call me on (415) 555-2671 tomorrow.": ("local_phone", "(415) 555-2671"),
    "😀 Her SSN is 219-09-9999.": ("national_id", "219-09-9999"),
    "Pay to DE89 3704 0044 0532 0130 00 today": ("iban", "DE89 3704 0044 0532 0130 00"),
    'export password="9fe87309f41074dfa9"': ("secret", "9fe87309f41074dfa9"),
    "write to jo [at] example [dot] org": (
        "spelled_email",
        "jo [at] example [dot] org",
    ),
    "Contact Maria Invented about it": ("name", "Maria Invented"),
    "she was born on 1980-02-29": ("birth_date", "1980-02-29"),
    "it went to 12 Nowhere Street again": ("address", "12 Nowhere Street"),
    "my card 4111 1111 1111 1112 has a typo": ("card", "4111 1111 1111 1112"),
}
CLEAN = [
    "Released on 2024-01-20 as version 1.2.300.4",
    "see commit 9fe87309f41074dfa9 and order 415-555-2671",
    "The Northern Lights were 42 times as bright. Ha Ha Ha Ha",
    "password=xxxxxxxxxxxxxxxx1",
]


def collect_spans_by_row(spark, rows: list[tuple]) -> list[tuple]:
    docs = documents(spark, rows)
    return collect_spans_by_document(docs, detect_pii_spans(docs)).collect()


def test_base_spans_match_reference_patterns(spark):
    def find_reference_spans(text: str | None) -> tuple:
        matches = (
            (kind, m, is_valid)
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for m in re.finditer(pattern, text or "")
        )
        return tuple(
            (kind, *match.span())
            for kind, match, is_valid in matches
            if is_valid(match[0])
        )

    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(25)))) for n in range(600)
    ]
    rows += [*EDGE_CASE_ROWS, (None, "a@b.c_d@e.f"), *[(7, "twice 1.1.1.1")] * 2]
    actual = collect_spans_by_row(spark, rows)
    base_spans = Counter(
        (doc_id, tuple((s.kind, s.start, s.end) for s in spans if s.base))
        for doc_id, spans in actual
    )
    assert base_spans == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )
    for _, spans in actual:
        assert all(
            a.base or a is b or a.end <= b.start or b.end <= a.start
            for a in spans
            for b in spans
        )


def test_voting_detects_additional_pii_without_false_positives(spark):
    texts = [*EXTRA_PII_CASES, *CLEAN, "phone +1 (415) 555-2671"]
    actual = {
        texts[doc_id]: [
            (span.kind, texts[doc_id][span.start : span.end])
            for span in spans
            if not span.base
        ]
        for doc_id, spans in collect_spans_by_row(spark, list(enumerate(texts)))
    }
    assert actual == {
        text: [EXTRA_PII_CASES[text]] if text in EXTRA_PII_CASES else []
        for text in texts
    }


def test_detects_pii_after_very_long_character_runs(spark):
    runs = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "A" + "b" * 300_000,
    ]
    for doc_id, spans in collect_spans_by_row(
        spark, [(n, f"{run}, x@y.z 1") for n, run in enumerate(runs)]
    ):
        assert [(span.kind, span.start) for span in spans] == [
            ("email", len(runs[doc_id]) + 2)
        ]


def test_redaction_masks_every_span_and_nothing_else(spark):
    expected_by_text = {
        "😀 a@b.c, +4111111111111111 or 1.2.3.4@x.y!": "😀 [EMAIL], +[CARD] or [EMAIL]!",
        "": "",
        None: None,
    }
    docs = documents(spark, [(None, text) for text in expected_by_text] * 2)
    redacted_df = redact(docs, detect_pii_spans(docs))
    assert redacted_df.dtypes == docs.dtypes
    assert Counter(row.text for row in redacted_df.collect()) == Counter(
        2 * list(expected_by_text.values())
    )


def test_empty_input_has_no_spans(spark):
    assert collect_spans_by_row(spark, []) == []


def test_label_model_learns_reliabilities_and_informative_feature_without_labels(spark):
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.9, 0.75, 0.6])
    y_true = rng.choice([-1, 1], (6000, 1))
    votes = np.where(rng.random((6000, 4)) < reliabilities, y_true, -y_true) * (
        rng.random((6000, 4)) < 0.8
    )
    features = (rng.random((6000, 2)) < 0.5 + y_true * [0.4, 0]).astype(int)
    df = table(
        spark,
        "votes array<int>, features array<int>",
        zip(votes.tolist(), features.tolist()),
    )
    model = fit_label_model(df, 4, 2)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.04)
    assert model.weights[0] > 0.5 > abs(model.weights[1])
    scores = np.array(df.select(model.probability(df.votes, df.features)).collect())
    assert ((scores > 0.5) == (y_true > 0)).mean() > (
        np.sign(votes.sum(axis=1)) == y_true[:, 0]
    ).mean()
