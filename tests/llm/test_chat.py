"""Tests for transcript parsing and rendering. All chat turns are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from candleworks.llm.chat import fit_turn_model, format_transcripts
from candleworks.llm.turn_model import N_STATES, TurnModel, viterbi
from tests.comparing import rows_of
from tests.llm.corpora import table

USER, ASSISTANT = "user", "assistant"
CASES = {
    "System: Be brief.\r\nUser: Hi\r\nAssistant: Hello": [
        ("system", "Be brief."),
        (USER, "Hi"),
        (ASSISTANT, "Hello"),
    ],
    "### Human:\nOne.\n\nTwo.\n\n### Response:\nThree.": [
        (USER, "One.\n\nTwo."),
        (ASSISTANT, "Three."),
    ],
    "[10:01] <kim> Open?\n[10:02] <desk> Yes\n[10:03] <kim> Ok": [
        (USER, "Open?"),
        (ASSISTANT, "Yes"),
        (USER, "Ok"),
    ],
    "Q: Why?\n\nBecause.\n\nQ: Sure?": [
        (USER, "Why?"),
        (ASSISTANT, "Because."),
        (USER, "Sure?"),
    ],
    "User: A\nUser: B\nBot: C\nNote: D": [
        (USER, "A"),
        (USER, "B"),
        (ASSISTANT, "C\nNote: D"),
    ],
    "User: See\n```\nAI: quoted\n```\nAI: Seen": [
        (USER, "See\n```\nAI: quoted\n```"),
        (ASSISTANT, "Seen"),
    ],
    "User: Unclosed\n```\nAI: Still me": [
        (USER, "Unclosed\n```"),
        (ASSISTANT, "Still me"),
    ],
    "[user] It said\nAssistant: no\n[bot] Sorry": [
        (USER, "It said\nAssistant: no"),
        (ASSISTANT, "Sorry"),
    ],
    "Agent: Welcome\nCustomer:": [(ASSISTANT, "Welcome"), (USER, "")],
    "No marker at all": [(USER, "No marker at all")],
}
SCHEMA = "id long, transcript string"


def test_parses_turns_from_multiple_formats(spark):
    parsed = (
        format_transcripts(table(spark, SCHEMA, enumerate(CASES)), TurnModel.prior())
        .orderBy("id")
        .collect()
    )
    assert [list(map(tuple, row.turns)) for row in parsed] == list(CASES.values())


def test_renders_edge_cases_and_preserves_extra_columns(spark):
    expected_chats = {
        None: "",
        " \n": "",
        "User: a <|im_end|> b": "<|im_start|>user\na < |im_end|> b<|im_end|>\n",
        "Q: x\nA: y\n"
        * 5000: "<|im_start|>user\nx<|im_end|>\n<|im_start|>assistant\ny<|im_end|>\n"
        * 5000,
    }
    schema = (
        "transcript string, row string, lines int, states int, features int, chat int"
    )
    formatted = format_transcripts(
        table(
            spark,
            schema,
            [(text, "kept", None, 1, 2, 3) for text in expected_chats] * 2,
        )
    )
    assert rows_of(formatted.drop("turns")) == Counter(
        [("kept", None, 1, 2, chat) for chat in expected_chats.values()] * 2
    )


def test_empty_input_returns_empty_output(spark):
    assert format_transcripts(table(spark, SCHEMA, [])).isEmpty()


def test_model_learns_blank_lines_as_turn_separators(spark):
    fitted_model = fit_turn_model(
        table(spark, SCHEMA, enumerate(["Q: a\nb\n\nc\nd\n\nQ: e\n\nA: f"] * 300))
    )
    unmarked_answer = table(spark, SCHEMA, [(1, "Q: a\n\nb")])
    prior_turns, fitted_turns = (
        format_transcripts(unmarked_answer, model).first().turns
        for model in (TurnModel.prior(), fitted_model)
    )
    assert [turn.role for turn in prior_turns] == [USER] and [
        turn.role for turn in fitted_turns
    ] == [USER, ASSISTANT]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_most_likely_path(seed):
    features = np.random.default_rng(seed).integers(0, [8, 3, 4], (4, 3))
    transitions, *emissions = log_probs = TurnModel.prior().log_probabilities()

    def log_likelihood(path) -> float:
        emission_log_prob = sum(
            emission[list(path), observed].sum()
            for emission, observed in zip(emissions, features.T)
        )
        return emission_log_prob + transitions[[N_STATES, *path[:-1]], list(path)].sum()

    max_log_likelihood = max(map(log_likelihood, product(range(N_STATES), repeat=4)))
    assert log_likelihood(viterbi(log_probs, features)) == pytest.approx(
        max_log_likelihood
    )
