"""A hidden Markov model of transcript lines. States encode the speaker's role and whether a line starts a turn."""

from dataclasses import dataclass
from typing import Self

import numpy as np

ROLES = ("system", "user", "assistant")

# States 0 to 2 start a turn for each role, and states 3 to 5 continue it.
N_STATES = 2 * len(ROLES)

# The three observed features of a line. A marker is "foreign" if its punctuation differs from the transcript's style.
MARKERS = ("none", *ROLES, "first_name", "second_name", "other_label", "foreign")
OPENINGS = ("after_text", "after_blank", "after_bare_marker")
SHAPES = ("prose", "question", "indented", "blank", "fence")

_IMPOSSIBLE_LOG_PROB = -1e9


@dataclass(frozen=True)
class TurnModel:
    """Observed counts or pseudocounts for `transitions` (last row: initial state) and per-feature `emissions`."""

    transitions: np.ndarray
    emissions: tuple[np.ndarray, ...]

    @classmethod
    def prior(cls) -> Self:
        """Return the prior model, with pseudocounts equivalent to about 100 lines per state."""
        next_state = [[1, 42, 2, 55, 0, 0], [1, 2, 42, 0, 55, 0], [1, 42, 2, 0, 0, 55]]
        markers = [
            [2, 90, 0.01, 0.01, 0.1, 0.1, 5, 0.1],
            [4, 0.01, 70, 0.01, 24, 0.1, 1, 0.1],
        ]
        markers += [[4, 0.01, 0.01, 70, 0.1, 24, 1, 0.1]] + 3 * [
            [94, 0.02, 0.02, 0.02, 0.02, 0.02, 3, 3]
        ]
        openings = 3 * [[40, 60, 0.1]] + 3 * [[80, 10, 10]]
        shapes = [
            [94, 4, 1, 0.01, 1],
            [68, 30, 1, 0.01, 1],
            [90, 8, 1, 0.01, 1],
        ] + 3 * [[60, 5, 10, 22, 3]]
        transitions = np.array([*next_state, *next_state, [30, 65, 5, 0, 0, 0]], float)
        return cls(
            transitions,
            tuple(np.array(table, float) for table in (markers, openings, shapes)),
        )

    def log_probabilities(self) -> list[np.ndarray]:
        """Return row-normalized log probabilities: the transition matrix followed by the emission matrices."""
        tables = (self.transitions, *self.emissions)
        probs = (table / table.sum(axis=1, keepdims=True) for table in tables)
        return [
            np.log(
                table, out=np.full(table.shape, _IMPOSSIBLE_LOG_PROB), where=table > 0
            )
            for table in probs
        ]


def viterbi(log_probabilities: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    """Decode the most likely states from one feature row per line. Turns cannot start inside a closed code fence."""
    transitions, *emissions = log_probabilities
    emission_scores = sum(
        table[:, observed].T for table, observed in zip(emissions, features.T)
    )
    is_fence = features[:, 2] == SHAPES.index("fence")
    fences_before = np.cumsum(is_fence) - is_fence
    emission_scores[
        (fences_before % 2 == 1) & (fences_before < is_fence.sum()), : len(ROLES)
    ] = _IMPOSSIBLE_LOG_PROB

    backpointers = np.zeros(emission_scores.shape, np.int8)
    states = np.zeros(len(emission_scores), np.int8)
    best_scores = path_scores = transitions[-1:]
    for line, line_scores in enumerate(emission_scores):
        backpointers[line], best_scores = (
            path_scores.argmax(axis=0),
            path_scores.max(axis=0) + line_scores,
        )
        path_scores = best_scores[:, None] + transitions[:-1]
    state = best_scores.argmax()
    for line in reversed(range(len(emission_scores))):
        states[line], state = state, backpointers[line, state]
    return states
