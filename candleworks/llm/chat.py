"""Parse plain-text transcripts in common layouts into turns with roles, and render them as ChatML."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from candleworks.functions.logic import pushdown_barrier, evaluate_once
from candleworks.llm.hashed_words import sizes_to_offsets, flatten_lists, to_list_array
from candleworks.llm.scratch import working_tables
from candleworks.llm.text import strip_whitespace
from candleworks.llm.turn_model import (
    MARKERS,
    N_STATES,
    OPENINGS,
    ROLES,
    SHAPES,
    TurnModel,
    viterbi,
)

# Lowercase speaker labels recognized for each role.
ROLE_LABELS = {
    "system": ("context", "instructions", "sistema", "sys", "system", "système"),
    "user": (
        "benutzer",
        "customer",
        "human",
        "q",
        "question",
        "user",
        "usuario",
        "utilisateur",
    ),
    "assistant": (
        "a",
        "agent",
        "ai",
        "answer",
        "asistente",
        "assistant",
        "assistent",
        "bot",
        "model",
        "response",
    ),
}

# ChatML tokens that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# An optional timestamp followed by a delimited label: "User:", "### Human:", "**Ana:**", "[bot]", "<|user|>".
_MARKER_PATTERN = (
    r"^(?:\[[0-9:]{4,8}\] )?(#{1,4} |\*\*|\[|<\|?|)(\p{L}[\p{L}\p{N}_]{0,19}(?: \p{Lu}\p{L}{0,19})?)"
    r"(:\*\*|\*\*:|\]:?|\|?>|:)(?: |$)"
)


def fit_turn_model(transcripts: DataFrame, iterations: int = 2) -> TurnModel:
    """Fit a turn model on all `transcript` values with unsupervised Viterbi training, starting from the prior."""
    model = TurnModel.prior()
    with working_tables(transcripts.sparkSession) as write:
        features = write(
            _featurize_transcripts(transcripts.select("transcript")).select("features")
        )
        for _ in range(iterations):
            model = _reestimate_model(
                features.withColumn("states", _decode_states(model))
            )
    return model


def format_transcripts(
    transcripts: DataFrame, model: TurnModel | None = None
) -> DataFrame:
    """Replace `transcript` with its parsed `turns` (role, text) and their ChatML rendering in `chat`.

    Roles and turn boundaries come from the Viterbi path of `model`, which by default is fitted on these transcripts.
    This handles unmarked turns and named speakers, and ignores markers that are quoted or inside a code fence.
    Markers and whitespace around each turn are stripped; all other text is preserved without truncation.

    A null or blank transcript yields no turns and an empty chat. Rows are parsed independently, so duplicates are
    preserved and empty input produces empty output. Ties between roles are broken by `ROLES` order. Other columns,
    including null values, pass through unchanged, but existing `turns` and `chat` columns are overwritten.
    """
    decoded = _featurize_transcripts(transcripts).withColumn(
        "states", _decode_states(model or fit_turn_model(transcripts))
    )
    parsed = decoded.select("row", pushdown_barrier(_split_turns()).alias("turns"))
    row = (
        col("row")
        .withField("turns", col("turns"))
        .withField("chat", render_chatml(col("turns")))
    )
    return parsed.select(row.dropFields("transcript").alias("row")).select("row.*")


def render_chatml(turns: Column) -> Column:
    """Render an array of (role, text) as ChatML, escaping control tokens in the text so they cannot end a turn."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(turn.text, r"<(?=\|im_(start|end)\|>)", "< ")
        return concat(lit(TURN_START), turn.role, lit("\n"), text, lit(f"{TURN_END}\n"))

    return array_join(transform(turns, render_turn), "")


def _reestimate_model(decoded: DataFrame) -> TurnModel:
    """Add decoded counts to the prior, collecting only one count per state transition and feature combination."""
    line_expr = f"(nvl(get(states, i - 1), {N_STATES}), state, features[i])"
    lines = decoded.selectExpr(f"inline(transform(states, (state, i) -> {line_expr}))")
    model = TurnModel.prior()
    for prev_state, state, features, count in (
        lines.groupBy(*lines.columns).count().collect()
    ):
        model.transitions[prev_state, state] += count
        for emission_counts, observation in zip(model.emissions, features):
            emission_counts[state, observation] += count
    return model


def _featurize_transcripts(transcripts: DataFrame) -> DataFrame:
    """Return each `row` with its transcript cleared, the parsed `lines`, and three `features` per line."""
    text = strip_whitespace(coalesce(col("transcript").cast("string"), lit("")))

    def parse_line(line: Column) -> Column:
        prefix, label, suffix = (
            regexp_extract(line, _MARKER_PATTERN, group) for group in (1, 2, 3)
        )
        return struct(
            line.alias("text"),
            lower(label).alias("label"),
            concat(prefix, suffix).alias("style"),
        )

    lines = transform(
        when(text != "", split(text, r"\r?\n")).otherwise(array()), parse_line
    )
    row = struct("*").withField("transcript", lit("")).alias("row")
    parsed = transcripts.select(row, pushdown_barrier(lines).alias("lines"))
    return parsed.withColumn(
        "features",
        pushdown_barrier(evaluate_once(_detect_conventions(), _line_features)),
    )


def _has_role_label(line: Column, roles: tuple[str, ...] = ROLES) -> Column:
    return line.label.isin([label for role in roles for label in ROLE_LABELS[role]])


def _detect_conventions() -> Column:
    """Detect the `style` of a transcript's first marker and, unless it uses role labels, its two speaker `names`."""

    def add_speaker_names(style: Column) -> Column:
        matching_lines = F.filter("lines", lambda line: line.style == style)
        labels = array_distinct(
            F.filter(matching_lines, lambda line: ~_has_role_label(line)).label
        )
        has_user_label = exists(
            matching_lines, lambda line: _has_role_label(line, ("user",))
        )
        return struct(
            style.alias("style"),
            F.slice(labels, 1, when(has_user_label, 0).otherwise(2)).alias("names"),
        )

    return evaluate_once(
        get(F.filter("lines", lambda line: line.label != ""), 0).style,
        add_speaker_names,
    )


def _line_features(conventions: Column) -> Column:
    def encode_first_match(symbols: tuple[str, ...], **conditions: Column) -> Column:
        return coalesce(
            *(
                when(condition, symbols.index(name))
                for name, condition in conditions.items()
            ),
            lit(0),
        )

    def featurize_line(line: Column, index: Column) -> Column:
        prev_text = get("lines", index - 1).text
        marker = encode_first_match(
            MARKERS,
            none=line.label == "",
            foreign=line.style != conventions.style,
            **{role: _has_role_label(line, (role,)) for role in ROLES},
            first_name=line.label == get(conventions.names, 0),
            second_name=line.label == get(conventions.names, 1),
            other_label=lit(True),
        )
        opening = encode_first_match(
            OPENINGS,
            after_blank=(index == 0) | (strip_whitespace(prev_text) == ""),
            after_bare_marker=prev_text.rlike(f"{_MARKER_PATTERN}$"),
        )
        shape = encode_first_match(
            SHAPES,
            blank=strip_whitespace(line.text) == "",
            fence=line.text.rlike(f"^(?:{_MARKER_PATTERN})?```[^`]*$"),
            indented=line.text.rlike(r"^(\s|> |[-*] |[0-9]+\. )"),
            question=line.text.endswith("?"),
        )
        return array(marker, opening, shape)

    return transform("lines", featurize_line)


def _decode_states(model: TurnModel) -> Column:
    log_probabilities = model.log_probabilities()

    @arrow_udf("array<tinyint>")
    def decode(transcripts: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(transcripts).to_numpy()
        features = flatten_lists(pc.list_flatten(transcripts)).reshape(
            -1, len(model.emissions)
        )
        paths = [
            viterbi(log_probabilities, lines)
            for lines in np.split(features, sizes_to_offsets(sizes)[1:-1])
        ]
        return to_list_array(np.concatenate(paths), sizes)

    return decode("features")


def _split_turns() -> Column:
    def split_at(starts: Column) -> Column:
        def build_turn(start: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), size("lines"))
            text = array_join(F.slice("lines", start + 1, end - start).text, "\n")
            content = regexp_replace(text, rf"(?m)\A{_MARKER_PATTERN}", "")
            return struct(
                lit(list(ROLES))[col("states")[start]].alias("role"),
                strip_whitespace(content).alias("text"),
            )

        return transform(starts, build_turn)

    turn_starts = array_compact(
        transform("states", lambda state, index: when(state < len(ROLES), index))
    )
    return evaluate_once(turn_starts, split_at)
