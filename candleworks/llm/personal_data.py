"""PII detection with weak supervision: labeling functions vote on candidate spans and a label model weights the votes.

No labelled data is needed. Full texts are only scanned; just the candidates and short contexts are shuffled and stored.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    format_string,
    isnull,
    lead,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from candleworks.functions.logic import evaluate_once
from candleworks.llm.label_model import fit_label_model
from candleworks.llm.rows import (
    ROW_KEY,
    join_null_safe,
    select_keyed_texts,
    row_key_columns,
    join_by_row_key,
)
from candleworks.llm.scratch import materialize
from candleworks.llm.span_kinds import NEGATIVE_CUES, SPAN_KINDS, SpanKind

_CONTEXT_CHARS = 32


def detect_pii_spans(
    docs: DataFrame, kinds: Sequence[SpanKind] = SPAN_KINDS, threshold: float = 0.6
) -> DataFrame:
    """Return one row per PII span: `ROW_KEY`, `kind_no`, `kind`, `start`, `end`, `base` and `probability`.

    Offsets are in code points and `end` is exclusive. Base spans (leftmost matches of a base kind that pass its check)
    are always kept. Any other candidate is kept if its probability reaches `threshold` both with and without the span
    features, and it overlaps neither a base span nor an earlier accepted candidate. Null or empty texts have no spans,
    duplicate rows count once, and other columns are ignored.
    """
    votes = _labeler_votes(kinds)
    features = _span_features(kinds)
    candidates = materialize(
        _find_candidates(docs, kinds).select(
            *ROW_KEY,
            "kind_no",
            "start",
            "end",
            _dispatch_by_kind(
                kinds, lambda kind: kind.check(col("value")) if kind.base else None
            ).alias("base"),
            array(*votes).alias("votes"),
            array(*(feature.cast("int") for feature in features)).alias("features"),
        )
    )
    model = fit_label_model(candidates, len(votes), len(features))
    probability = model.probability(col("votes"), col("features"))
    scored = candidates.fillna({"base": False}).withColumn("probability", probability)
    accepted = scored.filter(
        col("base")
        | (least("probability", model.probability(col("votes"))) >= threshold)
    )
    kind_name = lit([kind.name for kind in kinds])[col("kind_no")].alias("kind")
    return _drop_overlaps(accepted).select(
        *ROW_KEY, "kind_no", kind_name, "start", "end", "base", "probability"
    )


def collect_spans_by_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and its `spans` from `detect_pii_spans`, sorted by kind and start (empty if none)."""
    span = struct("kind_no", "start", "end", "kind", "base", "probability")
    spans_by_doc = spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    joined = join_null_safe(
        docs.select(*row_key_columns()), spans_by_doc, ROW_KEY, "left"
    )
    return joined.selectExpr("doc_id", "nvl(spans, array()) AS spans")


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span from `detect_pii_spans` with a tag for its kind, such as `[EMAIL]`, keeping all columns.

    Overlapping spans are merged and tagged with the first span's kind. Texts without spans, null or not, are unchanged.
    """
    preceding = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("start", "kind_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.withColumn(
        "gap", coalesce(F.max("end").over(preceding), lit(0))
    ).groupBy(*ROW_KEY)
    marks = expr(
        "sort_array(collect_list(struct(gap, start, kind)) FILTER (WHERE start >= gap)) AS marks"
    )
    joined = join_by_row_key(docs, gaps.agg(marks, F.max("end").alias("rest")), "left")
    text = col("document.text")

    def redact_through_last_span(characters: Column) -> Column:
        def format_gap_and_tag(mark: Column) -> Column:
            gap = array_join(
                F.slice(characters, mark.gap + 1, mark.start - mark.gap), ""
            )
            return format_string("%s[%s]", gap, upper(mark.kind))

        return array_join(transform("marks", format_gap_and_tag), "")

    redacted = concat(
        evaluate_once(split(text, ""), redact_through_last_span),
        substr(text, col("rest") + 1),
    )
    document = col("document").withField(
        "text", when(isnull("marks"), text).otherwise(redacted)
    )
    return joined.select(document.alias("document")).select("document.*")


def _find_candidates(docs: DataFrame, kinds: Sequence[SpanKind]) -> DataFrame:
    """Return every match of each kind's pattern with its `value`, `start`, `end` and `before`/`after` context.

    Splitting on a pattern gives the gaps between matches; offsets are the cumulative length of gaps and matches.
    """
    prefilters = list(dict.fromkeys(kind.clue for kind in kinds))
    texts = select_keyed_texts(docs).withColumn(
        "clues", array(*(col("text").rlike(regex) for regex in prefilters))
    )

    def split_into_segments(kind: SpanKind) -> Column:
        gaps = split("text", kind.pattern)
        values = regexp_extract_all("text", lit(kind.pattern), 0)
        pairs = arrays_zip(gaps.alias("gap"), values.alias("value"))
        return when(
            col("clues")[prefilters.index(kind.clue)] & col("text").rlike(kind.pattern),
            pairs,
        )

    segments = (
        texts.select(
            *ROW_KEY,
            posexplode(array(*map(split_into_segments, kinds))).alias(
                "kind_no", "pieces"
            ),
        )
        .select(*ROW_KEY, "kind_no", posexplode("pieces").alias("piece_no", "piece"))
        .selectExpr(
            *ROW_KEY,
            "kind_no",
            "piece_no",
            "piece.value",
            "length(piece.gap) + length(piece.value) AS advance",
            f"right(piece.gap, {_CONTEXT_CHARS}) AS before",
            "left(piece.gap, 1) AS gap_start",
        )
        .distinct()
    )
    window = Window.partitionBy(*ROW_KEY, "kind_no").orderBy("piece_no")
    spans = segments.withColumns(
        {"end": F.sum("advance").over(window), "after": lead("gap_start").over(window)}
    )
    return spans.filter("value IS NOT NULL").withColumn(
        "start", col("end") - length("value")
    )


def _dispatch_by_kind(
    kinds: Sequence[SpanKind], build_predicate: Callable[[SpanKind], Column | None]
) -> Column:
    """Evaluate the predicate for each candidate's kind, returning null if that kind has none."""
    predicates = (
        (kind_no, build_predicate(kind)) for kind_no, kind in enumerate(kinds)
    )
    cases = [
        when(col("kind_no") == kind_no, result)
        for kind_no, result in predicates
        if result is not None
    ]
    return coalesce(*cases, lit(None).cast("boolean"))


def _labeler_votes(kinds: Sequence[SpanKind]) -> list[Column]:
    """Return the votes of three regex, two gazetteer and three context labeling functions.

    Each votes for a single class or abstains, because a rule that reliably identifies negatives may not reliably
    identify positives.
    """
    value = col("value")
    before = col("before")
    after = col("after")

    def matches_gazetteer(gazetteer: str | None) -> Column | None:
        return None if gazetteer is None else value.rlike(f"(?iu){gazetteer}")

    def has_preceding_cue(cues: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})({cues})(?!\p{{L}})[^\n0-9]{{0,16}}\z")

    def vote(condition: Column, label: int) -> Column:
        return when(condition, label).otherwise(0)

    is_well_formed = _dispatch_by_kind(
        kinds, lambda kind: kind.check and kind.check(value)
    )
    is_placeholder = value.rlike(r"(?i)x{4}|^(\w++)(?:\W\1)++$")
    is_inside_word = before.rlike(r"[\p{L}\p{N}_/]\z") | after.rlike(r"[\p{L}\p{N}_]")
    return [
        vote(is_well_formed, 1),
        vote(~is_well_formed, -1),
        vote(is_placeholder, -1),
        vote(_dispatch_by_kind(kinds, lambda kind: matches_gazetteer(kind.known)), 1),
        vote(
            _dispatch_by_kind(kinds, lambda kind: matches_gazetteer(kind.harmless)), -1
        ),
        vote(_dispatch_by_kind(kinds, lambda kind: has_preceding_cue(kind.cues)), 1),
        vote(has_preceding_cue(NEGATIVE_CUES), -1),
        vote(is_inside_word, -1),
    ]


def _span_features(kinds: Sequence[SpanKind]) -> list[Column]:
    """Return the classifier features used alongside the votes: span kind, shape and position in the sentence."""
    return [
        *(col("kind_no") == kind_no for kind_no in range(len(kinds))),
        length("value") >= 12,
        col("value").rlike(r"^\w+$"),
        col("before").rlike(r"(^|[.!?\n]) ?\z"),
        col("before").rlike(r"[:=][ \"']*\z"),
    ]


def _drop_overlaps(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy(*ROW_KEY).rowsBetween(Window.unboundedPreceding, -1)
    max_prev_end = F.max("end").over(
        window.orderBy("start", desc("base"), desc("end"), "kind_no")
    )
    next_base_start = F.min(when(col("base"), col("start"))).over(
        window.orderBy(desc("start"), desc("base"))
    )
    overlaps = (max_prev_end > col("start")) | (next_base_start < col("end"))
    return spans.withColumn("overlaps", overlaps).filter(
        "base OR `overlaps` IS NOT TRUE"
    )
