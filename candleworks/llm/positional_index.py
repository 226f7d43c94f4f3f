"""A positional inverted index over a corpus, with phrase and proximity search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from candleworks.functions.logic import evaluate_once
from candleworks.llm.rows import ROW_KEY, hint_shuffle_hash, select_keyed_texts
from candleworks.llm.scratch import working_tables, materialize
from candleworks.llm.text import ascii_lower
from candleworks.operators.joins import join_summary

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually because Java
# uses a lookup table for single characters but tests ranges sequentially, which takes three times as long.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Use broadcast joins when the phrases total at most this many words. Each word adds at most one row of a few longs.
MAX_BROADCAST_WORDS = 1_000_000

# Passage length in words. A candidate is verified against the passage it starts in, regardless of document length.
_PASSAGE_WORDS = 64


def tokenize(text: Column | str) -> Column:
    """Split the text into words, lowercasing A-Z."""
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def build_postings(docs: DataFrame) -> DataFrame:
    """Return one row per word occurrence: `term` (its hash), `document` and `position`. Persist for repeated searches.

    Each input partition becomes a shard with its own posting lists, so building the index needs no shuffle and the
    postings of a frequent term are spread across all shards.
    """
    words = _with_document_hash(docs).select(
        "document", posexplode(tokenize("text")).alias("position", "word")
    )
    return words.select(
        xxhash64("word").alias("term"), "document", "position"
    ).sortWithinPartitions("term")


def find_phrases(
    index: DataFrame,
    docs: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    num_probe_terms: int = 2,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Find `phrases` (a unique `phrase_id` and a `phrase` word array) in `docs`, using their `build_postings` index.

    Returns `ROW_KEY`, `phrase_id`, the `start` word offset and whether the match is `exact`. In a proximity match, some
    words are at their expected position and the rest at most `slop` positions later, allowing insertions and swaps.

    The posting lists of each phrase's `num_probe_terms` rarest terms are shifted by the terms' offsets and intersected.
    The few remaining candidates are verified against the actual words, so the long posting lists of common terms are
    never shuffled and hash collisions cannot cause false matches.
    """
    if slop < 0 or num_probe_terms < 1:
        raise ValueError("slop must not be negative, and lists must be at least 1")
    total_words, max_length = phrases.selectExpr(
        "nvl(sum(size(phrase)), 0)", "nvl(max(size(phrase)), 0)"
    ).first()
    is_small = total_words <= max_broadcast_words
    passage_start = expr(
        f"int(greatest(start, 0) div {_PASSAGE_WORDS} * {_PASSAGE_WORDS})"
    )
    with working_tables(docs.sparkSession) as write:
        probes = write(_select_rarest_terms(index, phrases, num_probe_terms, is_small))
        candidates = write(
            _intersect_postings(
                index, probes, slop, num_probe_terms, is_small
            ).withColumn("passage", passage_start)
        )
        passages = write(
            _extract_candidate_passages(docs, candidates, max_length + slop)
        ).dropDuplicates(["document", "passage"])
        return materialize(
            _verify_matches(candidates.join(phrases, "phrase_id"), passages, slop)
        )


def _with_document_hash(docs: DataFrame) -> DataFrame:
    """Return texts with a hash of `ROW_KEY` as the `document` join key, since null or duplicate ids would collide."""
    return select_keyed_texts(docs).withColumn("document", xxhash64(*ROW_KEY))


def _broadcast_if_small(df: DataFrame, is_small: bool) -> DataFrame:
    return broadcast(df) if is_small else df


def _select_rarest_terms(
    index: DataFrame, phrases: DataFrame, num_probe_terms: int, is_small: bool
) -> DataFrame:
    """Return each phrase's `rarest` terms and their offsets, rarest first, dropping phrases with an unindexed term."""
    terms = phrases.select(
        "phrase_id",
        expr("posexplode(transform(phrase, w -> xxhash64(w))) AS (offset, term)"),
    )
    postings = index.join(
        _broadcast_if_small(terms.select("term").distinct(), is_small),
        "term",
        "left_semi",
    )
    term_counts = terms.join(postings.groupBy("term").count(), "term", "left").fillna(
        {"count": 0}
    )
    by_rarity = sort_array(collect_list(struct("count", "offset", "term")))
    return (
        term_counts.groupBy("phrase_id")
        .agg(F.slice(by_rarity, 1, num_probe_terms).alias("rarest"))
        .filter("rarest[0].count > 0")
    )


def _intersect_postings(
    index: DataFrame, probes: DataFrame, slop: int, num_probe_terms: int, is_small: bool
) -> DataFrame:
    """Intersect the posting lists of each phrase's rarest terms into candidates: `phrase_id`, `document`, `start`."""
    anchors = index.join(
        _broadcast_if_small(
            probes.withColumn("term", expr("rarest[0].term")), is_small
        ),
        "term",
    )
    candidates = anchors.selectExpr(
        "phrase_id", "rarest", "document", "position - rarest[0].offset AS anchor"
    )
    for rank in range(1, num_probe_terms):
        probe = expr(f"rarest[least({rank}, size(rarest) - 1)]")
        postings = index.join(
            _broadcast_if_small(
                probes.select(probe.term.alias("term")).distinct(), is_small
            ),
            "term",
            "left_semi",
        )
        expected_position = col("anchor") + probe.offset
        positions = explode(
            sequence(expected_position - slop, expected_position + slop)
        ).alias("position")
        lookups = candidates.select("*", probe.term.alias("term"), positions)
        matched = lookups.join(postings, ["document", "term", "position"], "left_semi")
        candidates = matched.drop("term", "position").distinct()
    starts = explode(sequence(col("anchor") - slop, "anchor")).alias("start")
    return candidates.select("phrase_id", "document", starts).distinct()


def _extract_candidate_passages(
    docs: DataFrame, candidates: DataFrame, overlap: int
) -> DataFrame:
    """Return the `words` of each passage with a candidate, plus `overlap` more. `passage` is its start position."""

    def slice_passages(words: Column) -> Column:
        def build_passage(start: Column) -> Column:
            return struct(
                start.alias("passage"),
                F.slice(words, start + 1, _PASSAGE_WORDS + overlap).alias("words"),
            )

        return transform("passages", build_passage)

    passages_by_doc = candidates.groupBy("document").agg(
        collect_set("passage").alias("passages")
    )
    candidate_docs = join_summary(
        _with_document_hash(docs), hint_shuffle_hash(passages_by_doc), ["document"]
    )
    return candidate_docs.select(
        "document", *ROW_KEY, inline(evaluate_once(tokenize("text"), slice_passages))
    )


def _verify_matches(candidates: DataFrame, passages: DataFrame, slop: int) -> DataFrame:
    matching_delays_sql = f"filter(sequence(0, {slop}), delay -> get(words, start - passage + i + delay) = word)"
    delays = expr(
        f"transform(phrase, (word, i) -> nvl(array_min({matching_delays_sql}), {slop + 1}))"
    )
    aligned = candidates.join(passages, ["document", "passage"]).withColumn(
        "delays", delays
    )
    matches = aligned.filter(f"array_max(delays) <= {slop} AND array_min(delays) = 0")
    return matches.selectExpr(
        *ROW_KEY, "phrase_id", "start", "array_max(delays) = 0 AS exact"
    )
