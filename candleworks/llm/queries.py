"""Predefined corpus queries, each applying one operator with its production settings to a folder of tables.

The folder holds `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and `benchmark` (item_id,
text) as `<name>.parquet`. Results contain digests instead of texts, so runs are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lower,
    sha2,
    transform,
)

from candleworks.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
)
from candleworks.llm.exact_dedup import find_exact_duplicates
from candleworks.llm.jaccard_join import find_similar_documents
from candleworks.llm.language_model import compute_backoff_scores
from candleworks.llm.line_dedup import remove_repeated_lines
from candleworks.llm.mixing import plan_mix
from candleworks.llm.personal_data import detect_pii_spans, collect_spans_by_document
from candleworks.llm.quality import fit_quality_model, score_quality
from candleworks.llm.span_kinds import SPAN_KINDS
from candleworks.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity

# Documents held out from each classifier's training labels, used to measure its accuracy.
_TOXICITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 <=> 2"
_QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 <=> 1"


def read_corpus_table(
    spark: SparkSession, tables: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from the `tables` folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def read_toxicity_training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Read the toxicity labels, excluding the holdout set."""
    labels = read_corpus_table(spark, tables, "labels")
    return labels.filter(~expr(_TOXICITY_HOLDOUT_FILTER)).selectExpr(
        "doc_id", "toxic AS label"
    )


def lm_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's trigram stupid-backoff score using counts from all other documents."""
    scores = compute_backoff_scores(read_corpus_table(spark, tables))
    return scores.withColumns(
        {name: F.round(name, 4) for name in ("log10_score", "perplexity")}
    )


def jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 75% Jaccard similarity of five-word shingles."""
    return find_similar_documents(read_corpus_table(spark, tables)).drop("text_hash")


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is the one to keep."""
    groups = find_exact_duplicates(read_corpus_table(spark, tables))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines of 40 or more characters that occur in at least five documents, and hash the remaining text."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, tables))
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those found by the base patterns alone."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_corpus_table(spark, tables)
    base_kinds = [kind.name for kind in SPAN_KINDS if kind.base]
    count_exprs = [
        f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
        for kind in base_kinds
    ]
    return collect_spans_by_document(docs, detect_pii_spans(docs)).select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses the default threshold and `rejected` the per-language one."""
    return classify_toxicity(
        read_corpus_table(spark, tables), read_toxicity_training_labels(spark, tables)
    ).select(
        "doc_id",
        expr(_TOXICITY_HOLDOUT_FILTER).alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def quality(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score and its predicted label at a threshold of 0.5."""
    docs = read_corpus_table(spark, tables)
    labels = read_corpus_table(spark, tables, "labels").filter(
        ~expr(_QUALITY_HOLDOUT_FILTER)
    )
    scores = score_quality(
        docs, fit_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))
    )
    return scores.selectExpr(
        "doc_id",
        f"{_QUALITY_HOLDOUT_FILTER} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark, the matched items and the near-match count."""
    docs = read_corpus_table(spark, tables)
    return summarize_contamination(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, tables, "benchmark")),
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights 1, 2, 3, 1, ... and at most three epochs."""
    plan = plan_mix(read_corpus_table(spark, tables))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
