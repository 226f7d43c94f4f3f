"""Mix sources to target weights by sampling fixed-size blocks of words.

Blocks are allocated to sources and then to each source's shards by the Sainte-Laguë method, so integer quotas sum
exactly. Each shard concatenates its documents in a seeded order and splits them into blocks. It repeats all blocks as
many times as its quota allows and fills the remainder by seeded sampling. Rows per shard are bounded regardless of
source size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from candleworks.functions.logic import evaluate_once
from candleworks.llm.apportionment import allocate_sainte_lague
from candleworks.llm.rows import (
    ROW_KEY,
    hint_shuffle_hash,
    join_null_safe,
    row_key_columns,
    text_or_empty,
)
from candleworks.llm.scratch import working_tables, materialize
from candleworks.llm.text import WHITESPACE_CHARS, word_count
from candleworks.operators.joins import join_summary
from candleworks.operators.numbering import number_rows
from candleworks.runtime import repartition_for_fan_out

# Block size is reduced until the average source gets this many blocks, keeping quota rounding error negligible.
_MIN_BLOCKS_PER_SOURCE = 500

# Salt buckets: when a row's duplicates span several shards, its text is sent to at most this many writer tasks.
_LANES = 256

# Columns that identify a row in a mix. `variant` represents all the columns that the plan does not use.
_IDENTITY_COLUMNS = (*ROW_KEY, "source", "variant")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` is either a mapping from source to weight or a sequence cycled over all sources in code point order,
    nulls last. The target size is `share` times the corpus word count. No word is used more than `max_repeats` times:
    a source that would exceed this is capped, and its excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_words: int = 2048
    shard_rows: int = 256

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0:
            raise ValueError(
                "a recipe needs weights, and neither they nor the share may be negative"
            )
        if min(self.max_repeats, self.block_words, self.shard_rows) < 1:
            raise ValueError(
                "max_repeats, block_words and shard_rows must be at least 1"
            )

    def weight(self) -> Column:
        """Return a row's weight from its `source` or `source_no` (the source's 1-based rank in code point order)."""
        if isinstance(self.weights, Mapping):
            cases = (
                when(col("source").eqNullSafe(name), float(value))
                for name, value in self.weights.items()
            )
            return coalesce(*cases, lit(0.0))
        weight_index = (col("source_no") - 1) % len(self.weights)
        return lit([float(value) for value in self.weights])[weight_index.cast("int")]


def plan_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return each row's sampling plan: `ROW_KEY`, `source`, `size`, `source_size`, `target`, `taken` and `excerpts`.

    Sizes are counts of whitespace-delimited words. `taken` counts the words in all full copies plus the excerpts,
    which are word spans given by `start` and `length`. Null is treated as its own source; a null or empty text has
    size 0 and contributes nothing. Duplicate rows count separately, ids only seed the order, and other columns are
    ignored. The plan is deterministic for the same rows and `recipe` regardless of partitioning, and empty input
    returns an empty plan.
    """
    return _build_sharded_plan(docs, recipe, variant=lit(0)).drop("variant", "shard")


def mix_documents(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus: one row per document copy, with all input columns plus `copy_no` and `n_words`.

    The last copy may be partial, in which case its text is the sampled excerpts in order. Unsampled documents are
    omitted. Rows with the same id and text keep their own values in other columns. Existing `copy_no` and `n_words`
    columns are overwritten.
    """
    variant = xxhash64(struct("*").dropFields("text").cast("string"))
    plan = (
        _build_sharded_plan(docs, recipe, variant)
        .filter("taken > 0")
        .withColumn("key", struct(*_IDENTITY_COLUMNS))
    )
    # Join key types must match, including field nullability, or the join adds a cast and reshuffles all texts.
    join_key = struct(*_identity_columns(variant)).cast(plan.schema["key"].dataType)
    distinct_docs = docs.select(
        join_key.alias("key"), struct("*").alias("document")
    ).dropDuplicates(["key"])
    planned_docs = _join_documents(
        plan.select("key", "shard", "size", "taken", "excerpts"), distinct_docs
    )
    copies = planned_docs.withColumn(
        "copy_no", expr("explode(sequence(1, ceil(taken / size)))")
    )

    n_words = expr("least(size, taken - (copy_no - 1) * size)")
    words = regexp_extract_all(
        "document.text", lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
    )
    excerpts = evaluate_once(
        words,
        lambda all_words: transform(
            "excerpts", lambda e: F.slice(all_words, e.start + 1, e.length)
        ),
    )
    text = when(n_words == col("size"), col("document.text")).otherwise(
        array_join(flatten(excerpts), "")
    )
    copy = col("document").withField("text", text).withField("copy_no", col("copy_no"))
    return copies.select(copy.withField("n_words", n_words).alias("copy")).select(
        "copy.*"
    )


def _identity_columns(variant: Column) -> list[Column]:
    """Return the expressions that compute `_IDENTITY_COLUMNS` from a document DataFrame."""
    return [
        *row_key_columns(),
        col("source").cast("string").alias("source"),
        variant.alias("variant"),
    ]


def _build_sharded_plan(
    docs: DataFrame, recipe: MixConfig, variant: Column
) -> DataFrame:
    """Build the `plan_mix` output plus `shard` and `variant`, which is only a tiebreaker for otherwise equal rows."""
    with working_tables(docs.sparkSession) as write:
        row_id = monotonically_increasing_id().alias("row")
        doc_sizes = write(
            docs.select(
                *_identity_columns(variant),
                word_count(text_or_empty()).alias("size"),
                row_id,
            )
        )
        source_sizes = write(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = write(
            _with_targets(
                number_rows(source_sizes, [asc_nulls_last("source")], "source_no"),
                recipe,
            )
        )
        sharded = write(
            join_null_safe(_assign_shards(doc_sizes, recipe), sources, ["source"])
        )
        shards = write(
            sharded.groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size"))
        )

        block_words, total_blocks = _block_size_and_count(sources, recipe)
        quotas = _allocate_shard_quotas(sources, shards, total_blocks)
        with_quotas = sharded.join(quotas, ["source_no", "shard"], "left")
        return materialize(_draw_blocks(with_quotas, block_words, recipe))


def _join_documents(plan: DataFrame, documents: DataFrame) -> DataFrame:
    """Join the plan to each `key`'s single `document`, salting skewed keys so no task writes all of their duplicates.

    Rows in a key's first shard join on the key alone. A document is reshuffled only if its duplicates span more shards.
    """
    first_shards = plan.groupBy("key").agg(F.min("shard").alias("first_shard"))
    salted_plan = materialize(
        join_summary(plan, first_shards, ["key"]).withColumn(
            "lane", col("shard") % _LANES
        )
    )
    first_shard_rows = salted_plan.filter("shard = first_shard")
    overflow = salted_plan.filter("shard > first_shard")
    replicated_docs = repartition_for_fan_out(
        documents.join(
            hint_shuffle_hash(overflow.select("key", "lane").distinct()), "key"
        ),
        "key",
        "lane",
    )
    overflow_docs = replicated_docs.join(hint_shuffle_hash(overflow), ["key", "lane"])
    return documents.join(hint_shuffle_hash(first_shard_rows), "key").unionByName(
        overflow_docs
    )


def _assign_shards(rows: DataFrame, recipe: MixConfig) -> DataFrame:
    """Split each source into shards of `shard_rows` in seeded order. Hashing would put all duplicates in one shard."""
    sort_keys = [
        "source",
        xxhash64(lit(recipe.seed), *ROW_KEY),
        *ROW_KEY,
        "variant",
        "row",
    ]
    return number_rows(rows, sort_keys, "row").withColumn(
        "shard", expr(f"row div {recipe.shard_rows}")
    )


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add `target` and `capped` by water-filling: raise words per unit weight until no more sources hit their cap."""
    sources = sources.withColumns(
        {"weight": recipe.weight(), "cap": col("source_size") * recipe.max_repeats}
    )
    words_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (
            col("cap") <= col("weight") * words_per_weight
        )
        remaining_words = F.sum("source_size") * recipe.share - F.sum(
            when(is_capped, col("cap")).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumns(
                {
                    "capped": is_capped,
                    "target": least("cap", col("weight") * words_per_weight),
                }
            )
        words_per_weight = next_words_per_weight


def _block_size_and_count(sources: DataFrame, recipe: MixConfig) -> tuple[int, int]:
    """Return the block size in words and the total number of blocks to allocate across uncapped sources."""
    target_words, n_sources = (
        sources.filter("NOT capped AND target > 0")
        .agg(F.round(F.sum("target")), count("*"))
        .first()
    )
    if not n_sources:
        return recipe.block_words, 0
    block_words = int(
        min(
            recipe.block_words,
            max(1, target_words // (n_sources * _MIN_BLOCKS_PER_SOURCE)),
        )
    )
    return block_words, round(target_words / block_words)


def _allocate_shard_quotas(
    sources: DataFrame, shards: DataFrame, total_blocks: int
) -> DataFrame:
    """Allocate a block `quota` to each shard of the uncapped sources. Capped sources always contribute their maximum."""
    uncapped = sources.filter("NOT capped AND target > 0")
    by_source = allocate_sainte_lague(
        uncapped.selectExpr(
            "0 AS assembly",
            "source_no AS party",
            "weight AS votes",
            f"{total_blocks}L AS house",
        )
    )
    source_quotas = by_source.selectExpr("party AS assembly", "seats AS house")
    shard_weights = shards.filter("shard_size > 0").toDF("assembly", "party", "votes")
    return allocate_sainte_lague(
        join_summary(shard_weights, source_quotas, ["assembly"])
    ).toDF("source_no", "shard", "quota")


def _draw_blocks(rows: DataFrame, block_words: int, recipe: MixConfig) -> DataFrame:
    shard_window = Window.partitionBy("source_no", "shard")
    seed = lit(recipe.seed)

    def sum_preceding(column: str, *order_by: Column | str) -> Column:
        return F.sum(column).over(
            shard_window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    with_offsets = rows.withColumns(
        {
            "offset": sum_preceding("size", xxhash64(*ROW_KEY, seed), *ROW_KEY, "row"),
            "shard_size": greatest(F.sum("size").over(shard_window), lit(1)),
        }
    )
    max_words = col("shard_size") * recipe.max_repeats
    target_words = when(col("capped"), max_words).otherwise(
        least(max_words, coalesce("quota", lit(0)) * block_words)
    )
    block_ids_expr = f"sequence(offset div {block_words}, (offset + greatest(size, 1) - 1) div {block_words})"
    segments = (
        with_offsets.select(
            "*",
            target_words.alias("wanted"),
            explode(expr(block_ids_expr)).alias("block"),
        )
        .withColumn("start", expr(f"greatest(block * {block_words} - offset, 0)"))
        .withColumn(
            "words", expr(f"least((block + 1) * {block_words} - offset, size) - start")
        )
    )
    preceding_words = sum_preceding(
        "words", xxhash64(seed, "source_no", "shard", "block"), "block", "offset", "row"
    )
    remaining_words = col("wanted") % col("shard_size") - preceding_words
    sampled = segments.withColumn(
        "length", greatest(least(remaining_words, "words"), lit(0))
    )
    plan_columns = [*_IDENTITY_COLUMNS, "shard", "size", "source_size", "target"]
    plan = sampled.groupBy("source_no", "row", *plan_columns).agg(
        expr("sum(wanted div shard_size * words + length) AS taken"),
        expr(
            "sort_array(collect_list(struct(start, length)) FILTER (WHERE length > 0)) AS excerpts"
        ),
    )
    return plan.select(*plan_columns, "taken", "excerpts")
