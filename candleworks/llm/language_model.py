"""Stupid Backoff scoring using count tables joined to each document's n-grams.

See Brants et al., "Large language models in machine translation", 2007. A word's score is the relative frequency of the
longest known n-gram ending in it, multiplied by `backoff` for each context word dropped. Unigrams are smoothed as
(count + 1) / (total words + 1), so unseen words have a finite log score.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, try_divide

from candleworks.llm import count_tables
from candleworks.llm.hashed_words import HashedWords, flatten_lists, hash_words
from candleworks.llm.scratch import working_tables, materialize

_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unseen long, log10_score double"
)


def compute_backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = count_tables.BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_backed_off`, `n_unseen`, `log10_score` (summed) and `perplexity`.

    N-gram counts come from `training`. If it is omitted, scoring is leave-one-out: a row's own n-grams are excluded,
    but those of duplicate texts and rows still count. Words are split on whitespace with A-Z lowercased, and n-grams
    are compared by 64-bit hash. A null or empty text scores 0 with null perplexity. Ids are passed through, other
    columns are ignored, and empty input returns an empty result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    with working_tables(docs.sparkSession) as write:
        blocks = write(count_tables.pack_text_blocks(docs, block_bytes))
        training_blocks = (
            blocks
            if training is None
            else write(count_tables.pack_text_blocks(training, block_bytes))
        )
        num_partitions = count_tables.estimate_num_partitions(
            blocks if training is None else blocks.union(training_blocks), block_bytes
        )
        joined = []
        for n in range(1, order + 1):
            explode_fn = partial(
                count_tables.explode_ngrams,
                ngrams_of=partial(_extract_ngrams, n=n),
                partitions=num_partitions,
            )
            query_ngrams = explode_fn(blocks)
            # In leave-one-out mode, an n-gram (n > 1) missing from the table occurs exactly once, in the row being scored.
            default_count = int(training is None and n > 1)
            table = count_tables.build_count_table(
                query_ngrams if training is None else explode_fn(training_blocks),
                default_count + 1,
            )
            if n == 1:
                table = write(table)
                all_words = (
                    table.select(explode("counts").alias("count"))
                    .agg(F.sum("count"))
                    .first()[0]
                    or 0
                )
            joined.append(
                write(
                    count_tables.join_counts(query_ngrams, table, default_count)
                ).withColumn("n", lit(n))
            )
        score_fn = partial(
            _score_block,
            order=order,
            backoff=backoff,
            all_words=all_words,
            leave_out=training is None,
        )
        scores = materialize(
            count_tables.map_blocks(
                blocks, reduce(DataFrame.union, joined), score_fn, _SCORE_SCHEMA
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _extract_ngrams(texts: pa.Array, n: int) -> np.ndarray:
    words = hash_words(texts)
    return words.ngrams(n)[words.positions() >= n - 1]


def _lookup_ngram_counts(
    words: HashedWords, n: int, joined: pa.Table, leave_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or 0 for the first n - 1 words of a text."""
    is_complete = words.positions() >= n - 1
    ngrams, ngram_indices = np.unique(words.ngrams(n)[is_complete], return_inverse=True)
    counts = np.zeros(len(is_complete), np.int64)
    counts[is_complete] = flatten_lists(
        joined["counts"].filter(pc.equal(joined["n"], n))
    )[ngram_indices]
    if leave_out:
        doc_ngram_keys = words.owners()[is_complete] * len(ngrams) + ngram_indices
        _, key_indices, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        counts[is_complete] -= in_doc_counts[key_indices]
    return counts


def _score_block(
    documents: pa.Table,
    joined: pa.Table,
    order: int,
    backoff: float,
    all_words: int,
    leave_out: bool,
) -> pa.Table:
    words = hash_words(documents["text"].combine_chunks())
    doc_indices = words.owners()
    counts = _lookup_ngram_counts(words, 1, joined, leave_out)
    is_unseen = counts == 0
    frequency = (counts + 1) / (all_words - leave_out * words.sizes + 1)[doc_indices]
    backoff_steps = np.minimum(words.positions(), order - 1)
    for n in range(2, order + 1):
        context_counts = counts
        counts = _lookup_ngram_counts(words, n, joined, leave_out)
        known_indices = np.flatnonzero((counts[1:] > 0) & (context_counts[:-1] > 0)) + 1
        frequency[known_indices] = (
            counts[known_indices] / context_counts[known_indices - 1]
        )
        backoff_steps[known_indices] -= 1

    def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(documents)).astype(dtype)

    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": words.sizes,
            "n_backed_off": sum_by_document(backoff_steps > 0, np.int64),
            "n_unseen": sum_by_document(is_unseen, np.int64),
            "log10_score": sum_by_document(
                np.log10(frequency) + backoff_steps * np.log10(backoff), np.float64
            ),
        }
    )
