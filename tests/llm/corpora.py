"""Small synthetic corpora and the pure-Python tokenizer shared by the brute-force reference implementations."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.building import make_df

LONG_TEXT = " ".join(f"long{i}" for i in range(40_000))

# Nulls, empty and very long texts, a duplicate row, an id with two texts, and letters that must not be case-folded.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (None, "a text that has no id at all"),
    (None, None),
    *[(9004, "the very same row comes twice")] * 2,
    (9005, "one id"),
    (9005, "with two different texts to its name"),
    (9006, "ÉCOLE İ 😀 \x00 non breaking"),
    (9007, "école i̇ 😀 \x00 non breaking"),
    (-9008, LONG_TEXT),
]

# Column names that collide with those the operators use internally.
COLLIDING_COLUMNS = """
    text_hash document digest salt lane keep_id kept score label threshold rejected block key lines size row shard
    target taken term position words tokens component_id n_words spans start count precedence doc_id_on_the_right
""".split() + ["odd.name"]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, StructType.fromDDL(schema), rows)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text, lang, source) plus all `COLLIDING_COLUMNS`, padding short rows with nulls."""
    padded = [(*row, None, None)[:4] for row in rows]
    docs = table(
        spark, "doc_id long, text string, lang string, source string", padded
    ).repartition(partitions)
    return docs.select("*", *(lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 500
) -> list[str]:
    """Sample words from a long-tailed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    edited = list(tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randrange(2)] = [f"edit{rng.randrange(3)}"]
    return edited
