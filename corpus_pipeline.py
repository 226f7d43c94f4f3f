"""Build a training mix from a raw corpus: toxicity filtering, exact and near deduplication, decontamination and mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last only filters rows and preserves all input columns. All stages accept an empty table, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from candleworks.llm.decontamination import drop_contaminated
from candleworks.llm.exact_dedup import drop_exact_duplicates
from candleworks.llm.jaccard_join import drop_near_duplicates
from candleworks.llm.mixing import mix_documents
from candleworks.llm.queries import read_corpus_table, read_toxicity_training_labels
from candleworks.llm.scratch import working_tables, materialize
from candleworks.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null text is scored as an empty string, and a null language is treated as its own language.
    """
    return drop_toxic(docs, read_toxicity_training_labels(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id.

    Null and empty texts are treated as equal. Fully identical rows are also reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Null and blank texts never match and are retained."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Documents with null text are retained.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy sampled into the mix, with `copy_no` and `n_words`.

    A null source is treated as its own source. Documents with no words are dropped.
    """
    return mix_documents(docs).withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    with working_tables(spark) as write_intermediate:
        for _, stage in STAGES[:-1]:
            docs = write_intermediate(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
