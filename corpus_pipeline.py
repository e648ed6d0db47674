"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from xmlshred.llm import best_fit, mixing, near_dedup, quality_rules, substring_dedup
from xmlshred.llm.tables import stage
from xmlshred.session import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs proven on the labels."""
    return quality_rules.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; those with nothing left go."""
    cut = substring_dedup.remove_repeats(docs).where(F.col("n_words") > F.col("n_removed"))
    return _documents(docs, cut.drop("text").withColumnRenamed("kept_text", "text"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' parts that the mix of sources takes, as documents: a part that
    is used twice is two rows with the same ``doc_id``."""
    parts = mixing.mix_sources(docs, mixing.Recipe(block_words=1024))
    return _documents(docs, parts.where(F.col("taken") > 0))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences; parts of one document never share one."""
    return best_fit.pack_documents(docs, cluster="doc_id")


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def _documents(like: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` with the columns of ``like``, and ``n_chars`` of the text as it is now."""
    return df.withColumn("n_chars", F.length("text").cast("long")).select(*like.columns)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
