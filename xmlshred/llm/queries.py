"""The operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import read_table, work_dir
from . import best_fit, centroids, language_ppm, main_text, mixing, near_dedup, phrases, quality_rules, substring_dedup, token_order, top_k, url_filter, warc
from .words import GAP


def mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    parts = mixing.mix_sources(docs, with_text=False)
    return (parts.groupBy("row_key", "doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
            .drop("row_key"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in passages that occur elsewhere, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.array_join(F.array_remove(F.split("kept_text", GAP), ""), " ")
    return (substring_dedup.remove_repeats(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", top_k.scaled("embedding").alias("vector"))
    return top_k.top_products(vectors, F.col("vec_id") % 100 == 0)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document is in, and which one stands for it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_dedup.near_duplicates(docs).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_ppm.train(docs.where(~held_out).select("text", "lang"))
    return (language_ppm.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences without copies side by side."""
    return best_fit.pack_documents(read_table(spark, data_dir, "documents"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's text and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return quality_rules.judge(docs, read_table(spark, data_dir, "labels")).drop("lang")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What archives of all pages hold after each record got a gzip member of its own."""
    folder = work_dir(spark, "archives")
    written = warc.write_archives(read_table(spark, data_dir, "pages"), f"{folder}/whole")
    return warc.read_records(warc.normalise(warc.originals(written), f"{folder}/members"))


def ordered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shards that hold all documents as token sequences in training order: where
    each file is, its first slot and its number of sequences."""
    ordered = token_order.training_order(read_table(spark, data_dir, "documents"), key=20250101)
    return token_order.write_shards(ordered, work_dir(spark, "shards"))


#: Which hosts and paths to allow and to block.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may be used, by its url's rule or its host's links."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return url_filter.judge_pages(pages, URL_RULES).drop("url", "html")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding among 16, and how tight the clusters are."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", centroids.whole("embedding", 64, 64).alias("vector"))
    return centroids.cluster(vectors)


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return phrases.collocations(read_table(spark, data_dir, "documents").select("text", "lang"))
