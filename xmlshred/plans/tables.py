"""The eight policy tables, one query each, over the message queue.

Each query reads ``policy_messages`` from a data folder, keeps the rows that
are policy-change documents, parses each once and returns one entity table.
Repeated deliveries give repeated identical rows; collapse them by primary key
with :func:`xmlshred.operators.relate.dedupe_by_key` where needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.shred import Shredder
from ..policy import policy_mapping
from ..session import read_table
from ..sources.messages import documents

MESSAGES = "policy_messages"


def policy_documents(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``policy_messages`` that are policy-change documents, with
    ``doc`` and the ``keep`` columns (only those and the text are scanned)."""
    return documents(read_table(spark, data_dir, MESSAGES).select(*keep, "xml"))


def policy_shredder(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ()) -> Shredder:
    return Shredder(policy_documents(spark, data_dir, carry), policy_mapping(), carry)


def policy_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root table: one row per document, request id, request and effective dates."""
    return policy_shredder(spark, data_dir).table("request")


def policy_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Producer of every document, each under its own key."""
    return policy_shredder(spark, data_dir).table("producer")


def policy_item_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Producer having an ItemIdInfo, from its first ItemIdInfo."""
    return policy_shredder(spark, data_dir).table("item_id")


def policy_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per GeneralPartyInfo under each Producer."""
    return policy_shredder(spark, data_dir).table("party")


def policy_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per NameInfo under each GeneralPartyInfo."""
    return policy_shredder(spark, data_dir).table("name")


def policy_commercial_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per NameInfo with its commercial name, NULL payload when absent."""
    return policy_shredder(spark, data_dir).table("commercial_name")


def policy_tax_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per NameInfo holding a TaxIdentity, read from that NameInfo."""
    return policy_shredder(spark, data_dir).table("tax_identity")


def policy_producer_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ProducerInfo under each Producer; twins get separate keys."""
    return policy_shredder(spark, data_dir).table("producer_info")
