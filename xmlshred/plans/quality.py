"""Queue hygiene: validation, quarantine, redelivery collapse and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import as_array
from ..functions.text import blank_to_null, xml_fingerprint as fingerprint
from ..session import read_table, work_dir
from ..sources.messages import classify_messages
from ..sources.sinks import write_table
from .batch import QUARANTINE_REASONS

MESSAGES = "policy_messages"


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Every row that cannot be shredded, with the first reason that applies:
    ``null``, ``blank``, ``malformed`` or ``other_root``; repeated rows repeat."""
    c = classify_messages(messages)
    return c.where(F.col("reason").isNotNull()).select("msg_id", "sender_code", "received_at", "reason", "xml")


def validate_messages(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """List the rows that cannot be shredded and keep them, with their original
    text, in a quarantine table; returns the rows as stored there."""
    quarantine_dir = quarantine_dir or work_dir(spark, "quarantine")
    write_table(rejected_messages(read_table(spark, data_dir, MESSAGES)), quarantine_dir)
    return spark.read.parquet(quarantine_dir).select("msg_id", "sender_code", "received_at", "reason")


def parse_column(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse every row: ``well_formed``, ``root_tag`` and the root's ``RequId``.

    With ``strict``, the first row that is not a well-formed document fails
    the job instead of being marked."""
    c = classify_messages(messages, strict=strict)
    out = c.select("msg_id", "received_at", "well_formed", "root_tag",
                   blank_to_null(F.col("doc").getField("RequId")).alias("RequId"))
    if strict:
        msg = F.concat(F.lit("not a well-formed XML document: msg_id "), F.col("msg_id").cast("string"))
        out = out.withColumn("well_formed", F.when(F.col("well_formed"), F.lit(True)).otherwise(F.raise_error(msg)))
    return out


def xml_parse_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ``xml`` column of every message row, marking bad rows."""
    return parse_column(read_table(spark, data_dir, MESSAGES))


def xml_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-1 of each non-null message text exactly as stored."""
    m = read_table(spark, data_dir, MESSAGES)
    return m.where(F.col("xml").isNotNull()).select("msg_id", "received_at", fingerprint("xml").alias("fingerprint"))


def late_rows(messages: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Rows received more than ``max_delay_seconds`` after they were sent."""
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))) / F.lit(1e6)
    return (messages.where(F.col("sent_at").isNotNull())
            .select("msg_id", "sender_code", "sent_at", "received_at", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > F.lit(float(max_delay_seconds))))


def late_deliveries(spark: SparkSession, data_dir: str, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Deliveries that an event-time stream waiting ``max_delay`` would miss."""
    return late_rows(read_table(spark, data_dir, MESSAGES), max_delay_seconds)


def earliest_delivery(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``: the delivery with the smallest ``received_at``.

    A hash aggregate with map-side partial aggregation: redeliveries collapse
    before the shuffle, and the row is chosen with ``min_by``, never collected."""
    cols = messages.columns
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("received_at")).alias("_row")
    return messages.groupBy("msg_id").agg(best).select("_row.*")


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse queue redeliveries to the earliest delivery of each message id."""
    return earliest_delivery(read_table(spark, data_dir, MESSAGES))


def sender_counts(messages: DataFrame) -> DataFrame:
    """Per sender as written: deliveries, documents, rejected rows and contract lines.

    One pass and one aggregation: each row contributes flags and its own
    contract-line count, and partial aggregation folds a hot sender into one
    row per task before the shuffle."""
    c = classify_messages(messages)
    lines = F.aggregate(
        F.transform(as_array(F.col("doc").getField("Producer"), True),
                    lambda p: F.size(as_array(p.getField("ProducerInfo"), True))),
        F.lit(0), lambda a, b: a + b)
    is_doc = F.col("reason").isNull()
    rejected = F.col("reason").isNotNull() & (F.col("reason") != "other_root")
    return c.groupBy("sender_code").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(is_doc, 1)).alias("documents"),
        F.count(F.when(rejected, 1)).alias("rejected"),
        F.coalesce(F.sum(F.when(is_doc, lines)), F.lit(0)).cast("bigint").alias("contract_lines"))


def sender_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, documents, rejects and contract lines per sender code."""
    return sender_counts(read_table(spark, data_dir, MESSAGES))


def daily_reject_rates(messages: DataFrame) -> DataFrame:
    """Per sender and UTC day of receipt: deliveries, rows quarantined for each
    reason, and the quarantined share, to spot a sender that starts sending
    broken text. Rows of another root element are not quarantined.

    One aggregation with partial aggregation before the shuffle, so a hot
    sender folds into one row per task and day."""
    c = classify_messages(messages)
    reason = F.col("reason")
    counts = {f"{r}_rows": F.count(F.when(reason == r, 1)) for r in QUARANTINE_REASONS}
    out = c.groupBy("sender_code", F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), *[v.alias(k) for k, v in counts.items()])
    quarantined = sum((F.col(k) for k in counts), F.lit(0))
    return out.select("sender_code", "day", "deliveries", quarantined.cast("bigint").alias("quarantined"),
                      *counts, (quarantined / F.col("deliveries")).alias("quarantined_share"))


def sender_reject_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quarantine counts and share per sender code."""
    return daily_reject_rates(read_table(spark, data_dir, MESSAGES).select("sender_code", "received_at", "xml"))


# Statements of the same results over the raw table, used by tests (DuckDB dialect).
EARLIEST_DELIVERY_SQL = """
SELECT msg_id, sender_code, sent_at, received_at, xml
FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS rn FROM policy_messages)
WHERE rn = 1
"""

LATE_DELIVERIES_SQL = """
SELECT msg_id, sender_code, sent_at, received_at,
       (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay_seconds
FROM policy_messages
WHERE sent_at IS NOT NULL AND (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 > 3600
"""

XML_FINGERPRINT_SQL = """
SELECT msg_id, received_at, sha1(xml) AS fingerprint FROM policy_messages WHERE xml IS NOT NULL
"""
