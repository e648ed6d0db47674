"""Batch shredding jobs: message queue to eight Parquet tables plus a quarantine.

The job parses every message exactly once into a *staged* table in the shared
work folder: for each document, the rows of every entity table (keys and
payload, computed in the same pass with higher-order array functions), and
for rejected rows the original text. The quarantine and each entity table are
then written from that staged table; each write reads only its own column and
explodes it. Shredding is map-only: no table needs a join or a shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import Mapping
from ..operators.shred import Shredder, document_rows, rows_by_entity, with_root_key
from ..policy import policy_mapping
from ..session import read_table, work_dir
from ..sources.messages import classify_messages
from ..sources.sinks import table_counts, write_table

QUARANTINE_REASONS = ("null", "blank", "malformed")
MESSAGE_KEYS = ("msg_id", "sender_code", "sent_at", "received_at")


ROWS_PREFIX = "_rows_"
ALL_ROWS = "_all_rows"


def stage_messages(messages: DataFrame, path: str, mapping: Mapping | None = None, keep_doc: bool = True,
                   rows: bool = False, more: dict[str, Column] | None = None, only: tuple[str, ...] | None = None) -> str:
    """Parse and classify every message once and write the result to ``path``.

    Documents keep their ``pk_root`` and, with ``keep_doc``, their parsed
    ``doc``; with ``rows`` every entity table's rows of the document are
    computed in the same pass, one array column per entity (see
    :func:`xmlshred.operators.shred.document_rows`), or those of the entities
    named by ``only``. ``more`` adds columns computed
    from a message's own columns or its parsed ``doc``. Rejected rows keep their
    ``reason`` and original ``xml``. Other-root documents are kept with their
    reason so counts stay complete, but carry no text."""
    mapping = mapping or policy_mapping()
    c = classify_messages(messages, mapping.tree)
    c = with_root_key(c, mapping, name="pk_root")
    keys = [k for k in MESSAGE_KEYS if k in messages.columns]
    is_doc = F.col("reason").isNull()
    cols = [*keys, "reason", F.when(F.col("reason").isin(*QUARANTINE_REASONS), F.col("xml")).alias("xml"),
            F.when(is_doc, F.col("pk_root")).alias("pk_root")]
    if keep_doc:
        cols.append("doc")
    if rows:
        c = c.withColumn(ALL_ROWS, F.when(is_doc, document_rows(F.col("doc"), mapping, F.col("pk_root"))))
        cols += [c_.alias(ROWS_PREFIX + name) for name, c_ in rows_by_entity(F.col(ALL_ROWS), mapping).items()
                 if only is None or name in only]
    write_table(c.select(*cols, *[c_.alias(name) for name, c_ in (more or {}).items()]), path)
    return path


def with_entity_rows(df: DataFrame, mapping: Mapping | None = None, keep: tuple[str, ...] = (),
                     doc_col: str = "doc", key_col: str = "pk_root") -> DataFrame:
    """``keep`` columns plus one row-array column per entity, computed from a
    parsed document and its root key (rows with a NULL document get NULL)."""
    mapping = mapping or policy_mapping()
    rows = F.when(F.col(doc_col).isNotNull(), document_rows(F.col(doc_col), mapping, F.col(key_col)))
    return df.select(*keep, rows.alias(ALL_ROWS)).select(
        *keep, *[c.alias(ROWS_PREFIX + n) for n, c in rows_by_entity(F.col(ALL_ROWS), mapping).items()])


def row_columns(mapping: Mapping | None = None) -> list[str]:
    mapping = mapping or policy_mapping()
    return [ROWS_PREFIX + e.name for e in mapping.ordered()]


def staged_table(staged: DataFrame, entity: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """One entity table from a stage written with ``rows=True``: an explode of
    that entity's column only (the other columns are never read)."""
    return (staged.select(*carry, F.explode(ROWS_PREFIX + entity).alias("_r"))
            .select(*carry, "_r.*"))


class StagedTables:
    """Entity tables read from a stage written with ``rows=True``."""

    def __init__(self, staged: DataFrame, mapping: Mapping | None = None, carry: tuple[str, ...] = ()):
        self.staged = staged
        self.mapping = mapping or policy_mapping()
        self.carry = carry

    def table(self, name: str) -> DataFrame:
        return staged_table(self.staged, name, self.carry)


def quarantine_rows(staged: DataFrame) -> DataFrame:
    """Rows that cannot be shredded: null, blank or not well-formed text."""
    keys = [k for k in MESSAGE_KEYS if k in staged.columns]
    return staged.where(F.col("reason").isin(*QUARANTINE_REASONS)).select(*keys, "reason", "xml")


def staged_documents(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNull())


def shred_staged(staged: DataFrame, target_dir: str, mapping: Mapping | None = None,
                 quarantine_dir: str | None = None, carry: tuple[str, ...] = (),
                 num_files: int | None = None) -> dict[str, str]:
    """Write every entity table (and the quarantine) from a staged table, each in
    ``num_files`` files, or in one for each task that read the stage."""
    mapping = mapping or policy_mapping()
    paths = {}
    if ROWS_PREFIX + mapping.root.name in staged.columns:
        shredder = StagedTables(staged, mapping, carry)
    else:
        shredder = Shredder(staged_documents(staged), mapping, carry=carry, root_key="pk_root")
    for e in mapping.ordered():
        paths[e.table_name] = write_table(shredder.table(e.name), os.path.join(target_dir, e.table_name),
                                            num_files=num_files)
    if quarantine_dir:
        write_table(quarantine_rows(staged), quarantine_dir, num_files=num_files)
    return paths


def run_batch(spark: SparkSession, messages: DataFrame, target_dir: str, quarantine_dir: str | None = None,
              mapping: Mapping | None = None, num_files: int | None = None) -> dict[str, str]:
    """Shred a frame of queue messages into ``target_dir``: one Parquet folder
    per table (overwritten) and the rejected rows in ``quarantine_dir``, each of
    ``num_files`` files if given."""
    mapping = mapping or policy_mapping()
    stage = stage_messages(messages, work_dir(spark, "staged-messages"), mapping, keep_doc=False, rows=True)
    staged = spark.read.parquet(stage)
    return shred_staged(staged, target_dir, mapping, quarantine_dir, num_files=num_files)


def policy_shred_batch(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Whole batch job over ``policy_messages``: the eight tables and the
    quarantine are written under ``target_dir`` (a fresh work folder when not
    given); returns one ``(table_name, row_count)`` row per written table."""
    target_dir = target_dir or work_dir(spark, "policy-tables")
    paths = run_batch(spark, read_table(spark, data_dir, "policy_messages"), target_dir,
                      quarantine_dir=os.path.join(target_dir, "_quarantine"))
    return table_counts(spark, paths)
