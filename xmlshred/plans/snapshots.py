"""Publish the tables as complete snapshots that readers see all at once or not at all.

Each run writes only the rows that no earlier snapshot has, as a new *version* of every
table, and last of all one line in the list of snapshots: its date and the versions it
consists of. A snapshot exists from the moment that line does. If a run stops before,
its version is in no snapshot, readers keep the one before, and the next run starts the
month again. Nothing that a snapshot names is ever changed, so every earlier one can
still be read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import Mapping
from ..operators.known_keys import key_bitmaps, known_keys, maybe_known
from ..policy import policy_mapping
from ..session import read_table, work_dir
from ..sources.sinks import table_exists, write_table
from .batch import StagedTables, quarantine_rows, row_columns, stage_messages, staged_documents
from .incremental import KEY_BITMAPS, QUARANTINE, received_between, utc_day

SNAPSHOTS = "_snapshots"
VERSION = "version"


def snapshots(spark: SparkSession, target_dir: str) -> dict[dt.date, list[str]]:
    """The versions of each published snapshot, its own one last, in order of date."""
    path = os.path.join(target_dir, SNAPSHOTS)
    if not table_exists(spark, path):
        return {}
    return {r.snapshot: r.versions for r in spark.read.parquet(path).orderBy("snapshot").collect()}


def read_versions(spark: SparkSession, target_dir: str, table_name: str, versions: list[str]) -> DataFrame:
    base = os.path.join(target_dir, table_name)
    return spark.read.option("basePath", base).parquet(*[os.path.join(base, f"{VERSION}={v}") for v in versions])


def read_snapshot(spark: SparkSession, target_dir: str, table_name: str, snapshot: dt.date | None = None) -> DataFrame:
    """One table as of a published snapshot, by default the newest."""
    known = snapshots(spark, target_dir)
    return read_versions(spark, target_dir, table_name, known[snapshot or max(known)]).drop(VERSION)


def publish(spark: SparkSession, messages: DataFrame, target_dir: str, snapshot: dt.date,
            mapping: Mapping | None = None, num_files: int | None = None) -> bool:
    """Publish the snapshot that adds the documents of ``messages``; False if it is published already.

    Snapshots are published in order of date: an earlier one than the newest is an error. The
    quarantined messages of each snapshot are part of it, in the table ``_quarantine``."""
    mapping = mapping or policy_mapping()
    before = snapshots(spark, target_dir)
    if snapshot in before:
        return False
    if before and snapshot < max(before):
        raise ValueError(f"{max(before)} is published, so {snapshot} can't be any more")
    earlier = before[max(before)] if before else []
    version = f"{snapshot}.{uuid.uuid4().hex[:12]}"
    write = lambda df, name: write_table(df, os.path.join(target_dir, name, f"{VERSION}={version}"), num_files=num_files)

    staged = spark.read.parquet(stage_messages(messages, work_dir(spark, "staged-snapshot"), mapping, keep_doc=False, rows=True))
    docs = staged_documents(staged).groupBy("pk_root").agg(*[F.any_value(c).alias(c) for c in row_columns(mapping)])
    if earlier:
        stored = read_versions(spark, target_dir, mapping.root.table_name, earlier).select(F.col(mapping.root.pk_column).alias("pk_root"))
        maybe = write_table(maybe_known(staged_documents(staged).select("pk_root").distinct(), "pk_root",
                                        read_versions(spark, target_dir, KEY_BITMAPS, earlier)), work_dir(spark, "maybe-known"))
        docs = docs.join(known_keys(stored, spark.read.parquet(maybe), "pk_root"), "pk_root", "left_anti")
    new = spark.read.parquet(write_table(docs, work_dir(spark, "new-documents")))
    tables = StagedTables(new, mapping)
    for e in mapping.ordered():
        write(tables.table(e.name), e.table_name)
    write(key_bitmaps(new, "pk_root"), KEY_BITMAPS)
    write(quarantine_rows(staged), QUARANTINE)
    line = spark.createDataFrame([(snapshot, [*earlier, version])], "snapshot date, versions array<string>")
    write_table(line.coalesce(1), os.path.join(target_dir, SNAPSHOTS), mode="append")
    return True


def snapshot_counts(spark: SparkSession, target_dir: str, mapping: Mapping | None = None) -> DataFrame:
    """Per snapshot and table: ``row_count``, and ``added``, the rows that the snapshot before lacks."""
    mapping = mapping or policy_mapping()
    known = snapshots(spark, target_dir)
    parts = [(d, e.table_name, v, v == vs[-1]) for d, vs in known.items() for v in vs for e in mapping.entities]
    held = spark.createDataFrame(parts, "snapshot date, table_name string, version string, own boolean")
    rows = reduce(DataFrame.unionAll, [
        read_versions(spark, target_dir, e.table_name, known[max(known)]).groupBy(F.col(VERSION).cast("string").alias(VERSION))
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit(e.table_name).alias("table_name"), VERSION, "n")
        for e in mapping.entities]) if known else spark.createDataFrame([], "table_name string, version string, n bigint")
    n = F.coalesce("n", F.lit(0))
    return held.join(rows, ["table_name", VERSION], "left").groupBy("snapshot", "table_name").agg(
        F.sum(n).alias("row_count"), F.coalesce(F.sum(F.when(F.col("own"), n)), F.lit(0)).alias("added"))


def publish_months(spark: SparkSession, messages: DataFrame, target_dir: str, num_files: int | None = None) -> None:
    """A snapshot for each UTC month of receipt that has messages and isn't published yet."""
    months = [r[0] for r in messages.select(F.trunc(utc_day(), "month").alias("m")).distinct().orderBy("m").collect()]
    for month in months:
        last = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        publish(spark, messages.where(received_between(month, last)), target_dir, month, num_files=num_files)


def policy_snapshots(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """The policy tables as they stood after each month, published month by month."""
    target_dir = target_dir or work_dir(spark, "policy-snapshots")
    publish_months(spark, read_table(spark, data_dir, "policy_messages"), target_dir, num_files=None)
    return snapshot_counts(spark, target_dir)
