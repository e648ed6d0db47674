"""Shared set-up for jobs that need several tables from the same messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..policy import policy_mapping
from ..session import read_table, work_dir
from .batch import StagedTables, stage_messages


def staged_shredder(spark: SparkSession, data_dir: str, only: tuple[str, ...] | None = None) -> StagedTables:
    """Parse ``policy_messages`` once into a staged table of every entity's rows
    in the work folder, so several tables do not parse the text again. ``only`` names
    the entities that are needed, if not all are."""
    path = stage_messages(read_table(spark, data_dir, "policy_messages"), work_dir(spark, "staged-messages"),
                          keep_doc=False, rows=True, only=only)
    return StagedTables(spark.read.parquet(path), policy_mapping())


def distinct_tables(shredder, names: list[str]) -> dict[str, DataFrame]:
    """The named entity tables, each collapsed to one row per primary key: rows with
    equal keys are equal, and whole rows can be aggregated by hash."""
    return {n: shredder.table(n).distinct() for n in names}
