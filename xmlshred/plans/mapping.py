"""Generic shredding driven by the configuration tables.

``element_schema`` declares the element tree and field order; ``shred_mapping``
declares one output table per entity. Both are read (a few dozen rows), the
mapping is checked against the tree, and the documents are parsed with the
schema the tree defines and shredded into one table per entity.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import ElementTree, Mapping
from ..session import read_table, work_dir
from .batch import run_batch


def load_mapping(spark: SparkSession, data_dir: str) -> Mapping:
    """The declared tree and entity mapping from ``element_schema`` and
    ``shred_mapping``; raises :class:`xmlshred.model.MappingError` when they
    do not fit together."""
    tree = ElementTree.from_table(read_table(spark, data_dir, "element_schema"))
    return Mapping.from_table(read_table(spark, data_dir, "shred_mapping"), tree)


def shred_by_mapping(spark: SparkSession, messages: DataFrame, mapping: Mapping, target_dir: str) -> DataFrame:
    """Shred messages with ``mapping``, one table per entity under ``target_dir``;
    returns ``(entity, table_name, row_count)`` counted from the written files."""
    paths = run_batch(spark, messages, target_dir, os.path.join(target_dir, "_quarantine"), mapping)
    parts = [spark.read.parquet(paths[e.table_name]).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(e.name).alias("entity"), F.lit(e.table_name).alias("table_name"), "row_count")
             for e in mapping.ordered()]
    return reduce(DataFrame.unionAll, parts)


def policy_shred_by_mapping(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Shred ``policy_messages`` with the mapping declared in the data folder."""
    mapping = load_mapping(spark, data_dir)
    target_dir = target_dir or work_dir(spark, "mapped-tables")
    return shred_by_mapping(spark, read_table(spark, data_dir, "policy_messages"), mapping, target_dir)
