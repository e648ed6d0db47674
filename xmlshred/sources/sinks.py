"""Parquet sinks for shredded tables and quarantined rows.

Tables are written with Snappy compression and overwritten as a whole, or,
for incremental jobs, per partition (dynamic partition overwrite), so that
rerunning a step rewrites exactly what it wrote before. Nothing is
repartitioned by default: every table keeps the partitioning of the scan that
produced it, which avoids a shuffle; pass ``num_files`` to control file counts.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPRESSION = "snappy"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                num_files: int | None = None) -> str:
    """Write one table as Snappy Parquet; errors propagate to the caller."""
    if num_files:
        df = df.repartition(num_files) if not partition_by else df.repartition(num_files, *partition_by)
    w = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
        if mode == "overwrite":
            w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], target_dir: str, **kw) -> dict[str, str]:
    """Write several tables under ``target_dir``, one folder per table name.

    The writes run one after another and are not one transaction; because keys
    are deterministic, rerunning the whole job after a failure is safe."""
    out = {}
    for name, df in tables.items():
        out[name] = write_table(df, os.path.join(target_dir, name), **kw)
    return out


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path``. Any failure but a missing path is
    raised: taking it for "no history" would store old documents again."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``(table_name, row_count)`` for written tables, counted by Spark from the
    files themselves (one small aggregate per table, then a union)."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n, p in paths.items()]
    return reduce(DataFrame.unionAll, parts)
