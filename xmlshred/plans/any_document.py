"""Shred documents of any root into linked tables that follow from the documents.

Nothing is declared. A first pass over the texts finds every element path, its
columns, and whether it ever repeats under one parent. Each root and each path that
repeats gets a table; every other element is folded into the row of its nearest
ancestor with a table. A second pass makes the rows, written once, partitioned by
table, so that each table is then made from its own part alone.

The list of paths goes through the driver: it is the vocabulary of the messages,
not their content.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..session import case_sensitive_session, read_table, work_dir
from ..sources.discover import observed_paths
from ..sources.elements import XmlElement, digest, parse_elements
from ..sources.messages import spread
from ..sources.sinks import write_table

TABLE_ROWS = "array<struct<path:string,pk:string,fk:string,payload:map<string,string>>>"
PK, FK = "PK", "FK"
TABLE_SEPARATOR = "+"  # cannot occur in an XML name, and may stand in a folder name


def own_values(element: XmlElement) -> dict[str, str]:
    """An element's text as ``<Tag>`` and its attributes as ``<Tag>_<attribute>``."""
    values = {f"{element.tag}_{name}": value for name, value in element.attributes.items()}
    if element.text is not None:
        values[element.tag] = element.text
    return values


def table_rows(xml: str | None, tables: frozenset[str]) -> list[dict] | None:
    """A document's rows of every table, or None if it is not well-formed. A row's key covers its parent's key, its
    path, its position among the siblings of its tag, and its content."""
    root = parse_elements(xml)
    if root is None:
        return None
    rows: list[dict] = []
    todo = [(root, root.tag, 0, None)]
    while todo:
        element, path, position, row = todo.pop()
        if path in tables:
            parent_key = row["pk"] if row else None
            row = {"path": path, "pk": digest(parent_key, path, str(position), element.digest), "fk": parent_key,
                   "payload": {}}
            rows.append(row)
        row["payload"].update(own_values(element))
        children = [(c, f"{path}/{c.tag}", i, row) for c, i in element.placed_children()]
        todo.extend(reversed(children))
    return rows


def owner(path: str, tables) -> str | None:
    """The nearest path at or above ``path`` that has a table."""
    while path and path not in tables:
        path = path.rpartition("/")[0]
    return path or None


def plan_tables(paths: list[Row]) -> dict[str, list[str]]:
    """The payload columns of each table, by the table's path, from the observed paths."""
    tables = {p.path for p in paths if p.repeated or "/" not in p.path}
    columns: dict[str, set[str]] = {path: set() for path in tables}
    for p in paths:
        tag = p.path.rpartition("/")[2]
        columns[owner(p.path, tables)].update([tag] * p.has_text, [f"{tag}_{a}" for a in p.attributes])
    return {path: sorted(columns[path]) for path in sorted(columns)}


def table_name(path: str) -> str:
    return path.replace("/", TABLE_SEPARATOR)


def shred_any(spark: SparkSession, messages: DataFrame, target_dir: str) -> DataFrame:
    """Write a table for each root and each repeating path under ``target_dir``, and
    the messages that are null, blank or not well-formed in ``_quarantine``.

    Tables hold ``PK``, ``FK`` (the row of the parent table) and the payload columns,
    whose names count by case. Returns ``path``, ``parent_path``, ``row_count`` and
    ``columns`` of each table."""
    tables = plan_tables(observed_paths(messages).collect())
    known = frozenset(tables)
    to_rows = F.udf(lambda xml: table_rows(xml, known), TABLE_ROWS, useArrow=True)
    keep = [c for c in messages.columns if c != "xml"]
    staged = work_dir(spark, "document-rows")
    write_table(spread(messages).select(*keep, "xml", to_rows("xml").alias("_rows"))
                .withColumn("xml", F.when(F.col("_rows").isNull(), F.col("xml"))), staged)
    rows = spark.read.parquet(staged)
    reason = F.when(F.col("xml").isNull(), "null").when(is_blank("xml"), "blank").otherwise("malformed")
    write_table(rows.where(F.col("_rows").isNull()).select(*keep, reason.alias("reason"), "xml"),
                os.path.join(target_dir, "_quarantine"))
    by_table = work_dir(spark, "rows-by-table")
    write_table(rows.select(F.inline("_rows")), by_table, partition_by=["path"])

    exact = case_sensitive_session(spark)
    counts = []
    for path, columns in tables.items():
        own = exact.read.schema("pk string, fk string, payload map<string,string>, path string").parquet(by_table)
        payload = [F.col("payload").getItem(c).alias(c) for c in columns]
        written = write_table(own.where(F.col("path") == path).select(F.col("pk").alias(PK), F.col("fk").alias(FK), *payload),
                              os.path.join(target_dir, table_name(path)))
        counts.append(exact.read.parquet(written).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(path).alias("path"), F.lit(owner(path.rpartition("/")[0], tables)).cast("string").alias("parent_path"),
            "row_count", F.lit(columns).cast("array<string>").alias("columns")))
    if not counts:
        return spark.createDataFrame([], "path string, parent_path string, row_count bigint, columns array<string>")
    return reduce(DataFrame.unionAll, counts)


def shred_any_document(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Shred every message of the queue, whatever its root element."""
    target_dir = target_dir or work_dir(spark, "any-document-tables")
    return shred_any(spark, read_table(spark, data_dir, "policy_messages"), target_dir)
