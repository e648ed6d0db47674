"""Shred the queue into the declared tables, with columns for what nobody declared.

Senders add elements and attributes before anybody updates the schema. This job finds
them in all documents, then writes each one as a column of the table of the nearest
element at or above it that has one. Keys and declared columns stay those of the plain
batch job, so the tables can replace each other.
"""

from __future__ import annotations

import os
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import Element, ElementTree, Entity, Mapping
from ..operators.shred import child_steps
from ..session import case_sensitive_session, read_table, work_dir
from ..sources.elements import XmlElement, parse_elements
from ..sources.sinks import write_table
from .batch import ROWS_PREFIX, quarantine_rows, stage_messages
from .mapping import load_mapping

NEW = "_new"
NEW_VALUES = "map<string,array<map<string,string>>>"


def undeclared_values(xml: str | None, mapping: Mapping) -> dict[str, list[dict[str, str]]] | None:
    """Per entity, one map of undeclared columns for each of the document's rows, in
    the order of the shredded rows; None for a text that is not such a document."""
    root = parse_elements(xml)
    if root is None or root.tag != mapping.tree.root.tag:
        return None
    rows: dict[str, list[XmlElement | None]] = {mapping.root.name: [root]}
    for entity in mapping.ordered():
        if entity.parent is not None:
            steps = child_steps(mapping.tree[mapping.by_name[entity.parent].path], mapping.tree[entity.path])
            rows[entity.name] = [r for parent in rows[entity.parent] for r in _rows_below(parent, steps, entity)]
    with_table = {e.path for e in mapping.entities}
    return {e.name: [_row_values(r, e.path, mapping.tree, with_table) for r in rows[e.name]] for e in mapping.entities}


def _rows_below(parent: XmlElement | None, steps: list[Element], entity: Entity) -> list[XmlElement | None]:
    found = [] if parent is None else [parent]
    for step in steps:
        same = [[c for c in f.children if c.tag == step.tag] for f in found]
        found = [c for children in same for c in (children if step.is_repeated else children[-1:])]
    if entity.cardinality != "many":
        found = found[:1]
    return found or ([None] if entity.keep_absent else [])


def _row_values(top: XmlElement | None, path: str, tree: ElementTree, with_table: set[str]) -> dict[str, str]:
    """What the elements of one row hold beyond the declared text and attributes. Of
    several elements with the same tag the last counts."""
    last: dict[str, tuple[XmlElement, Element | None]] = {}
    todo = [] if top is None else [(top, path)]
    while todo:
        element, at = todo.pop()
        last[element.tag] = (element, tree.by_path.get(at))
        below = [(c, f"{at}/{c.tag}") for c in reversed(element.children)]
        todo.extend(x for x in below if x[1] not in with_table)
    values = {}
    for tag, (element, declared) in last.items():
        if declared is None and element.text is not None:
            values[tag] = element.text
        known = declared.attributes if declared else ()
        values.update({f"{tag}_{a}": v for a, v in element.attributes.items() if a not in known})
    return values


def find_new_columns(staged: DataFrame) -> dict[str, list[str]]:
    """The undeclared columns that some row fills, by entity. Only names come to the driver."""
    per_row = staged.select(F.explode(NEW).alias("entity", "rows")).select("entity", F.explode("rows").alias("values"))
    names = per_row.select("entity", F.explode(F.map_keys("values")).alias("name")).distinct()
    found = defaultdict(list)
    for entity, name in sorted(names.collect()):
        found[entity].append(name)
    return dict(found)


def shred_with_new_columns(spark: SparkSession, messages: DataFrame, mapping: Mapping, target_dir: str,
                           num_files: int | None = None) -> DataFrame:
    """Write every table of ``mapping`` with its undeclared columns under ``target_dir``,
    each in ``num_files`` files if given, and bad messages with the reason in ``_quarantine``.

    A declared column keeps its name and values if an undeclared one has the same
    name. Returns ``table_name``, ``column_name``, ``declared`` and ``filled`` (rows
    that have a value) of each payload column, counted in the written tables."""
    new_values = F.udf(lambda xml: undeclared_values(xml, mapping), NEW_VALUES, useArrow=True)
    path = stage_messages(messages, work_dir(spark, "staged-messages"), mapping, keep_doc=False, rows=True,
                          more={NEW: new_values("xml")})
    exact = case_sensitive_session(spark)
    staged = exact.read.parquet(path)
    found = find_new_columns(staged)
    write_table(quarantine_rows(staged), os.path.join(target_dir, "_quarantine"), num_files=num_files)
    counts = []
    for e in mapping.ordered():
        rows = staged.select(F.col(ROWS_PREFIX + e.name).alias("row"), F.col(NEW).getItem(e.name).alias("new"))
        rows = rows.where(F.col("row").isNotNull()).select(F.inline(F.arrays_zip("row", "new")))
        declared = rows.schema["row"].dataType.names
        new = [n for n in found.get(e.name, []) if n not in declared]
        table = rows.select("row.*", *[F.col("new").getItem(n).alias(n) for n in new])
        written = exact.read.parquet(write_table(table, os.path.join(target_dir, e.table_name), num_files=num_files))
        keys = {e.pk_column, *[a.fk_column for a in mapping.ancestors(e)]}
        payload = [c for c in written.columns if c not in keys]
        filled = written.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(payload)])
        counts.append(filled.select(F.inline(F.array(*[
            F.struct(F.lit(e.table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(c in declared).alias("declared"), F.col(f"n{i}").alias("filled"))
            for i, c in enumerate(payload)]))))
    return reduce(DataFrame.unionAll, counts)


def policy_shred_new_columns(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                             num_files: int | None = None) -> DataFrame:
    """The policy tables of the whole queue, undeclared elements and attributes included."""
    target_dir = target_dir or work_dir(spark, "tables-with-new-columns")
    return shred_with_new_columns(spark, read_table(spark, data_dir, "policy_messages"), load_mapping(spark, data_dir),
                                  target_dir, num_files)
