"""Discover the element paths that documents actually hold.

Each document is reduced to its distinct paths where it is read; the paths are then
counted by aggregation, so neither a long document nor a common path makes a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .elements import parse_elements
from .messages import spread

PATH_FACTS = "array<struct<path:string,repeated:boolean,has_text:boolean,attributes:array<string>>>"


def path_facts(xml: str | None) -> list[tuple] | None:
    """Each distinct path of a document: whether it repeats under one parent, whether it
    has text directly inside that isn't only white space, and its attributes. None if the
    text is not a well-formed document."""
    root = parse_elements(xml)
    if root is None:
        return None
    attributes: dict[str, set[str]] = {}
    repeated: set[str] = set()
    with_text: set[str] = set()
    todo = [(root, root.tag)]
    while todo:
        element, path = todo.pop()
        attributes.setdefault(path, set()).update(element.attributes)
        if element.text is not None:
            with_text.add(path)
        for child, position in element.placed_children():
            child_path = f"{path}/{child.tag}"
            if position:
                repeated.add(child_path)
            todo.append((child, child_path))
    return [(path, path in repeated, path in with_text, sorted(names)) for path, names in attributes.items()]


def observed_items(messages: DataFrame, root_tag: str | None = None) -> DataFrame:
    """One row for each element path (``attribute`` is NULL) and for each attribute of a
    path, with the number of ``documents`` that hold it. Only documents with the root
    ``root_tag`` count, if it is given."""
    facts = F.udf(path_facts, PATH_FACTS, useArrow=True)
    found = spread(messages.select("xml")).select(F.inline(facts("xml")))
    if root_tag:
        found = found.where((F.col("path") == root_tag) | F.col("path").startswith(root_tag + "/"))
    items = F.concat(F.array(F.lit(None).cast("string")), "attributes")
    return (found.select("path", F.explode(items).alias("attribute"), "repeated", "has_text").groupBy("path", "attribute")
            .agg(F.bool_or("repeated").alias("repeated"), F.bool_or("has_text").alias("has_text"),
                 F.count(F.lit(1)).alias("documents")))


def observed_paths(messages: DataFrame, root_tag: str | None = None) -> DataFrame:
    """One row for each element path: its attributes in order, whether it repeats under
    one parent, whether it has text, and the number of documents that hold it."""
    return observed_items(messages, root_tag).groupBy("path").agg(
        F.sort_array(F.collect_set("attribute")).alias("attributes"), F.bool_or("repeated").alias("repeated"),
        F.bool_or("has_text").alias("has_text"), F.max("documents").alias("documents"))
