"""Deterministic content-derived keys.

A key is ``sha1(parent_key | tag | position | content)`` where ``content`` is
the element's parsed struct rendered as JSON with null fields kept, in declared
field order, or the text ``null`` when the element is absent. The parent key is
empty for the root. Because the struct holds only declared fields, keys ignore
layout, comments and undeclared elements and attributes; because position is
part of the key, identical siblings still get distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEP = "|"
_JSON_OPTS = {"ignoreNullFields": "false"}


def content_json(node: Column) -> Column:
    """The declared content of a parsed element as JSON; ``'null'`` when absent."""
    return F.coalesce(F.to_json(node, _JSON_OPTS), F.lit("null"))


def content_key(node: Column) -> Column:
    """Key of a node by content alone (equal content, equal key)."""
    return F.sha1(content_json(node))


def child_key(parent_key: Column | None, tag: str, position: Column, node: Column) -> Column:
    """Key of an element salted by its parent's key, its tag and its 0-based
    position among same-tag siblings."""
    parent = F.lit("") if parent_key is None else F.coalesce(parent_key, F.lit(""))
    return F.sha1(F.concat_ws(SEP, parent, F.lit(tag), position.cast("string"), content_json(node)))
