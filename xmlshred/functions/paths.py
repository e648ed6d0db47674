"""Navigate parsed documents by element path with higher-order array functions.

``elements_at`` returns every element at a path below a node as one array, in
document order, crossing repeated elements with ``flatten(transform(...))``.
It is a per-row JVM expression: no generator, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..model import Element


def as_array(c: Column, is_array: bool) -> Column:
    """An element field as an array of present occurrences (absent ones dropped)."""
    if is_array:
        return F.filter(F.coalesce(c, F.array()), lambda x: x.isNotNull())
    return F.filter(F.array(c), lambda x: x.isNotNull())


def descend(nodes: Column, child: Element, child_is_array: bool) -> Column:
    """All ``child`` elements under an array of nodes, in document order."""
    return F.flatten(F.transform(nodes, lambda n: as_array(n.getField(child.tag), child_is_array)))


def elements_at(node: Column, node_is_array: bool, steps: list[Element], is_array) -> Column:
    """Elements reached from ``node`` through ``steps`` (child elements, top down).

    ``is_array(element)`` tells whether that element's field is an array in the
    schema the node was parsed with."""
    nodes = as_array(node, node_is_array)
    for el in steps:
        nodes = descend(nodes, el, is_array(el))
    return nodes


def counts_per_parent(parents: Column, child: Element, child_is_array: bool) -> Column:
    """For each parent node, how many ``child`` elements it holds."""
    return F.transform(parents, lambda p: F.size(as_array(p.getField(child.tag), child_is_array)))


def last(nodes: Column) -> Column:
    """The last element of an array, NULL when it is empty."""
    return F.try_element_at(nodes, F.lit(-1))
