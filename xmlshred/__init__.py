"""Shred collections of nested XML documents into flat, linked Parquet tables on Spark.

You declare an element tree and the entities (tables) to cut from it; the
library parses XML from a string column or from files, flattens text and
attributes into columns, un-nests repeated elements, and gives every row a
deterministic content-derived primary key plus foreign keys to all of its
ancestors. All of it is built from Spark's own DataFrame expressions.
"""

from .model import ElementTree, Entity, Mapping, MappingError
from .operators.shred import Shredder, shred
from .policy import policy_mapping, policy_tree

__all__ = ["ElementTree", "Entity", "Mapping", "MappingError", "Shredder", "shred",
           "policy_mapping", "policy_tree"]
