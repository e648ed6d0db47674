"""Layout independence of content keys.

Two texts of the same document that differ only in layout (white space
between elements, comments, attribute order, the XML declaration) must give
the same keys in every table. Both texts of a row are parsed side by side and
every entity's keys are computed per row (see
:func:`xmlshred.operators.shred.document_rows`), so the check needs no join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.shred import document_rows, rows_by_entity
from ..policy import policy_mapping
from ..sources.messages import CORRUPT, parse_barrier, parse_xml


def compare_layouts(rows: DataFrame, original: str = "xml", copy: str = "copy") -> DataFrame:
    """Per row: ``n_keys`` (keys across all tables from the original text) and
    ``same_keys`` (the copy gives the same multiset of keys in every table)."""
    mapping = policy_mapping()
    schema = mapping.tree.record_schema()
    # behind the barrier, as leaving out a field would copy the parse for each field that stays
    parsed = parse_barrier(rows.select("*", parse_xml(F.col(original), schema).alias("_a"), parse_xml(F.col(copy), schema).alias("_b")))
    staged = parsed.withColumns({c: document_rows(F.col(c).dropFields(CORRUPT), mapping) for c in ("_a", "_b")})
    ka, kb = ({n: r.getField(mapping.by_name[n].pk_column) for n, r in rows_by_entity(F.col(c), mapping).items()} for c in ("_a", "_b"))
    sizes = [F.size(ka[n]) for n in ka]
    same = [F.array_sort(ka[n]) == F.array_sort(kb[n]) for n in ka]
    return staged.select("*", reduce(lambda x, y: x + y, sizes).cast("bigint").alias("n_keys"),
                         reduce(lambda x, y: x & y, same).alias("same_keys")).drop("_a", "_b")
