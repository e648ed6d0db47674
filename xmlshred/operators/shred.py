"""Shred parsed documents into linked entity tables.

Given a DataFrame with a parsed ``doc`` column and a :class:`Mapping`, every
entity table is a chain of generators and projections over that one frame:
the current element and its ancestors' keys are carried down the tree, so no
table needs a join or a shuffle. Each child row's key is salted by its
parent's key, its tag and its position among same-tag siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import child_key
from ..functions.paths import elements_at, last
from ..functions.text import blank_to_null
from ..model import VALUE_TAG, Element, Entity, Mapping
from ..policy import policy_mapping


def explode_children(df: DataFrame, array_col: Column, pos: str, node: str, keep_absent: bool = False) -> DataFrame:
    """One row per element of ``array_col`` with its 0-based position.

    ``posexplode_outer`` followed by a position filter gives the same rows as
    ``posexplode`` but keeps the optimizer from copying the expression that
    made the array (a parse, typically) into an inferred filter. With
    ``keep_absent`` a row without children stays, with a NULL node at position 0."""
    out = df.select("*", F.posexplode_outer(array_col).alias(pos, node))
    if keep_absent:
        return out.withColumn(pos, F.coalesce(F.col(pos), F.lit(0)))
    return out.where(F.col(pos).isNotNull())


def _pk(e: Entity) -> str:
    return f"_pk_{e.name}"


def _node(e: Entity) -> str:
    return f"_node_{e.name}"


def _pos(e: Entity) -> str:
    return f"_pos_{e.name}"


def root_key(doc: Column, root_tag: str) -> Column:
    """Key of a whole document: no parent, position 0."""
    return child_key(None, root_tag, F.lit(0), doc)


def with_root_key(docs: DataFrame, mapping: Mapping | None = None, doc_col: str = "doc",
                  name: str = "pk_root") -> DataFrame:
    """Add the root key of each parsed document as a column."""
    mapping = mapping or policy_mapping()
    return docs.withColumn(name, root_key(F.col(doc_col), mapping.tree.root.tag))


def payload_columns(entity_el: Element, node: Column, include=None, exclude=None) -> list[Column]:
    """The flattened payload of an element as aliased columns (see :func:`payload_fields`)."""
    return [c.alias(n) for n, c in payload_fields(entity_el, node, include, exclude).items()]


def payload_fields(entity_el: Element, node: Column, include=None, exclude=None) -> dict[str, Column]:
    """Flatten an element and its descendants into named columns.

    Text becomes ``<Tag>`` (empty or blank text is NULL) and each attribute
    ``<Tag>_<attr>``. Only tags in ``include`` (all when None) and not in
    ``exclude`` are flattened; a left-out tag's descendants are still visited.
    A descendant that occurs more than once takes its last occurrence in
    document order; on a column-name clash the later declared element wins."""
    cols: dict[str, Column] = {}
    for el in entity_el.walk():
        if include is not None and el.tag not in include:
            continue
        if exclude is not None and el.tag in exclude:
            continue
        if el is entity_el:
            value = node
        else:
            steps = child_steps(entity_el, el)
            if any(s.is_repeated for s in steps):
                value = last(elements_at(node, False, steps, lambda s: s.is_repeated))
            else:
                value = node
                for s in steps:
                    value = value.getField(s.tag)
        if el.has_text:
            text = value.getField(VALUE_TAG) if el.kind == "leaf" else value
            cols[el.tag] = blank_to_null(text)
        for a in el.attributes:
            cols[f"{el.tag}_{a}"] = value.getField("_" + a)
    return cols


def child_steps(top: Element, el: Element) -> list[Element]:
    """Elements strictly below ``top`` down to ``el``."""
    steps = []
    cur_tags = el.tags
    node = top
    for tag in cur_tags[len(top.tags):]:
        node = next(c for c in node.children if c.tag == tag)
        steps.append(node)
    return steps


class Shredder:
    """Builds the entity tables of a mapping over one frame of parsed documents.

    ``docs`` must have a struct column ``doc`` parsed with the mapping tree's
    record schema. ``carry`` names columns of ``docs`` copied to every row of
    every table (for example the delivery's ``msg_id``). ``root_key`` names a
    column already holding the root key (see :func:`with_root_key`), so a
    staged frame does not hash each whole document again for every table."""

    def __init__(self, docs: DataFrame, mapping: Mapping | None = None, carry: tuple[str, ...] = (),
                 doc_col: str = "doc", root_key: str | None = None):
        self.docs = docs
        self.root_key = root_key
        self.mapping = mapping or policy_mapping()
        self.tree = self.mapping.tree
        self.carry = tuple(carry)
        self.doc_col = doc_col
        self._frames: dict[str, DataFrame] = {}

    def frame(self, name: str) -> DataFrame:
        """Rows of one entity with internal columns: carried columns, the keys of
        the entity and its ancestors (``_pk_<entity>``), its node and position."""
        if name in self._frames:
            return self._frames[name]
        e = self.mapping.by_name[name]
        if e.parent is None:
            node = F.col(self.doc_col)
            if self.root_key:
                df = self.docs.select(*self.carry, node.alias(_node(e)), F.lit(0).alias(_pos(e)),
                                      F.col(self.root_key).alias(_pk(e)))
            else:
                df = self.docs.select(*self.carry, node.alias(_node(e)), F.lit(0).alias(_pos(e)))
                df = df.withColumn(_pk(e), root_key(F.col(_node(e)), self.tree.root.tag))
        else:
            parent = self.mapping.by_name[e.parent]
            df = self.frame(parent.name)
            keep = [c for c in df.columns if c.startswith("_pk_") or c in self.carry]
            steps = child_steps(self.tree[parent.path], self.tree[e.path])
            cur_node, cur_key, el = F.col(_node(parent)), F.col(_pk(parent)), steps[-1]
            if len(steps) > 1:
                found = _occurrences(cur_key, cur_node, steps, e, self.tree.record_schema())
                df = explode_children(df.select(*keep, found.alias("_arr")), F.col("_arr"), _pos(e), "_found")
                df = df.select(*keep, _pos(e), F.col("_found.n").alias(_node(e)), F.col("_found.k").alias(_pk(e)))
            else:
                field = cur_node.getField(el.tag)
                if el.is_repeated and e.cardinality == "many":
                    df = explode_children(df.select(*keep, cur_key.alias("_k"), field.alias("_arr")),
                                          F.col("_arr"), _pos(e), _node(e), e.keep_absent).drop("_arr")
                else:
                    node = F.get(field, 0) if el.is_repeated else field
                    df = df.select(*keep, cur_key.alias("_k"), node.alias(_node(e)), F.lit(0).alias(_pos(e)))
                    if not e.keep_absent:
                        df = df.where(F.col(_node(e)).isNotNull())
                df = df.withColumn(_pk(e), child_key(F.col("_k"), el.tag, F.col(_pos(e)), F.col(_node(e)))).drop("_k")
        self._frames[name] = df
        return df

    def table(self, name: str) -> DataFrame:
        """The output table of one entity: foreign keys to every ancestor (root
        first), its primary key, then the flattened payload."""
        e = self.mapping.by_name[name]
        df = self.frame(name)
        fks = [F.col(_pk(a)).alias(a.fk_column) for a in self.mapping.ancestors(e)]
        payload = payload_columns(self.tree[e.path], F.col(_node(e)), e.include_tags, e.exclude_tags)
        return df.select(*self.carry, *fks, F.col(_pk(e)).alias(e.pk_column), *payload)

    def tables(self) -> dict[str, DataFrame]:
        """Every entity table, keyed by entity name, parents first."""
        return {e.name: self.table(e.name) for e in self.mapping.ordered()}


def shred(docs: DataFrame, mapping: Mapping | None = None, carry: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Shred a frame of parsed documents into one DataFrame per entity."""
    return Shredder(docs, mapping, carry).tables()


def _occurrences(key: Column, node: Column, steps: list[Element], e: Entity, schema: T.StructType) -> Column:
    """An entity's elements under one row of its parent, with their keys, where
    elements without a table of their own lie between the two.

    Those levels salt the keys. Which element is the first, and whether there is
    any, is a matter of the whole parent row, not of one element in between."""
    def children(el: Element):
        def of(p: Column) -> Column:
            field = p.getField("n").getField(el.tag)
            nodes = F.coalesce(field, F.array()) if el.is_repeated else F.filter(F.array(field), lambda n: n.isNotNull())
            return F.transform(nodes, lambda n, i: F.struct(child_key(p.getField("k"), el.tag, i, n).alias("k"), n.alias("n")))
        return of

    found = F.array(F.struct(key.alias("k"), node.alias("n")))
    for el in steps:
        found = F.flatten(F.transform(found, children(el)))
    if e.cardinality != "many":
        found = F.slice(found, 1, 1)
    if not e.keep_absent:
        return found
    nothing = F.lit(None).cast(_field_type(schema, steps[-1].tags[1:]))
    absent = F.struct(child_key(key, steps[-1].tag, F.lit(0), nothing).alias("k"), nothing.alias("n"))
    return F.when(F.size(found) > 0, found).otherwise(F.array(absent))


def _field_type(schema: T.StructType, tags: list[str]) -> T.DataType:
    """The record-schema type of the element at ``tags`` (below the root)."""
    t: T.DataType = schema
    for tag in tags:
        if isinstance(t, T.ArrayType):
            t = t.elementType
        t = t[tag].dataType
    return t.elementType if isinstance(t, T.ArrayType) else t


def entity_rows(doc: Column, mapping: Mapping | None = None, root_key_col: Column | None = None) -> dict[str, Column]:
    """Every entity table's rows for one document, as one array column each.

    The same rows as :meth:`Shredder.table` (foreign keys, primary key,
    payload), built per row with ``transform`` over the nested arrays: an
    element's array index is its position among same-tag siblings. One pass
    over a parsed document yields all tables; writing a table is then an
    ``explode`` of its own column. To use several of them, take them from
    :func:`document_rows` in a column of its own, which is computed once."""
    return rows_by_entity(document_rows(doc, mapping, root_key_col), mapping)


def document_rows(doc: Column, mapping: Mapping | None = None, root_key_col: Column | None = None) -> Column:
    """All tables' rows for one document in one struct, which :func:`rows_by_entity` takes apart.

    An entity that has others below it is a struct of its own rows and of theirs. Its
    elements and keys are bound to a name there, so each key is hashed once, however
    many tables lie below."""
    mapping = mapping or policy_mapping()
    schema = mapping.tree.record_schema()
    rk = root_key_col if root_key_col is not None else root_key(doc, mapping.tree.root.tag)
    return _with_rows_below(mapping.root, F.array(F.struct(rk.alias("k_" + mapping.root.name), doc.alias("n"))), mapping, schema)


def rows_by_entity(rows: Column, mapping: Mapping | None = None) -> dict[str, Column]:
    """Each entity's array of rows in what :func:`document_rows` returned."""
    mapping = mapping or policy_mapping()
    at: dict[str, Column] = {}
    for e in mapping.ordered():
        at[e.name] = rows if e.parent is None else at[e.parent].getField("below").getField(e.name)
    return {e.name: at[e.name].getField("rows") if _below(e, mapping) else at[e.name] for e in mapping.ordered()}


def _below(e: Entity, mapping: Mapping) -> list[Entity]:
    return [c for c in mapping.ordered() if c.parent == e.name]


def _with_rows_below(e: Entity, nodes: Column, mapping: Mapping, schema: T.StructType) -> Column:
    project = _project(e, mapping.tree[e.path], mapping.ancestors(e))
    children = _below(e, mapping)
    if not children:
        return F.transform(nodes, project)

    def both(bound: Column) -> Column:
        below = [_with_rows_below(c, F.flatten(F.transform(bound, _children_of(c, mapping, schema))), mapping, schema).alias(c.name)
                 for c in children]
        return F.struct(F.transform(bound, project).alias("rows"), F.struct(*below).alias("below"))

    return F.get(F.transform(F.array(nodes), both), F.lit(0))


def _children_of(e: Entity, mapping: Mapping, schema: T.StructType):
    """The elements of one entity, with their keys, under an element of its parent."""
    parent = mapping.by_name[e.parent]
    keys = ["k_" + a.name for a in mapping.ancestors(e)]
    steps = child_steps(mapping.tree[parent.path], mapping.tree[e.path])
    key_from, new_key = "k_" + parent.name, "k_" + e.name
    if len(steps) > 1:
        return _far_rows_of(steps, e, schema, keys, key_from, new_key)
    el = steps[0]
    return _rows_of(el, e.cardinality, e.keep_absent, keys, key_from, new_key, _field_type(schema, el.tags[1:]))


def _rows_of(el: Element, card: str, keep_absent: bool, keys: list[str], key_from: str, new_key: str,
             node_type: T.DataType):
    def children(p: Column) -> Column:
        carried = [p.getField(k).alias(k) for k in keys]
        parent_key = p.getField(key_from)
        field = p.getField("n").getField(el.tag)

        def row(node: Column, pos: Column) -> Column:
            return F.struct(*carried, child_key(parent_key, el.tag, pos, node).alias(new_key), node.alias("n"))

        if el.is_repeated and card == "many":
            kids = F.transform(F.coalesce(field, F.array()), lambda n, i: row(n, i))
            if keep_absent:
                absent = F.array(row(F.lit(None).cast(node_type), F.lit(0)))
                return F.when(F.size(kids) > 0, kids).otherwise(absent)
            return kids
        node = F.get(field, 0) if el.is_repeated else field
        one = F.array(row(node, F.lit(0)))
        return one if keep_absent else F.filter(one, lambda x: x.getField("n").isNotNull())

    return children


def _far_rows_of(steps: list[Element], e: Entity, schema: T.StructType, keys: list[str], key_from: str, new_key: str):
    def rows(p: Column) -> Column:
        found = _occurrences(p.getField(key_from), p.getField("n"), steps, e, schema)
        return F.transform(found, lambda x: F.struct(
            *[p.getField(k).alias(k) for k in keys], x.getField("k").alias(new_key), x.getField("n").alias("n")))

    return rows


def _project(e: Entity, el: Element, ancestors: list[Entity]):
    def project(x: Column) -> Column:
        fks = [x.getField("k_" + a.name).alias(a.fk_column) for a in ancestors]
        payload = payload_columns(el, x.getField("n"), e.include_tags, e.exclude_tags)
        return F.struct(*fks, x.getField("k_" + e.name).alias(e.pk_column), *payload)

    return project
