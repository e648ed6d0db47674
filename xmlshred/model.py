"""Declared element trees and entity mappings.

An :class:`ElementTree` describes the XML vocabulary of one document type: every
element path, its kind, its declared order among siblings and its attributes.
Field order matters, because content keys hash the parsed struct in declared
order. A :class:`Mapping` lists the entity tables cut out of that tree.

Both are small, fixed configuration (tens of rows); they are built on the
driver, either from Python rows or from the ``element_schema`` and
``shred_mapping`` tables, and turned into Spark schemas for the parsers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ROOT, BARE, LEAF, SINGLE, REPEATED = "root", "bare", "leaf", "single", "repeated"
KINDS = (ROOT, BARE, LEAF, SINGLE, REPEATED)
TEXT_KINDS = (BARE, LEAF)
CARDINALITIES = ("one", "first", "many")

VALUE_TAG = "_VALUE"
ATTR_PREFIX = "_"


class MappingError(ValueError):
    """A mapping or element tree that cannot be shredded as declared."""


@dataclass
class Element:
    path: str
    tag: str
    kind: str
    ordinal: int
    attributes: tuple[str, ...] = ()
    children: list["Element"] = field(default_factory=list)

    @property
    def has_text(self) -> bool:
        return self.kind in TEXT_KINDS

    @property
    def is_repeated(self) -> bool:
        return self.kind == REPEATED

    @property
    def tags(self) -> list[str]:
        return self.path.split("/")

    def walk(self):
        """Pre-order walk: this element, then each child subtree in declared order."""
        yield self
        for c in self.children:
            yield from c.walk()


class ElementTree:
    """A declared element tree, addressable by slash-separated path."""

    def __init__(self, rows):
        rows = [dict(r) for r in rows]
        by_path: dict[str, Element] = {}
        parents: dict[str, str | None] = {}
        for r in rows:
            kind = r["kind"]
            if kind not in KINDS:
                raise MappingError(f"unknown kind {kind!r} at {r['path']}")
            e = Element(r["path"], r["tag"], kind, int(r["ordinal"]), tuple(r.get("attributes") or ()))
            if e.path in by_path:
                raise MappingError(f"path declared twice: {e.path}")
            if e.path.split("/")[-1] != e.tag:
                raise MappingError(f"tag {e.tag!r} does not end path {e.path}")
            by_path[e.path] = e
            parents[e.path] = r.get("parent_path")
        roots = [e for e in by_path.values() if parents[e.path] is None]
        if len(roots) != 1 or roots[0].kind != ROOT:
            raise MappingError("an element tree needs exactly one root element of kind 'root'")
        for path, parent in parents.items():
            if parent is None:
                continue
            if parent not in by_path:
                raise MappingError(f"parent {parent!r} of {path} is not declared")
            if by_path[parent].kind in TEXT_KINDS:
                raise MappingError(f"text element {parent} cannot hold child {path}")
            by_path[parent].children.append(by_path[path])
        for e in by_path.values():
            e.children.sort(key=lambda c: c.ordinal)
            seen = [c.tag for c in e.children]
            if len(seen) != len(set(seen)):
                raise MappingError(f"duplicate child tag under {e.path}")
        self.root: Element = roots[0]
        self.by_path = by_path

    @classmethod
    def from_table(cls, df) -> "ElementTree":
        """Build from a DataFrame shaped like ``element_schema`` (a few dozen rows)."""
        cols = ["path", "tag", "parent_path", "kind", "ordinal", "attributes"]
        return cls(r.asDict() for r in df.select(*cols).collect())

    def __getitem__(self, path: str) -> Element:
        return self.by_path[path]

    def __contains__(self, path: str) -> bool:
        return path in self.by_path

    def elements(self) -> list[Element]:
        return list(self.root.walk())

    def rows(self) -> list[dict]:
        out = []
        for e in self.elements():
            parent = "/".join(e.tags[:-1]) or None
            out.append(dict(path=e.path, tag=e.tag, parent_path=parent, kind=e.kind,
                            ordinal=e.ordinal, attributes=list(e.attributes)))
        return out

    # -- Spark schemas ----------------------------------------------------

    def record_schema(self) -> T.StructType:
        """Schema used for shredding: repeated elements as arrays, the rest as
        structs or strings, leaves as ``struct<_VALUE, _attr...>``."""
        return _container_struct(self.root, all_arrays=False, text_only=False)

    def profile_schema(self, text_only: bool = False) -> T.StructType:
        """Schema with every element below the root as an array, so repeats of
        single-declared elements are counted, not collapsed. With ``text_only``,
        text elements are plain strings, which keeps empty and blank text apart."""
        return _container_struct(self.root, all_arrays=True, text_only=text_only)


def _attr_fields(e: Element) -> list[T.StructField]:
    return [T.StructField(ATTR_PREFIX + a, T.StringType()) for a in e.attributes]


def _element_type(e: Element, all_arrays: bool, text_only: bool) -> T.DataType:
    if e.kind == BARE or (e.kind == LEAF and text_only):
        t: T.DataType = T.StringType()
    elif e.kind == LEAF:
        t = T.StructType([T.StructField(VALUE_TAG, T.StringType())] + _attr_fields(e))
    else:
        t = _container_struct(e, all_arrays, text_only)
    if e.kind == REPEATED or (all_arrays and e.kind != ROOT):
        t = T.ArrayType(t)
    return t


def _container_struct(e: Element, all_arrays: bool, text_only: bool) -> T.StructType:
    fields = _attr_fields(e)
    for c in e.children:
        fields.append(T.StructField(c.tag, _element_type(c, all_arrays, text_only)))
    return T.StructType(fields)


@dataclass
class Entity:
    """One output table: rows are occurrences of ``path`` under each row of the parent entity."""

    name: str
    parent: str | None
    path: str
    cardinality: str
    keep_absent: bool
    include_tags: tuple[str, ...] | None
    exclude_tags: tuple[str, ...] | None
    table_name: str
    pk_column: str

    @property
    def fk_column(self) -> str:
        return "FK_" + self.pk_column[len("PK_"):]


class Mapping:
    """An ordered set of entities forming a tree rooted at the document element."""

    def __init__(self, rows, tree: ElementTree):
        self.tree = tree
        ents = []
        for r in rows:
            r = dict(r)
            ents.append(Entity(
                name=r["entity"], parent=r.get("parent_entity"), path=r["path"],
                cardinality=r["cardinality"], keep_absent=bool(r.get("keep_absent")),
                include_tags=tuple(r["include_tags"]) if r.get("include_tags") is not None else None,
                exclude_tags=tuple(r["exclude_tags"]) if r.get("exclude_tags") is not None else None,
                table_name=r["table_name"], pk_column=r["pk_column"]))
        self.entities = ents
        self.by_name = {e.name: e for e in ents}
        self.validate()

    @classmethod
    def from_table(cls, df, tree: ElementTree) -> "Mapping":
        """Build from a DataFrame shaped like ``shred_mapping`` (one row per output table)."""
        cols = ["entity", "parent_entity", "path", "cardinality", "keep_absent",
                "include_tags", "exclude_tags", "table_name", "pk_column"]
        return cls((r.asDict() for r in df.select(*cols).collect()), tree)

    def validate(self) -> None:
        """Check the mapping against the element tree before anything is shredded."""
        names = [e.name for e in self.entities]
        if len(names) != len(set(names)):
            raise MappingError("entity names must be unique")
        for col in ("table_name", "pk_column"):
            vals = [getattr(e, col) for e in self.entities]
            if len(vals) != len(set(vals)):
                raise MappingError(f"{col} must be unique")
        roots = [e for e in self.entities if e.parent is None]
        if len(roots) != 1 or roots[0].path != self.tree.root.path or roots[0].cardinality != "one":
            raise MappingError("exactly one root entity, mapping the root element with cardinality 'one'")
        all_tags = {el.tag for el in self.tree.elements()}
        for e in self.entities:
            if not e.pk_column.startswith("PK_"):
                raise MappingError(f"{e.name}: pk_column must start with 'PK_'")
            if e.cardinality not in CARDINALITIES:
                raise MappingError(f"{e.name}: unknown cardinality {e.cardinality!r}")
            if e.path not in self.tree:
                raise MappingError(f"{e.name}: path {e.path} is not declared")
            el = self.tree[e.path]
            if el.kind in TEXT_KINDS:
                raise MappingError(f"{e.name}: entity element {e.path} must be a container")
            if e.cardinality == "one" and el.is_repeated:
                raise MappingError(f"{e.name}: {e.path} repeats, so cardinality 'one' would drop rows")
            if e.parent is not None:
                if e.parent not in self.by_name:
                    raise MappingError(f"{e.name}: unknown parent entity {e.parent!r}")
                ppath = self.by_name[e.parent].path
                if not e.path.startswith(ppath + "/"):
                    raise MappingError(f"{e.name}: {e.path} is not below its parent's {ppath}")
            for tags in (e.include_tags, e.exclude_tags):
                for t in tags or ():
                    if t not in all_tags:
                        raise MappingError(f"{e.name}: tag {t!r} is not declared")
        for e in self.entities:  # parent chains must end at the root, without cycles
            seen, cur = set(), e
            while cur.parent is not None:
                if cur.name in seen:
                    raise MappingError(f"cycle in parent entities at {cur.name}")
                seen.add(cur.name)
                cur = self.by_name[cur.parent]

    @property
    def root(self) -> Entity:
        return next(e for e in self.entities if e.parent is None)

    def children(self, name: str) -> list[Entity]:
        return [e for e in self.entities if e.parent == name]

    def ancestors(self, e: Entity) -> list[Entity]:
        """Ancestor entities from the root down to the direct parent."""
        out = []
        cur = e
        while cur.parent is not None:
            cur = self.by_name[cur.parent]
            out.append(cur)
        return out[::-1]

    def ordered(self) -> list[Entity]:
        """Entities in mapping order with every parent before its children."""
        done, out = set(), []
        pending = list(self.entities)
        while pending:
            for e in list(pending):
                if e.parent is None or e.parent in done:
                    out.append(e)
                    done.add(e.name)
                    pending.remove(e)
        return out
