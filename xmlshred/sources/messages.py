"""Parse a column of XML documents and sort rows into documents and rejects.

Each row's text is parsed once with ``from_xml`` against the declared schema.
A row is a *document* when its text is a well-formed XML document whose root
element is the tree's root tag. Other rows get a ``reason``, the first that
applies: ``null``, ``blank``, ``malformed`` or ``other_root``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import exact_names, is_blank, root_tag, without_head
from ..model import ATTR_PREFIX, VALUE_TAG, ElementTree
from ..policy import policy_tree

CORRUPT = "_corrupt_record"
WILDCARD = "xs_any"  # where the parser puts elements that a schema doesn't name
ENCLOSING = "xmlshred-text"
PARSE_PARTITIONS = "spark.xmlshred.parsePartitions"
REASONS = ("null", "blank", "malformed", "other_root")


def parse_options(strict: bool = False) -> dict[str, str]:
    """Reader options shared by the column parser and the file reader: text is
    never trimmed, and bad records are either marked or fail the job."""
    opts = {"ignoreSurroundingSpaces": "false"}
    if strict:
        opts["mode"] = "FAILFAST"
    else:
        opts["mode"] = "PERMISSIVE"
        opts["columnNameOfCorruptRecord"] = CORRUPT
    return opts


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def field_names(schema: T.DataType) -> tuple[set[str], set[str]]:
    """The tags and the attributes that a parse schema names."""
    if isinstance(schema, T.ArrayType):
        return field_names(schema.elementType)
    tags, attributes = set(), set()
    for f in schema.fields if isinstance(schema, T.StructType) else ():
        if f.name.startswith(ATTR_PREFIX):
            attributes.add(f.name.removeprefix(ATTR_PREFIX))
        else:
            tags.add(f.name)
        below = field_names(f.dataType)
        tags, attributes = tags | below[0], attributes | below[1]
    return tags - {VALUE_TAG}, attributes - {VALUE_TAG.removeprefix(ATTR_PREFIX)}


def parse_xml(xml: Column, schema: T.StructType, strict: bool = False) -> Column:
    """``from_xml`` with this library's options. In permissive mode the result
    carries ``_corrupt_record``, set when the text is not well-formed; in
    strict mode the first such row fails the job. Names match by case."""
    xml = exact_names(xml, *field_names(schema))
    if strict:
        return F.from_xml(xml, schema, parse_options(strict=True))
    return F.from_xml(xml, with_corrupt_field(schema), parse_options())


def parse_roots(xml: Column, roots: dict[str, T.DataType], strict: bool = False) -> Column:
    """Everything at the top level of a text: an array for each tag in ``roots``, the
    other elements as text in ``xs_any``, and stray text in ``_VALUE``.

    The parser stops at the end of the first root and takes what follows for granted.
    So the text is put into one enclosing element, and its roots can be counted."""
    fields = [T.StructField(tag, T.ArrayType(of)) for tag, of in roots.items()]
    schema = T.StructType([*fields, T.StructField(WILDCARD, T.ArrayType(T.StringType())), T.StructField(VALUE_TAG, T.StringType())])
    return parse_xml(F.concat(F.lit(f"<{ENCLOSING}>"), without_head(xml), F.lit(f"</{ENCLOSING}>")), schema, strict)


def root_count(parsed: Column, tags) -> Column:
    """How many elements of these tags :func:`parse_roots` found."""
    return reduce(Column.__add__, [F.coalesce(F.size(parsed.getField(t)), F.lit(0)) for t in tags])


def is_document(xml: Column, parsed: Column, tags, strict: bool = False) -> Column:
    """True if the text is one well-formed document, given what :func:`parse_roots` made of it."""
    ok = F.lit(True) if strict else parsed.getField(CORRUPT).isNull()
    return F.coalesce(parsed.isNotNull() & ok & (root_count(parsed, [*tags, WILDCARD]) == 1)
                      & is_blank(F.coalesce(parsed.getField(VALUE_TAG), F.lit(""))) & ~xml.contains(f"</{ENCLOSING}"), F.lit(False))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over as many tasks as the session's ``spark.xmlshred.parsePartitions``
    says, or leave them where they are if it is unset.

    Parsing XML costs far more than reading it, so a table in one small file is
    worth dealing out. A large table has splits enough and needs no shuffle."""
    n = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(n)) if n and not df.isStreaming else df


def classify_messages(df: DataFrame, tree: ElementTree | None = None, xml_col: str = "xml",
                      schema: T.StructType | None = None, strict: bool = False) -> DataFrame:
    """Add ``doc`` (the parsed declared struct, NULL unless the row is a
    document), ``root_tag``, ``well_formed`` and ``reason`` to every row.

    ``schema`` overrides the parse schema (for example a profile schema of the
    same tree); with ``strict`` the first text that is not well-formed fails
    the job instead of being marked."""
    tree = tree or policy_tree()
    schema = schema or tree.record_schema()
    xml, parsed, tag = F.col(xml_col), F.col("_parsed"), tree.root.tag
    staged = spread(df).withColumn("_parsed", parse_roots(xml, {tag: schema}, strict))
    staged = staged.withColumn("well_formed", is_document(xml, parsed, [tag], strict))
    root = F.when(F.col("well_formed"), F.when(root_count(parsed, [tag]) == 1, tag).otherwise(root_tag(xml)))
    reason = (F.when(xml.isNull(), "null").when(is_blank(xml), "blank").when(~F.col("well_formed"), "malformed")
              .when(root != tag, "other_root"))
    out = staged.withColumns({"root_tag": root, "reason": reason})
    out = out.withColumn("doc", F.when(F.col("reason").isNull(), F.get(parsed.getField(tag), F.lit(0)))).drop("_parsed")
    return parse_barrier(out.select(*df.columns, "root_tag", "well_formed", "reason", "doc"))


def parse_barrier(df: DataFrame) -> DataFrame:
    """Pass the rows through ``inline_outer`` of a one-element array.

    A generator is a barrier the optimizer does not push filters through, so a
    later filter on ``reason`` or ``doc`` cannot drag a second copy of the
    parse below itself; the parse stays one expression, evaluated once."""
    return df.select(F.inline_outer(F.array(F.struct(*[F.col(x) for x in df.columns]))))


def documents(df: DataFrame, tree: ElementTree | None = None, xml_col: str = "xml",
              schema: T.StructType | None = None) -> DataFrame:
    """Only the rows that are documents, each with its parsed ``doc``."""
    c = classify_messages(df, tree, xml_col, schema)
    return c.where(F.col("reason").isNull()).drop("reason", "well_formed")
