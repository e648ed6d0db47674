"""Profiles of the documents: shapes, cardinalities, text quality, schema drift.

Most profiles parse the documents with an *all-array* profile schema, where
every element below the root is an array: a repeat of an element declared
single is then counted instead of collapsed. Per-path facts are computed per
document with higher-order array functions and folded in one global
aggregation (partial aggregation per task, one tiny shuffle), then unpivoted
to one row per path with ``inline``.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import as_array, counts_per_parent, last
from ..functions.text import NON_WS, WS, blank_to_null
from ..model import BARE, LEAF, REPEATED, ROOT, ElementTree
from ..operators.shred import with_root_key
from ..policy import policy_tree
from ..session import read_table
from ..sources.discover import observed_items, observed_paths
from ..sources.elements import parse_elements
from ..sources.messages import documents

MESSAGES = "policy_messages"
APPROX_RSD = 0.01
QUANTILE_ACCURACY = 10000


def _messages(spark, data_dir):
    return read_table(spark, data_dir, MESSAGES)


# -- Approximate counts and shapes -------------------------------------------

def approx_distinct_by_sender(docs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per sender: exact deliveries, approximate distinct request ids and documents.

    HyperLogLog sketches merge across tasks, so a sender holding a large share
    of the rows costs one small sketch per task, not a large group."""
    return docs.groupBy("sender_code").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct(blank_to_null(F.col("doc").getField("RequId")), rsd).cast("double").alias("requests"),
        F.approx_count_distinct("pk_root", rsd).cast("double").alias("documents"))


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct request ids and documents per sender code."""
    return approx_distinct_by_sender(with_root_key(documents(_messages(spark, data_dir)), name="pk_root"))


def shape_measures(docs: DataFrame) -> DataFrame:
    """``(measure, value)`` rows: document length, ProducerInfo children per
    Producer and NameInfo children per GeneralPartyInfo (zeros included)."""
    doc = F.col("doc")
    producers = as_array(doc.getField("Producer"), True)
    per_producer = F.transform(producers, lambda p: F.size(as_array(p.getField("ProducerInfo"), True)))
    parties = F.flatten(F.transform(producers, lambda p: as_array(p.getField("GeneralPartyInfo"), True)))
    per_party = F.transform(parties, lambda g: F.size(as_array(g.getField("NameInfo"), True)))
    measures = [("xml_chars", F.array(F.length("xml"))), ("producer_infos_per_producer", per_producer),
                ("names_per_party", per_party)]
    values = F.concat(*[F.transform(v, _measured(name)) for name, v in measures])
    return docs.select(F.inline(values))


def _measured(name: str):
    return lambda v: F.struct(F.lit(name).alias("measure"), v.cast("double").alias("value"))


def shape_quantiles(measures: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return measures.groupBy("measure").agg(
        F.count(F.lit(1)).alias("values"), q.alias("_q"), F.max("value").alias("max")
    ).select("measure", "values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"), "max")


def document_shape_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate size and fan-out distribution of the documents."""
    return shape_quantiles(shape_measures(documents(_messages(spark, data_dir))))


# -- Declared-tree profiles ----------------------------------------------------

def _child_array(tag: str):
    return lambda n: as_array(n.getField(tag), True)


def _elements(doc: Column, tags: list[str]) -> Column:
    """All elements at a path below the root of an all-array profile parse."""
    nodes = F.array(doc)
    for t in tags[1:]:
        nodes = F.flatten(F.transform(nodes, _child_array(t)))
    return nodes


def _has_attr(attr: str):
    return lambda e: e.getField("_" + attr).isNotNull()


def _child_count(tag: str):
    return lambda p: F.size(as_array(p.getField(tag), True))


def _unpivot(agg_row: DataFrame, rows: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*rows)))


def cardinality_profile(docs: DataFrame, tree: ElementTree) -> DataFrame:
    """Per declared path: documents holding it, total occurrences, the most
    under one parent and the parents holding two or more when declared single."""
    doc = F.col("doc")
    aggs, rows = [], []
    for i, e in enumerate(tree.elements()):
        if e.kind == ROOT:
            aggs += [F.count(F.lit(1)).alias(f"d{i}")]
            rows.append(F.struct(F.lit(e.path).alias("path"), F.lit(e.kind).alias("kind"),
                                 F.col(f"d{i}").alias("documents"), F.col(f"d{i}").alias("occurrences"),
                                 F.when(F.col(f"d{i}") > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
                                 .alias("max_per_parent"), F.lit(0).cast("bigint").alias("violations")))
            continue
        parents = _elements(doc, e.tags[:-1])
        counts = counts_per_parent(parents, e, True)
        n = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
        aggs += [F.count(F.when(n > 0, 1)).alias(f"d{i}"), F.sum(n).alias(f"o{i}"),
                 F.max(F.array_max(counts)).alias(f"m{i}"),
                 F.sum(F.size(F.filter(counts, lambda c: c >= 2))).alias(f"v{i}")]
        viol = F.lit(0) if e.kind == REPEATED else F.coalesce(F.col(f"v{i}"), F.lit(0))
        rows.append(F.struct(F.lit(e.path).alias("path"), F.lit(e.kind).alias("kind"),
                             F.col(f"d{i}").cast("bigint").alias("documents"),
                             F.coalesce(F.col(f"o{i}"), F.lit(0)).cast("bigint").alias("occurrences"),
                             F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("bigint").alias("max_per_parent"),
                             viol.cast("bigint").alias("violations")))
    return _unpivot(docs.agg(*aggs), rows)


def _declared(spark: SparkSession, data_dir: str) -> ElementTree:
    return ElementTree.from_table(read_table(spark, data_dir, "element_schema"))


def element_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check declared cardinalities against the documents, per declared path."""
    tree = _declared(spark, data_dir)
    docs = documents(_messages(spark, data_dir), tree, schema=tree.profile_schema(text_only=True))
    return cardinality_profile(docs, tree)


def blank_text_profile(docs: DataFrame, tree: ElementTree) -> DataFrame:
    """Per declared text path: occurrences and how many are empty, blank or padded."""
    doc = F.col("doc")
    aggs, rows = [], []
    text_paths = [e for e in tree.elements() if e.kind in (BARE, LEAF)]
    for i, e in enumerate(text_paths):
        texts = F.filter(_elements(doc, e.tags), lambda s: s.isNotNull())
        empty = F.size(F.filter(texts, lambda s: s == ""))
        blank = F.size(F.filter(texts, lambda s: (s != "") & s.rlike(f"^{WS}+$")))
        padded = F.size(F.filter(texts, lambda s: s.rlike(NON_WS) & (s.rlike(f"^{WS}") | s.rlike(f"{WS}$"))))
        aggs += [F.sum(F.size(texts)).alias(f"o{i}"), F.sum(empty).alias(f"e{i}"),
                 F.sum(blank).alias(f"b{i}"), F.sum(padded).alias(f"p{i}")]
        rows.append(F.struct(F.lit(e.path).alias("path"),
                             *[F.coalesce(F.col(f"{k}{i}"), F.lit(0)).cast("bigint").alias(n)
                               for k, n in (("o", "occurrences"), ("e", "empty"), ("b", "blank"), ("p", "padded"))]))
    return _unpivot(docs.agg(*aggs), rows)


def blank_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty, blank and padded values per declared text element."""
    tree = _declared(spark, data_dir)
    docs = documents(_messages(spark, data_dir), tree, schema=tree.profile_schema(text_only=True))
    return blank_text_profile(docs, tree)


def repeated_singles(docs: DataFrame) -> DataFrame:
    """Parents holding two or more RequId, or two or more ItemIdInfo, with the
    value the shredder keeps and the one at the other end."""
    doc = F.col("doc")
    req = as_array(doc.getField("RequId"), True)
    def ends(element: str, found: Column, kept: Column, dropped: Column) -> Column:
        return F.struct(F.lit(element).alias("element"), F.size(found).cast("bigint").alias("occurrences"),
                        blank_to_null(kept).alias("kept"), blank_to_null(dropped).alias("dropped"))

    def agency(item: Column) -> Column:
        return last(as_array(item.getField("AgencyId"), True))

    def item_ends(producer: Column) -> Column:
        items = as_array(producer.getField("ItemIdInfo"), True)
        return ends("ItemIdInfo", items, agency(F.get(items, 0)), agency(last(items)))

    per_parent = F.concat(F.array(ends("RequId", req, last(req), F.get(req, 0))),
                          F.transform(as_array(doc.getField("Producer"), True), item_ends))
    return docs.select("msg_id", "received_at", F.inline(per_parent)).where(F.col("occurrences") >= 2)


def repeated_single_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents where a single or first-only element occurs more than once."""
    tree = policy_tree()
    docs = documents(_messages(spark, data_dir), tree, schema=tree.profile_schema(text_only=True))
    return repeated_singles(docs)


# -- What the documents hold ---------------------------------------------------

def xml_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element path present in the documents, with attributes, repetition and text."""
    return observed_paths(_messages(spark, data_dir), policy_tree().root.tag)


def drift(items: DataFrame, declared: ElementTree) -> DataFrame:
    """Undeclared paths and attributes seen, and declared ones never seen, from
    :func:`xmlshred.sources.discover.observed_items`."""
    names = [(e.path, a) for e in declared.elements() for a in (None, *e.attributes)]
    known = items.sparkSession.createDataFrame(names, "path string, attribute string")
    key = F.concat_ws("@", "path", "attribute")  # no XML name holds an @
    seen = items.select(key.alias("item"), "documents")
    both = seen.join(known.select(key.alias("item"), F.lit(True).alias("declared")), "item", "full")
    status = F.when(F.col("declared").isNull(), "undeclared").when(F.col("documents").isNull(), "unused")
    return both.where(status.isNotNull()).select(
        F.substring_index("item", "@", 1).alias("path"), F.get(F.split("item", "@"), 1).alias("attribute"),
        status.alias("status"), F.coalesce("documents", F.lit(0)).alias("documents"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the documents with the declared element schema."""
    tree = _declared(spark, data_dir)
    return drift(observed_items(_messages(spark, data_dir), tree.root.tag), tree)


# -- Id attributes ---------------------------------------------------------------

def id_uses(xml: str) -> tuple[int, int, int]:
    """Of one document's ``id`` values: how many occur on two or more elements, the most
    elements that share one, and the elements whose id is empty."""
    uses: Counter[str] = Counter()
    todo = [parse_elements(xml)]
    while todo:
        element = todo.pop()
        uses.update(v for a, v in element.attributes.items() if a == "id")
        todo.extend(element.children)
    empty = uses.pop("", 0)
    shared = [n for n in uses.values() if n > 1]
    return len(shared), max(shared, default=0), empty


def first_delivery_per_key(docs: DataFrame) -> DataFrame:
    """One delivery per root key: the earliest received (then smallest msg_id)."""
    order = F.struct("received_at", "msg_id")
    return docs.groupBy("pk_root").agg(F.min_by(F.struct(*[F.col(c) for c in docs.columns if c != "pk_root"]), order)
                                       .alias("_d")).select("pk_root", "_d.*")


def id_attribute_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct document, id values used on more than one element, declared or not."""
    keyed = with_root_key(documents(_messages(spark, data_dir)), name="pk_root").select(
        "pk_root", "msg_id", "received_at", "xml")
    uses = F.udf(id_uses, "reused_ids bigint, max_uses bigint, empty_ids bigint", useArrow=True)
    found = first_delivery_per_key(keyed).select(F.col("pk_root").alias("PK_PersAutoPolicyModRq"), uses("xml").alias("_u"))
    return found.select("PK_PersAutoPolicyModRq", "_u.*").where(F.col("reused_ids") > 0)
