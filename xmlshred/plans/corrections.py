"""What corrections change: consecutive versions of a resent request, compared element by element.

An element counts with its text and what stands below it, but without attributes. Elements
with no text in or below them, and those that the tree doesn't declare, are left out. Where
an element that may stand only once repeats, the last one counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from ..model import VALUE_TAG, Element, ElementTree
from ..policy import policy_tree
from ..session import work_dir
from ..sources.sinks import write_table
from .agencies import both_queues
from .versions import keyed_documents

KEY = "PK_PersAutoPolicyModRq"


def _where(value: Column, holds: Callable[[Column], Column]) -> Column:
    """``value`` if ``holds`` is true of it, else NULL. The value stands in the expression once, however deep it nests."""
    return F.get(F.filter(F.array(value), holds), F.lit(0))


def content(node: Column, element: Element) -> Column:
    """The texts of a parsed element and of all below it, NULL if there are none."""
    if element.has_text:
        return blank_to_null(node if element.kind == "bare" else node.getField(VALUE_TAG))
    parts = []
    for child in element.children:
        below = node.getField(child.tag)
        if child.is_repeated:
            below = _where(F.filter(F.transform(below, lambda n: content(n, child)), lambda n: n.isNotNull()), lambda all_of: F.size(all_of) > 0)
        else:
            below = content(below, child)
        parts.append(below.alias(child.tag))
    return _where(F.struct(*parts), lambda whole: F.greatest(*[whole.getField(c.tag).isNotNull() for c in element.children], F.lit(False), F.lit(False)))


def digests_by_path(root: Column, tree: ElementTree) -> Column:
    """For each declared path its elements' digests in document order, given the root's :func:`content`."""
    out = []

    def visit(nodes: Column, element: Element) -> None:
        digests = F.transform(nodes, lambda n: F.sha1(F.to_json(F.struct(n.alias("n")))))
        out.append(F.struct(F.lit(element.path).alias("path"), digests.alias("digests")))
        for child in element.children:
            below = F.filter(F.transform(nodes, lambda n: n.getField(child.tag)), lambda n: n.isNotNull())
            visit(F.flatten(below) if child.is_repeated else below, child)

    visit(F.filter(F.array(root), lambda n: n.isNotNull()), tree.root)
    return F.array(*out)


def number_versions(seen: DataFrame) -> DataFrame:
    """``seen`` (``RequId``, root key, ``first_received_at``) with ``version``, the rank of each key in its request by
    first receipt, then key.

    The rows are written in ranges of that order. Each is ranked in its range, and the request's rows in earlier
    ranges are added, so an id that very many documents share is ranked by many tasks."""
    spark, order = seen.sparkSession, ("first_received_at", KEY)
    ranges = seen.select("RequId", *order).repartitionByRange("RequId", *order).withColumn("range", F.spark_partition_id())
    ranges = spark.read.parquet(write_table(ranges, work_dir(spark, "version-ranges")))
    earlier = Window.partitionBy("RequId").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("RequId", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "RequId", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("RequId", "range").orderBy(*order))
    return ranges.withColumn("rank", rank).join(before, ["RequId", "range"]).select(
        "RequId", *order, (F.col("rank") + F.col("before")).cast("int").alias("version"))


def most_pairs(a: list[str], b: list[str]) -> int:
    """The length of the longest common subsequence. Memory grows with the lists' length, not with its square."""
    places: dict[str, list[int]] = {}
    for i, x in enumerate(a):
        places.setdefault(x, []).append(i)
    ends: list[int] = []  # where in ``a`` the best choice of 1, 2, ... pairs ends
    for x in b:
        for i in reversed(places.get(x, ())):
            k = bisect_left(ends, i)
            ends[k:k + 1] = [i]
    return len(ends)


def element_changes(docs: DataFrame, tree: ElementTree | None = None) -> DataFrame:
    """For each version of a request but the first, and each path where it differs from the version before: how many
    elements stay, in the same order, and how many of the earlier and of the later version's are left over.

    ``docs`` come from :func:`xmlshred.plans.versions.keyed_documents`."""
    spark, tree = docs.sparkSession, tree or policy_tree()
    digested = docs.where(F.col("RequId").isNotNull()).select("RequId", F.col("pk_root").alias(KEY), "received_at", content(F.col("doc"), tree.root).alias("root"))
    seen = digested.groupBy("RequId", KEY).agg(F.min("received_at").alias("first_received_at"), F.any_value("root").alias("root"))
    seen = spark.read.parquet(write_table(seen.withColumn("elements", digests_by_path(F.col("root"), tree)).drop("root"), work_dir(spark, "request-versions")))
    numbered = spark.read.parquet(write_table(number_versions(seen), work_dir(spark, "numbered-versions")))
    later = numbered.where("version > 1").select("RequId", "version", KEY)
    earlier = numbered.select("RequId", (F.col("version") + 1).alias("version"), F.col(KEY).alias("earlier_key"))
    pairs = (later.join(earlier, ["RequId", "version"])
             .join(seen.select(KEY, F.col("elements").alias("new")), KEY)
             .join(seen.select(F.col(KEY).alias("earlier_key"), F.col("elements").alias("old")), "earlier_key"))
    paths = pairs.select("RequId", "version", F.explode(F.arrays_zip("old", "new")).alias("e")).select(
        "RequId", "version", "e.new.path", F.col("e.old.digests").alias("old"), F.col("e.new.digests").alias("new")).where("old != new")
    kept = F.udf(most_pairs, "bigint", useArrow=True)("old", "new")
    return paths.select("RequId", "version", "path", kept.alias("kept"), F.size("old").alias("n_old"), F.size("new").alias("n_new")).select(
        "RequId", "version", "path", "kept", (F.col("n_old") - F.col("kept")).alias("removed"), (F.col("n_new") - F.col("kept")).alias("added"))


def request_element_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of corrections: the elements that each version of a resent request keeps, loses and gains."""
    return element_changes(keyed_documents(both_queues(spark, data_dir)))
