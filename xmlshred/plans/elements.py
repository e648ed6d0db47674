"""Questions about elements at any place in messages of any root, without a declared schema."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, work_dir
from ..sources.messages import spread
from ..sources.numbered import CHILD, element_rows, numbered_elements
from ..sources.sinks import write_table

MESSAGE = ("msg_id", "received_at")
RULE = "rule:string,child:string,other:string,broken:boolean"
SHAPE = f"path string, children array<{CHILD}>, n bigint, received bigint, msg_id bigint"
SHAPES_HELD = 10_000  # shapes a task counts before it passes them on


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of each delivery; rows that repeat both message id and receipt are one."""
    rows = read_table(spark, data_dir, "policy_messages").select(*MESSAGE, "xml")
    return spread(rows.groupBy(*MESSAGE).agg(F.any_value("xml").alias("xml")))


def element_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fingerprint of every element, alone and together with what it stands in: equal blocks
    have equal fingerprints wherever they are, and equal salted ones only in equal surroundings."""
    rows = numbered_elements(deliveries(spark, data_dir), "no", "path", "fingerprint", "salted")
    return rows.select(*MESSAGE, F.col("no").cast("bigint").alias("element_no"), "path", "fingerprint", "salted")


def find_below(messages: DataFrame, ancestor: str, descendant: str) -> DataFrame:
    """Each pair of elements with these tags where the second stands inside the first, at any depth.

    ``messages`` has ``msg_id``, ``received_at`` and ``xml``. The elements with either tag are written once,
    then joined by message and number: a descendant's number lies between its ancestor's and the last below that."""
    tag = F.substring_index("path", "/", -1)
    found = numbered_elements(messages, "no", "last", "path", "text").where(tag.isin(ancestor, descendant))
    found = messages.sparkSession.read.parquet(write_table(found, work_dir(messages.sparkSession, "found-elements")))
    above = found.where(tag == ancestor).select(*MESSAGE, F.col("no").alias("ancestor_no"), F.col("last").alias("until"),
                                                F.size(F.split("path", "/")).alias("depth"))
    below = found.where(tag == descendant).select(*MESSAGE, F.col("no").alias("descendant_no"), F.split("path", "/").alias("tags"), "text")
    pairs = above.join(below, list(MESSAGE)).where((F.col("descendant_no") > F.col("ancestor_no")) & (F.col("descendant_no") <= F.col("until")))
    return pairs.select(*MESSAGE, F.col("ancestor_no").cast("bigint").alias("ancestor_no"), F.col("descendant_no").cast("bigint").alias("descendant_no"),
                        F.array_join(F.slice("tags", F.col("depth"), F.size("tags")), "/").alias("path"), "text")


def descendant_search(spark: SparkSession, data_dir: str, ancestor: str = "Producer", descendant: str = "TaxId") -> DataFrame:
    """Every ``descendant`` below an ``ancestor``, by default the tax ids of each producer."""
    return find_below(deliveries(spark, data_dir), ancestor, descendant)


def rules_of(children: list, tags: list[str]) -> list[tuple]:
    """The rules about the child ``tags`` of a path that apply to an element with these children, and whether it breaks them."""
    held = {c["tag"]: c for c in children}
    out = []
    for i, a in enumerate(sorted(tags)):
        out.append(("required", a, None, a not in held))
        out.append(("single", a, None, a in held and held[a]["many"]))
        for b in sorted(tags)[i + 1:]:
            both = a in held and b in held
            out.append(("exclusive", a, b, both))
            if both:
                out.append(("order", a, b, held[a]["last"] > held[b]["first"]))
                out.append(("order", b, a, held[b]["last"] > held[a]["first"]))
    return out


def count_shapes(messages: DataFrame) -> DataFrame:
    """How many elements at a path have the same child tags in the same order, and the earliest message with one.

    Each task counts what it reads one text at a time, so few rows leave it. A shape has a row from every task that met
    it, or several if there are very many shapes."""
    child = pa.struct({"tag": pa.string(), "many": pa.bool_(), "first": pa.int32(), "last": pa.int32()})
    schema = pa.schema({"path": pa.string(), "children": pa.list_(child), "n": pa.int64(), "received": pa.int64(), "msg_id": pa.int64()})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes: dict[tuple, list] = {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([
                {"path": path, "children": [dict(zip(("tag", "many", "first", "last"), c)) for c in children], "n": n,
                 "received": first[1] if first[0] else None, "msg_id": first[3] if first[2] else None}
                for (path, children), (n, first) in shapes.items()], schema=schema)

        for batch in batches:
            for received, msg_id, xml in zip(*batch.columns):
                received, msg_id = received.as_py(), msg_id.as_py()
                first = (received is not None, received or 0, msg_id is not None, msg_id or 0)  # unknown ones come first
                for element in element_rows(xml.as_py()) or ():
                    shape = shapes.setdefault((element["path"], tuple(element["children"])), [0, first])
                    shape[0] += 1
                    shape[1] = min(shape[1], first)
                if len(shapes) >= SHAPES_HELD:
                    yield rows()
                    shapes.clear()
        yield rows()

    return messages.select(F.unix_micros("received_at"), "msg_id", "xml").mapInArrow(counted, SHAPE)


def content_rules(messages: DataFrame) -> DataFrame:
    """For each path and rule about its children: to how many elements it applies, how many break it, and the
    earliest message with one that does.

    Elements whose children have the same tags in the same order are counted together first, so the rules are
    checked once for each such shape and not for each element."""
    shapes = count_shapes(messages).groupBy("path", "children").agg(F.sum("n").alias("n"), F.min(F.struct("received", "msg_id")).alias("first"))
    shapes = messages.sparkSession.read.parquet(write_table(shapes, work_dir(messages.sparkSession, "element-shapes")))
    tags = shapes.select("path", F.explode("children.tag").alias("tag")).groupBy("path").agg(F.collect_set("tag").alias("tags"))
    checked = F.udf(rules_of, f"array<struct<{RULE}>>", useArrow=True)
    rules = shapes.join(tags, "path").select("path", "n", "first", F.explode(checked("children", "tags")).alias("r")).select("path", "n", "first", "r.*")
    broken = F.when(F.col("broken"), F.col("first"))
    return rules.groupBy("path", "rule", "child", "other").agg(
        F.sum("n").alias("elements"), F.coalesce(F.sum(F.when(F.col("broken"), F.col("n"))), F.lit(0)).alias("breaks"),
        F.min(broken).getField("msg_id").alias("first_break"))


def element_content_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content model that all messages follow, and for each rule that some break, the first that does."""
    return content_rules(spread(read_table(spark, data_dir, "policy_messages").select(*MESSAGE, "xml")))
