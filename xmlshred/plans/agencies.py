"""Reports about agencies: their codes, contracts, firms and corrections.

Two queues hold policy-change messages; ``both_queues`` reads them as one. Codes,
numbers and ids compare as written, and blank text is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from ..operators.relate import join_using
from ..session import read_table, work_dir
from ..sources.messages import documents
from .common import distinct_tables, staged_shredder
from .versions import keyed_documents

PRODUCER_KEY = "FK_PersAutoPolicyModRq_Producer"


def both_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_messages").unionByName(read_table(spark, data_dir, "agency_messages"))


def _each(nodes: Column, get) -> Column:
    """``get`` of every node, one array; an absent list is an empty one."""
    return F.transform(F.coalesce(nodes, F.array()), get)


def _text(node: Column, tag: str) -> Column:
    return blank_to_null(node.getField(tag).getField("_VALUE"))


def line_changes(docs: DataFrame) -> DataFrame:
    """Contract lines added or removed between consecutive versions of a request.

    ``docs`` come from :func:`xmlshred.plans.versions.keyed_documents`. Every
    version's lines count for it and against the version after it, so one sum per
    request, version and number gives the difference, without pairing lines."""
    numbers = F.flatten(_each(F.col("doc.Producer"), lambda p: _each(
        p.getField("ProducerInfo"), lambda line: _text(line, "ContractNumber"))))
    seen = (docs.where(F.col("RequId").isNotNull()).groupBy("RequId", "pk_root")
            .agg(F.min("received_at").alias("first_received_at"), F.any_value(numbers).alias("numbers")))
    ordered = Window.partitionBy("RequId").orderBy("first_received_at", "pk_root")
    ranked = seen.select("RequId", "numbers", F.row_number().over(ordered).alias("at"),
                         F.lead("pk_root").over(ordered).isNotNull().alias("has_next"))
    counted = F.filter(F.array(
        F.when(F.col("at") > 1, F.struct(F.col("at").alias("version"), F.lit(1).alias("n"))),
        F.when(F.col("has_next"), F.struct((F.col("at") + 1).alias("version"), F.lit(-1).alias("n")))),
        lambda x: x.isNotNull())
    lines = (ranked.select("RequId", F.explode(counted).alias("side"), "numbers")
             .select("RequId", "side.*", F.explode("numbers").alias("ContractNumber")))
    diff = lines.groupBy("RequId", "version", "ContractNumber").agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    return diff.select("RequId", "version", "ContractNumber",
                       F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("lines"))


def contract_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of corrections: the contract lines that each resent request gained or lost."""
    return line_changes(keyed_documents(both_queues(spark, data_dir)))


def _producers(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per Producer, with the codes of its first ItemIdInfo."""
    p = docs.select(*keep, F.explode("doc.Producer").alias("producer"))
    item = F.get(F.col("producer.ItemIdInfo"), F.lit(0))
    return p.select(*keep, "producer", _text(item, "AgencyId").alias("AgencyId"), _text(item, "InsurerId").alias("InsurerId"))


def producer_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code that a producer has had, with its first and last receipt and the
    number of codes of that type; over one means that the producer's code changed."""
    messages = read_table(spark, data_dir, "agency_messages").select("received_at", "xml")
    codes = F.array(*[F.struct(F.lit(c).alias("code_type"), F.col(c).alias("code")) for c in ("AgencyId", "InsurerId")])
    periods = (_producers(documents(messages), "received_at")
               .select("received_at", F.col("producer._id").alias("Producer_id"), F.explode(codes).alias("c"))
               .select("received_at", "Producer_id", "c.*")
               .where((F.col("Producer_id") != "") & F.col("code").isNotNull())
               .groupBy("Producer_id", "code_type", "code")
               .agg(F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at")))
    return periods.withColumn("codes", F.count(F.lit(1)).over(Window.partitionBy("Producer_id", "code_type")))


def agency_contract_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract numbers used under each agency and insurer code, from the two
    shredded tables that share the Producer's key."""
    t = distinct_tables(staged_shredder(spark, data_dir), ["item_id", "producer_info"])
    lines = t["producer_info"].select(PRODUCER_KEY, "FK_PersAutoPolicyModRq", "ContractNumber", "ProducerSubCode")
    return (join_using(lines, t["item_id"].select(PRODUCER_KEY, "AgencyId", "InsurerId"), PRODUCER_KEY)
            .groupBy("AgencyId", "InsurerId", "ContractNumber")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("FK_PersAutoPolicyModRq").alias("documents"),
                 F.count_distinct("ProducerSubCode").alias("sub_codes")))


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_agencies(used: DataFrame) -> DataFrame:
    """Groups of agencies connected by shared tax ids: ``AgencyId``, ``group_id``.

    ``used`` has distinct ``AgencyId`` and ``TaxId`` pairs; a NULL ``TaxId`` connects
    nothing. In each round an agency takes the smallest group among those that
    share a tax id with it, then the group of the agency that names its group, so
    long chains need few rounds. Every round is written, which cuts the lineage."""
    links = used.where(F.col("TaxId").isNotNull())
    groups = _written(used.select("AgencyId", F.col("AgencyId").alias("group_id")).distinct(), "agency-groups")
    while True:
        by_tax = links.join(groups, "AgencyId").groupBy("TaxId").agg(F.min("group_id").alias("heard"))
        heard = links.join(by_tax, "TaxId").select("AgencyId", "heard")
        named = groups.select(F.col("AgencyId").alias("group_id"), F.col("group_id").alias("heard"))
        heard = heard.union(groups.join(named, "group_id").select("AgencyId", "heard"))
        least = heard.groupBy("AgencyId").agg(F.min("heard").alias("heard"))
        after = _written(groups.join(least, "AgencyId").select(
            "AgencyId", F.least("group_id", "heard").alias("group_id"), (F.col("heard") < F.col("group_id")).alias("moved")),
            "agency-groups")
        groups = after.drop("moved")
        if after.where("moved").isEmpty():
            return groups


def agency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency codes that belong to one firm, as shared tax ids connect them."""
    tax_ids = F.flatten(_each(F.col("producer.GeneralPartyInfo"), lambda party: _each(
        party.getField("NameInfo"), lambda name: _text(name.getField("TaxIdentity"), "TaxId"))))
    used = _written(_producers(documents(both_queues(spark, data_dir).select("xml")))
                    .where(F.col("AgencyId").isNotNull())
                    .select("AgencyId", F.explode_outer(tax_ids).alias("TaxId")).distinct(), "agency-tax-ids")
    groups = group_agencies(used)
    sizes = (used.join(groups, "AgencyId").groupBy("group_id")
             .agg(F.count_distinct("AgencyId").alias("agencies"), F.count_distinct("TaxId").alias("tax_ids")))
    return groups.join(sizes, "group_id").select("AgencyId", "group_id", "agencies", "tax_ids")
