"""Queries over arrays of sibling elements inside parsed documents.

All three work on the Producer and GeneralPartyInfo rows the shredder already
generates, with per-row array functions (``arrays_zip``, ``transform``) that
stay inside whole-stage code generation; only the content grouping shuffles,
and it aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import content_key
from ..functions.text import blank_to_null
from .tables import policy_shredder


def zip_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per NameInfo: its id paired with the CommercialName and TaxId of
    the *same* NameInfo, taken from parallel arrays over the siblings.

    The arrays are zipped element by element, so a name is never paired with
    another sibling's tax identity."""
    party = policy_shredder(spark, data_dir).frame("party")
    names = F.col("_node_party").getField("NameInfo")
    ids = F.transform(names, lambda n: n.getField("_id")).alias("NameInfo_id")
    commercial = F.transform(
        names, lambda n: n.getField("CommlName").getField("CommercialName").getField("_VALUE")).alias("CommercialName")
    tax = F.transform(names, lambda n: n.getField("TaxIdentity").getField("TaxId").getField("_VALUE")).alias("TaxId")
    zipped = party.select(F.col("_pk_party").alias("PK_Producer_GeneralPartyInfo"),
                          F.posexplode(F.arrays_zip(ids, commercial, tax)).alias("position", "_z"))
    return zipped.select("PK_Producer_GeneralPartyInfo", F.col("position").cast("bigint").alias("position"),
                         F.col("_z.NameInfo_id").alias("NameInfo_id"),
                         blank_to_null(F.col("_z.CommercialName")).alias("CommercialName"),
                         blank_to_null(F.col("_z.TaxId")).alias("TaxId"))


def array_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Producer: the ContractNumber of each ProducerInfo child, in
    document order (blank text as NULL), and how many children there are."""
    prod = policy_shredder(spark, data_dir).frame("producer")
    infos = F.coalesce(F.col("_node_producer").getField("ProducerInfo"), F.array())
    numbers = F.transform(infos, lambda p: blank_to_null(p.getField("ContractNumber").getField("_VALUE")))
    return prod.select(F.col("_pk_producer").alias("PK_PersAutoPolicyModRq_Producer"),
                       numbers.alias("contract_numbers"), F.size(infos).cast("bigint").alias("contract_lines"))


def content_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producers grouped by content alone (no parent, no position): per content
    key, how many Producer occurrences and distinct documents carry exactly
    that content, and the Producer id it holds.

    Unlike table keys, this key is equal for equal content anywhere, so it finds
    the same agency block repeated across documents and deliveries."""
    prod = policy_shredder(spark, data_dir).frame("producer")
    keyed = prod.select(content_key(F.col("_node_producer")).alias("content_key"),
                        F.col("_pk_request").alias("_doc"), F.col("_node_producer").getField("_id").alias("_pid"))
    return keyed.groupBy("content_key").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("_doc").alias("documents"),
        F.min("_pid").alias("Producer_id"))
