"""Copies of the tables for particular readers: typed columns, no tax ids, files that lookups can skip."""

from __future__ import annotations

import os
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..policy import policy_mapping
from ..session import read_table, work_dir
from ..sources.sinks import write_table
from .batch import StagedTables, quarantine_rows, stage_messages
from .common import distinct_tables, staged_shredder


def payload_columns(table: DataFrame) -> list[str]:
    return [c for c in table.columns if not c.startswith(("PK_", "FK_"))]


def as_whole_number(text: Column) -> Column:
    """The text as a ``bigint`` where that gives back the same text, else null."""
    number = text.try_cast("bigint")
    return F.when(number.cast("string") == text, number)


def as_day(text: Column) -> Column:
    """The text as a date where that gives back the same text and the year is 1 to 9999, else null."""
    day = F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text).try_cast("date")
    return F.when((day.cast("string") == text) & (F.year(day) >= 1), day)


LOSSLESS = {"bigint": as_whole_number, "date": as_day}


def learn_types(table: DataFrame, share: int = 95) -> dict[str, str]:
    """For each payload column the type that gives back at least ``share`` percent of its values, else string."""
    columns = payload_columns(table)
    counts = table.agg(*[F.count(F.col(c)).alias(f"{i} string") for i, c in enumerate(columns)],
                       *[F.count(make(F.col(c))).alias(f"{i} {t}") for i, c in enumerate(columns) for t, make in LOSSLESS.items()]).first()
    fits = lambda i, t: counts[f"{i} string"] and 100 * counts[f"{i} {t}"] >= share * counts[f"{i} string"]
    return {c: next((t for t in LOSSLESS if fits(i, t)), "string") for i, c in enumerate(columns)}


def write_typed(table: DataFrame, path: str, table_name: str) -> DataFrame:
    """Write ``table`` with learnt types. Values that a column's type would change are null there and
    stand in ``<column>_as_text``. Returns the type and the number of both for each payload column."""
    types = learn_types(table)
    extra = {}
    for c in types:
        extra[c] = f"{c}_as_text"
        while extra[c] in table.columns:
            extra[c] += "_"
    typed = table.select(*[LOSSLESS[types[c]](F.col(c)).alias(c) if types.get(c, "string") != "string" else c for c in table.columns],
                         *[F.when(LOSSLESS[t](F.col(c)).isNull(), F.col(c)).alias(extra[c]) for c, t in types.items() if t != "string"])
    written = table.sparkSession.read.parquet(write_table(typed, path))
    text = lambda c: F.count(extra[c]) if types[c] != "string" else F.lit(0).cast("bigint")
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(t).alias("type"),
                              F.count(c).alias("typed"), text(c).alias("as_text")) for c, t in types.items()])
    return written.agg(rows.alias("r")).select(F.inline("r"))


def policy_typed_tables(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """The policy tables with types learnt from all their values, from which every original text can be rebuilt."""
    target_dir = target_dir or work_dir(spark, "typed-tables")
    staged, tables = _staged(spark, data_dir)
    write_table(quarantine_rows(staged), os.path.join(target_dir, "_quarantine"))
    return reduce(DataFrame.unionAll, [write_typed(tables.table(e.name), os.path.join(target_dir, e.table_name), e.table_name)
                                       for e in tables.mapping.ordered()])


def _staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, StagedTables]:
    staged = spark.read.parquet(stage_messages(read_table(spark, data_dir, "policy_messages"), work_dir(spark, "staged-messages"),
                                               keep_doc=False, rows=True))
    return staged, StagedTables(staged, policy_mapping())


def pseudonym(text: Column, secret: bytes, purpose: str) -> Column:
    """HMAC-SHA-256 of a text: equal for equal texts, and nobody without the secret can try out
    possible ones. Pseudonyms for different purposes have nothing in common."""
    padded = secret.ljust(64, b"\0")
    if len(padded) > 64:
        raise ValueError("a secret has 64 bytes at most")
    pad = lambda x: F.lit(bytes(b ^ x for b in padded))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), F.lit(f"{purpose}:".encode()), text.cast("binary")), 256))
    return F.sha2(F.concat(pad(0x5C), inner), 256)


def without_tax_ids(table: DataFrame, secret: bytes) -> DataFrame:
    """``table`` with pseudonyms for tax ids and for all keys, which are hashes of content that holds tax ids."""
    def column(c: str) -> Column:
        if c == "TaxId":
            return pseudonym(F.col(c), secret, "tax id").alias(c)
        return pseudonym(F.col(c), secret, "key").alias(c) if c.startswith(("PK_", "FK_")) else F.col(c)
    return table.select(*[column(c) for c in table.columns])


def policy_tables_without_tax_ids(spark: SparkSession, data_dir: str, secret: bytes | None = None, target_dir: str | None = None) -> DataFrame:
    """A copy of the policy tables that shows no tax id; returns its tax identity table.

    With the same ``secret`` later copies have the same pseudonyms. Without one a new secret is made up
    and forgotten, so the copy can't be matched with any other."""
    secret = secret or secrets.token_bytes(32)
    target_dir = target_dir or work_dir(spark, "tables-without-tax-ids")
    _, tables = _staged(spark, data_dir)
    paths = {e.name: write_table(without_tax_ids(tables.table(e.name), secret), os.path.join(target_dir, e.table_name))
             for e in tables.mapping.ordered()}
    return spark.read.parquet(paths["tax_identity"])


def _ranked(df: DataFrame, purpose: str, *order: str) -> DataFrame:
    """``df``, written, with each row's ``rank`` from 0 in the given order. Spark sorts ranges of rows
    apart; only the number of rows in each range comes together."""
    place = F.monotonically_increasing_id()
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place)
    rows = df.sparkSession.read.parquet(write_table(rows, work_dir(df.sparkSession, purpose)))
    part = F.shiftright("place", 33)
    before, at = {}, 0
    for r in rows.groupBy(part.alias("part")).count().orderBy("part").collect():
        before[r["part"]], at = at, at + r["count"]
    first = F.create_map(*[F.lit(x).cast("long") for pair in before.items() for x in pair]) if before else F.create_map(F.lit(0).cast("long"), F.lit(0).cast("long"))
    return rows.withColumn("rank", F.element_at(first, part) + F.col("place").bitwiseAND((1 << 33) - 1)).drop("place")


def write_for_lookup(df: DataFrame, path: str, first: str, second: str, tie: str, side: int = 8) -> DataFrame:
    """Write ``df`` as up to ``side * side`` files of equal size that lookups by either column can skip.

    Rows are cut into ``side`` slices by the first column, each slice into ``side`` files by the second, so
    a value of either lies in few files. ``tie``, a unique column, splits values that fill many files.
    Returns the written rows with their ``file``."""
    parts, rows = side * side, _ranked(df, "lookup-slices", first, tie)
    n = rows.count()  # of the written rows: ``df`` is computed once
    slices = rows.withColumn("slice", F.floor(F.col("rank") * side / max(n, 1))).drop("rank")
    placed = _ranked(slices, "lookup-files", "slice", second, tie).withColumn("part", F.floor(F.col("rank") * parts / max(n, 1)).cast("int"))
    write_table(placed.repartitionById(parts, F.col("part")).drop("slice", "rank", "part"), path)
    return df.sparkSession.read.parquet(path).withColumn("file", F.col("_metadata.file_path"))


def files_read(written: DataFrame, column: str) -> DataFrame:
    """For each value of ``column``: its ``lines``, and the number of files whose smallest and largest values enclose it."""
    ranges = written.groupBy("file").agg(F.min(column).alias("low"), F.max(column).alias("high")).where("low is not null").collect()
    inside = [((F.col(column) >= r.low) & (F.col(column) <= r.high)).cast("bigint") for r in ranges]
    return (written.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("lines"))
            .select(F.lit(column).alias("column_name"), F.col(column).alias("value"), "lines",
                    reduce(Column.__add__, inside, F.lit(0).cast("bigint")).alias("files_read")))


def contract_lines_for_lookup(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """All contract lines with their agency, written so that a lookup by contract number and one by agency
    each read a small share of the files; returns that share for every value."""
    key = "FK_PersAutoPolicyModRq_Producer"
    needed = ("item_id", "producer_info")
    t = distinct_tables(staged_shredder(spark, data_dir, needed), list(needed))
    lines = t["producer_info"].join(t["item_id"].select(key, "AgencyId"), key, "left")
    target_dir = target_dir or work_dir(spark, "contract-lines")
    written = write_for_lookup(lines, target_dir, "ContractNumber", "AgencyId", "PK_Producer_ProducerInfo")
    return files_read(written, "ContractNumber").union(files_read(written, "AgencyId"))
