"""Copies of the tables: types without loss, pseudonyms, files that lookups skip. Values are made up."""

import hashlib
import hmac
import math

from pyspark.sql import functions as F

from xmlshred.plans import copies, tables


def test_types_give_back_every_text(spark, scratch):
    numbers = [str(n) for n in range(-50, 150)] + ["007", "+5", "-0", " 5", "9223372036854775808", ""]
    days = ["2025-01-%02d" % (i % 28 + 1) for i in range(200)] + ["0000-01-01", "2025-02-30", "2025-1-1", " 2025-01-01", "9999-12-31", None]
    rows = [(f"k{i}", n, d, "0" + n, None) for i, (n, d) in enumerate(zip(numbers, days))]
    df = spark.createDataFrame(rows, "PK_a string, n string, d string, code string, none string").withColumn("n_as_text", F.lit("x"))
    got = {r.column_name: tuple(r)[2:] for r in copies.write_typed(df, scratch + "/t", "T").collect()}
    assert got == {"n": ("bigint", 200, 6), "d": ("date", 201, 4), "code": ("string", 206, 0), "none": ("string", 0, 0), "n_as_text": ("string", 206, 0)}
    back = spark.read.parquet(scratch + "/t").select("PK_a", F.coalesce(F.col("n").cast("string"), "n_as_text_"), F.coalesce(F.col("d").cast("string"), "d_as_text"), "code", "none")
    assert {tuple(r) for r in back.collect()} == set(rows)


def test_typed_tables(spark, sf_small):
    rows = copies.policy_typed_tables(spark, sf_small).collect()
    assert {r.type for r in rows if r.column_name == "AgencyId"} == {"string"}
    assert {r.type for r in rows if r.column_name == "TransactionRequestDt"} == {"date"}


def test_no_tax_id_is_left(spark, sf_small, scratch):
    secret = b"made up for the test"
    plain = [r.asDict() for r in tables.policy_tax_identity(spark, sf_small).collect()]
    copy = [r.asDict() for r in copies.policy_tables_without_tax_ids(spark, sf_small, secret, scratch).collect()]
    code = lambda purpose, t: t if t is None else hmac.new(secret, f"{purpose}:{t}".encode(), hashlib.sha256).hexdigest()
    want = [{c: code("tax id" if c == "TaxId" else "key", v) if c == "TaxId" or c[:3] in ("PK_", "FK_") else v for c, v in r.items()} for r in plain]
    order = lambda rows: sorted(map(repr, rows))
    assert order(copy) == order(want) and len(copy) > 10
    other = copies.policy_tables_without_tax_ids(spark, sf_small).select("TaxId").collect()
    assert not {r[0] for r in other} & {r["TaxId"] for r in copy} - {None}


def test_lookups_skip_files(spark, sf_small, scratch):
    got = copies.contract_lines_for_lookup(spark, sf_small, scratch).collect()
    written = spark.read.parquet(scratch).withColumn("file", F.col("_metadata.file_path")).collect()
    files = {}
    for r in written:
        files.setdefault(r.file, []).append(r)
    assert len(files) <= 64 and max(map(len, files.values())) <= math.ceil(len(written) / 32)
    assert len(written) == tables.policy_producer_info(spark, sf_small).distinct().count()
    want = set()
    for c in ("ContractNumber", "AgencyId"):
        held = [[r[c] for r in rows if r[c] is not None] for rows in files.values()]
        values = [v for vs in held for v in vs]
        mine = {(c, v, values.count(v), sum(bool(vs) and min(vs) <= v <= max(vs) for vs in held)) for v in set(values)}
        assert sum(r[3] for r in mine) <= 16 * len(mine)
        want |= mine
    assert {tuple(r) for r in got} == want


def test_rows_for_lookup_are_computed_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    df = spark.range(0, 500, 1, 2).select(F.col("id").alias("tie"), (F.col("id") % 7).alias("a"), (F.col("id") % 5).alias("b"))
    df = df.mapInArrow(counted, df.schema).distinct()
    assert copies.write_for_lookup(df, scratch, "a", "b", "tie").count() == 500
    assert seen.value == 500
