"""Published snapshots, and looking up stored keys by bitmaps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from xmlshred.operators.known_keys import key_bitmaps, known_keys, maybe_known
from xmlshred.plans import snapshots as sn
from xmlshred.policy import policy_mapping

ROOT = policy_mapping().root.table_name


def test_months_match_a_plain_count(spark, odd_dir, scratch):
    messages = spark.read.parquet(f"{odd_dir}/policy_messages.parquet").where("received_at < '2025-04-01'").select("*").orderBy("msg_id").limit(250).cache()
    sn.publish_months(spark, messages, scratch)
    got = {(r.snapshot, r.row_count, r.added) for r in sn.snapshot_counts(spark, scratch).where(F.col("table_name") == ROOT).collect()}
    seen, want = set(), set()
    rows = messages.select("xml", F.trunc("received_at", "month").alias("m")).collect()
    for month in sorted({r.m for r in rows}):
        keys = set()
        for r in rows:
            reason, root = brute.classify(r.xml)
            if r.m == month and reason is None:
                keys.add(brute.key(None, root.tag, 0, brute.parse_value(root, brute.element_row(root.tag))))
        want.add((month, len(seen | keys), len(keys - seen)))
        seen |= keys
    assert got == want and len(got) > 1
    sn.publish_months(spark, messages, scratch)
    assert len(sn.snapshots(spark, scratch)) == len(want)


def made(spark, *numbers):
    """Messages made up for the test, one document for each number and one that is malformed."""
    xml = [f"<PersAutoPolicyModRq><RequId>{n}</RequId><Producer/></PersAutoPolicyModRq>" for n in numbers] + ["<broken"]
    return spark.createDataFrame(list(enumerate(xml)), "msg_id long, xml string").withColumn("received_at", F.lit("2025-01-01").cast("timestamp"))


def test_a_stopped_run_leaves_the_last_snapshot(spark, scratch, monkeypatch):
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    ids = lambda day=None: sorted(r.RequId for r in sn.read_snapshot(spark, scratch, ROOT, day).collect())
    assert sn.publish(spark, made(spark, 1, 2, 2), scratch, jan) and ids() == ["1", "2"]
    write, written = sn.write_table, []

    def stopping(df, path, **kw):
        written.append(path)
        if len([p for p in written if sn.VERSION in p]) == 4:
            raise KeyboardInterrupt
        return write(df, path, **kw)

    monkeypatch.setattr(sn, "write_table", stopping)
    with pytest.raises(KeyboardInterrupt):
        sn.publish(spark, made(spark, 2, 3), scratch, feb)
    monkeypatch.undo()
    assert ids() == ["1", "2"]
    assert sn.publish(spark, made(spark, 2, 3), scratch, feb) and not sn.publish(spark, made(spark, 9), scratch, feb)
    assert sn.publish(spark, made(spark), scratch, mar)
    assert (ids(), ids(jan), ids(feb)) == (["1", "2", "3"], ["1", "2"], ["1", "2", "3"])
    with pytest.raises(ValueError, match="published"):
        sn.publish(spark, made(spark, 5), scratch, dt.date(2025, 2, 2))
    counts = {(r.snapshot, r.row_count, r.added) for r in sn.snapshot_counts(spark, scratch).where(F.col("table_name") == ROOT).collect()}
    assert counts == {(jan, 2, 2), (feb, 3, 1), (mar, 3, 0)}


def test_bitmaps_find_every_stored_key(spark, scratch):
    stored = spark.range(20_000).select(F.sha1(F.col("id").cast("string")).alias("k"))
    asked = spark.range(19_000, 60_000).select(F.sha1(F.col("id").cast("string")).alias("k"))
    bitmaps = key_bitmaps(stored.where("k < '8'"), "k").union(key_bitmaps(stored.where("k >= '8'"), "k"))
    maybe_known(asked, "k", bitmaps).write.parquet(f"{scratch}/maybe")
    maybe = spark.read.parquet(f"{scratch}/maybe")
    assert 1000 <= maybe.count() < 1020
    known = known_keys(stored, maybe, "k")
    assert known.count() == 1000 == known.join(asked, "k").count()
    assert "Exchange hashpartitioning(k" not in stored.join(maybe, "k", "left_semi")._jdf.queryExecution().simpleString()
