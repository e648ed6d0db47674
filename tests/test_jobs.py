"""Batch, file, incremental and streaming jobs write exactly the expected tables."""

import datetime as dt
import os
import xml.etree.ElementTree as ET
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import brute
from helpers import multiset, rows_of
from xmlshred.plans import batch, mapping
from xmlshred.policy import POLICY_ENTITIES, TABLE_ORDER
from xmlshred.streaming.files import start_file_stream

ENTITY_OF = {e["table_name"]: e["entity"] for e in POLICY_ENTITIES}
PK_OF = {e["table_name"]: e["pk_column"] for e in POLICY_ENTITIES}


def naive_utc(row):
    return {k: (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v)
            for k, v in row.items()}


@pytest.fixture(scope="module")
def messages(sf_small):
    return [naive_utc(r) for r in pq.read_table(f"{sf_small}/policy_messages.parquet").to_pylist()]


@pytest.fixture(scope="module")
def expected(messages):
    return brute.shred_messages(messages)


def distinct(rows, pk):
    return list({r[pk]: r for r in rows}.values())


def read_table(spark, target, name):
    return rows_of(spark.read.parquet(os.path.join(target, name)))


def test_batch_writes_the_eight_tables(spark, sf_small, expected, tmp_path):
    target = str(tmp_path / "out")
    counts = {r["table_name"]: r["row_count"] for r in rows_of(batch.policy_shred_batch(spark, sf_small, target))}
    assert list(counts) == TABLE_ORDER
    for name in TABLE_ORDER:
        want = expected[ENTITY_OF[name]]
        got = read_table(spark, target, name)
        assert counts[name] == len(want)
        assert multiset(got) == multiset(want, sorted(got[0]) if got else None)
    files_written = [f for f in os.listdir(os.path.join(target, TABLE_ORDER[0])) if f.endswith(".parquet")]
    assert files_written and all(".snappy." in f for f in files_written)
    quarantine = read_table(spark, target, "_quarantine")
    assert {r["reason"] for r in quarantine} <= {"null", "blank", "malformed"}
    assert set(quarantine[0]) >= {"msg_id", "received_at", "reason", "xml"}


def test_batch_rerun_gives_same_keys(spark, sf_small, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    batch.policy_shred_batch(spark, sf_small, a).collect()
    batch.policy_shred_batch(spark, sf_small, b).collect()
    for name in TABLE_ORDER:
        assert multiset(read_table(spark, a, name)) == multiset(read_table(spark, b, name))


def test_batch_writes_as_many_files_as_asked(spark, sf_small, tmp_path):
    paths = batch.run_batch(spark, spark.read.parquet(f"{sf_small}/policy_messages.parquet"), str(tmp_path), num_files=2)
    assert {len(list(Path(p).glob("part-*"))) for p in paths.values()} == {2}


def test_by_mapping_matches_batch(spark, sf_small, expected):
    got = {r["entity"]: r["row_count"] for r in rows_of(mapping.policy_shred_by_mapping(spark, sf_small))}
    assert got == {k: len(v) for k, v in expected.items()}


def _drop(landing, part):
    part.write.mode("append").parquet(landing)


def land(sf_small, landing):
    rows = pq.read_table(f"{sf_small}/inbound_files.parquet").to_pylist()
    for r in rows:
        p = os.path.join(landing, r["path"].split("file:/landing/")[1])
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as fh:
            fh.write(r["content"])
    return rows


def file_expectation(rows):
    status, docs = {}, []
    for r in rows:
        t = r["content"].decode("utf-8").lstrip("\ufeff")
        if not r["content"]:
            status[r["path"]] = ("empty", None, None)
            continue
        try:
            root = ET.fromstring(t.encode())
        except ET.ParseError:
            status[r["path"]] = ("malformed", None, None)
            continue
        recs = list(root) if root.tag == "PolicyBatch" else [root]
        pol = [x for x in recs if x.tag == "PersAutoPolicyModRq"]
        status[r["path"]] = ("ok", len(pol), len(recs) - len(pol))
        docs += [dict(xml=ET.tostring(x, encoding="unicode"), path=r["path"]) for x in pol]
    return status, docs


def test_file_stream_lists_many_folders_in_few_tasks(spark, tmp_path):
    for i in range(80):
        os.makedirs(tmp_path / "in" / str(i))
        (tmp_path / "in" / str(i) / "a.xml").write_text(f"<PersAutoPolicyModRq><RequId>{i}</RequId></PersAutoPolicyModRq>")
    query = start_file_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    query.awaitTermination()
    jobs = spark.sparkContext.statusTracker()
    stages = [jobs.getStageInfo(s) for j in jobs.getJobIdsForGroup(query.runId) for s in jobs.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= 32
    assert len(read_table(spark, str(tmp_path / "out"), TABLE_ORDER[0])) == 80
