"""The eight policy tables match a hand-written shredder row for row."""

import pyarrow.parquet as pq
import pytest

from brute import shred_messages
from helpers import multiset, rows_of
from xmlshred.plans import tables as T

QUERIES = {
    "request": T.policy_request,
    "producer": T.policy_producer,
    "item_id": T.policy_item_id,
    "party": T.policy_party,
    "name": T.policy_name,
    "commercial_name": T.policy_commercial_name,
    "tax_identity": T.policy_tax_identity,
    "producer_info": T.policy_producer_info,
}


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder_and_expected(request):
    folder = request.getfixturevalue(request.param)
    rows = pq.read_table(f"{folder}/policy_messages.parquet").to_pylist()
    return folder, shred_messages(rows)


@pytest.mark.parametrize("entity", list(QUERIES))
def test_table_matches_brute_force(spark, folder_and_expected, entity):
    folder, expected = folder_and_expected
    got = rows_of(QUERIES[entity](spark, folder))
    want = expected[entity]
    assert len(got) == len(want)
    cols = sorted(want[0]) if want else None
    if want:
        assert sorted(got[0]) == cols
    assert multiset(got, cols) == multiset(want, cols)


def test_keys_are_hex_and_children_link_to_parents(spark, sf_small):
    req = T.policy_request(spark, sf_small)
    prod = T.policy_producer(spark, sf_small)
    pks = {r[0] for r in req.select("PK_PersAutoPolicyModRq").collect()}
    assert all(len(k) == 40 and all(c in "0123456789abcdef" for c in k) for k in pks)
    fks = {r[0] for r in prod.select("FK_PersAutoPolicyModRq").collect()}
    assert fks <= pks


def test_shredding_plan_parses_once_without_exchange(spark, sf_small):
    df = T.policy_tax_identity(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml(") == 1
    # The only shuffle allowed is the round-robin spread of a scan with fewer
    # splits than cores; nothing is partitioned by key.
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) <= 1 and all("RoundRobinPartitioning" in line for line in exchanges)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<xml:string>" in plan


def test_building_a_table_query_runs_nothing(spark, sf_small):
    """Only reading a file's schema may start a job; dealing rows out is a setting."""
    from xmlshred.sources.messages import PARSE_PARTITIONS, classify_messages

    df = spark.read.parquet(f"{sf_small}/policy_messages.parquet")
    derived = df.join(df.groupBy("msg_id").count(), "msg_id")
    spark.sparkContext.setJobGroup("building", "")
    classify_messages(derived)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("building") == []
    spark.conf.set(PARSE_PARTITIONS, "7")
    try:
        plan = classify_messages(df)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(PARSE_PARTITIONS)
        spark.sparkContext.setJobGroup("", "")
    assert "RoundRobinPartitioning(7)" in plan


def test_document_type_and_second_root(spark):
    """Texts made up for the test."""
    from xmlshred.sources.messages import classify_messages

    root = "PersAutoPolicyModRq"
    one = f"<{root}><RequId>1</RequId></{root}>"
    texts = {f"<!DOCTYPE {root}>{one}": None, f'<?xml version="1.0"?>\n<!DOCTYPE {root} [<!ELEMENT a ANY>]>\n{one}': None,
             one + one: "malformed", f"{one}\n<!-- x -->{one}": "malformed", one + "<!-- end -->": None}
    rows = classify_messages(spark.createDataFrame([(t,) for t in texts], "xml string")).collect()
    assert {r["xml"]: r["reason"] for r in rows} == texts
