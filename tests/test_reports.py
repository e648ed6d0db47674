"""Validation, parsing and profile reports against brute-force versions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from helpers import multiset, rows_of
from xmlshred.plans import profiles, quality


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def raw_rows(folder):
    return pq.read_table(f"{folder}/policy_messages.parquet").to_pylist()


def test_validate_messages_reasons(spark, folder):
    got = rows_of(quality.validate_messages(spark, folder))
    want = []
    for r in raw_rows(folder):
        reason, _ = brute.classify(r["xml"])
        if reason:
            want.append(dict(msg_id=r["msg_id"], reason=reason))
    assert multiset(got, ["msg_id", "reason"]) == multiset(want, ["msg_id", "reason"])


def test_xml_parse_column(spark, folder):
    got = rows_of(quality.xml_parse_column(spark, folder))
    want = []
    for r in raw_rows(folder):
        reason, root = brute.classify(r["xml"])
        well = reason in (None, "other_root")
        tag = None
        req = None
        if well:
            import xml.etree.ElementTree as ET
            tag = ET.fromstring(r["xml"].encode()).tag
        if root is not None:
            reqs = [c for c in root if c.tag == "RequId"]
            req = brute.blank_null(brute.text_of(reqs[-1])) if reqs else None
        want.append(dict(msg_id=r["msg_id"], well_formed=well, root_tag=tag, RequId=req))
    cols = ["msg_id", "well_formed", "root_tag", "RequId"]
    assert multiset(got, cols) == multiset(want, cols)


def test_strict_parse_fails_on_bad_row(spark, folder):
    with pytest.raises(Exception):
        quality.parse_column(spark.read.parquet(f"{folder}/policy_messages.parquet"), strict=True).collect()


def test_cardinality_profile(spark, folder):
    got = rows_of(profiles.element_cardinality_profile(spark, folder))
    want = brute.cardinality_profile(raw_rows(folder))
    cols = ["path", "kind", "documents", "occurrences", "max_per_parent", "violations"]
    assert multiset(got, cols) == multiset(want, cols)


def test_blank_text_report(spark, folder):
    got = rows_of(profiles.blank_text_report(spark, folder))
    want = brute.blank_text(raw_rows(folder))
    cols = ["path", "occurrences", "empty", "blank", "padded"]
    assert multiset(got, cols) == multiset(want, cols)


def test_xml_infer_schema(spark, folder):
    got = rows_of(profiles.xml_infer_schema(spark, folder))
    for r in got:
        r["attributes"] = tuple(r["attributes"])
    want = brute.infer_paths(raw_rows(folder))
    cols = ["path", "attributes", "repeated", "has_text", "documents"]
    assert multiset(got, cols) == multiset(want, cols)


def test_schema_drift_lists_only_differences(spark, folder):
    got = rows_of(profiles.schema_drift_report(spark, folder))
    inferred = {r["path"]: r for r in brute.infer_paths(raw_rows(folder))}
    declared = {r["path"]: set(r["attributes"]) for r in brute.POLICY_ELEMENTS}
    want = []
    for p, r in inferred.items():
        if p not in declared:
            want.append((p, None, "undeclared", r["documents"]))
        for a in r["attributes"]:
            if a not in declared.get(p, set()):
                want.append((p, a, "undeclared", None))
    for p in declared:
        if p not in inferred:
            want.append((p, None, "unused", 0))
    assert Counter((r["path"], r["attribute"], r["status"]) for r in got) == \
        Counter((p, a, s) for p, a, s, _ in want)
    for r in got:
        if r["attribute"] is None and r["status"] == "undeclared":
            assert r["documents"] == inferred[r["path"]]["documents"]


def test_repeated_single_elements(spark, folder):
    got = rows_of(profiles.repeated_single_elements(spark, folder))
    want = brute.repeated_singles(raw_rows(folder))
    cols = ["msg_id", "element", "occurrences", "kept", "dropped"]
    assert multiset(got, cols) == multiset(want, cols)


def test_shape_quantiles_ranks(spark, folder):
    got = {r["measure"]: r for r in rows_of(profiles.document_shape_quantiles(spark, folder))}
    docs = brute.documents_of(raw_rows(folder))
    measures = {
        "xml_chars": [len(r["xml"]) for r, _ in docs],
        "producer_infos_per_producer": [sum(1 for c in p if c.tag == "ProducerInfo")
                                        for _, root in docs for p in root if p.tag == "Producer"],
        "names_per_party": [sum(1 for c in g if c.tag == "NameInfo") for _, root in docs
                            for p in root if p.tag == "Producer" for g in p if g.tag == "GeneralPartyInfo"],
    }
    for m, values in measures.items():
        values = sorted(values)
        n = len(values)
        r = got[m]
        assert r["values"] == n and r["max"] == max(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_sender_counts(spark, folder):
    got = {r["sender_code"]: r for r in rows_of(quality.sender_document_counts(spark, folder))}
    want = {}
    for r in raw_rows(folder):
        w = want.setdefault(r["sender_code"], dict(deliveries=0, documents=0, rejected=0, contract_lines=0))
        w["deliveries"] += 1
        reason, root = brute.classify(r["xml"])
        if reason is None:
            w["documents"] += 1
            w["contract_lines"] += sum(1 for p in root if p.tag == "Producer" for c in p if c.tag == "ProducerInfo")
        elif reason != "other_root":
            w["rejected"] += 1
    assert set(got) == set(want)
    for k, w in want.items():
        assert {c: got[k][c] for c in w} == w


def test_approx_distinct_within_tolerance(spark, folder):
    got = {r["sender_code"]: r for r in rows_of(profiles.approx_distinct_requests(spark, folder))}
    tables = brute.shred_messages(raw_rows(folder))
    by_sender = {}
    docs = brute.documents_of(raw_rows(folder))
    for (r, _), req in zip(docs, tables["request"]):
        s = by_sender.setdefault(r["sender_code"], [0, set(), set()])
        s[0] += 1
        if req["RequId"] is not None:
            s[1].add(req["RequId"])
        s[2].add(req["PK_PersAutoPolicyModRq"])
    assert set(got) == set(by_sender)
    for k, (n, reqs, keys) in by_sender.items():
        assert got[k]["deliveries"] == n
        assert abs(got[k]["requests"] - len(reqs)) <= 0.05 * len(reqs)
        assert abs(got[k]["documents"] - len(keys)) <= 0.05 * len(keys)


def test_sender_reject_rate_daily(spark, folder):
    want = Counter()
    for r in raw_rows(folder):
        reason, _ = brute.classify(r["xml"])
        k = (r["sender_code"], r["received_at"].date())
        want[k + ("deliveries",)] += 1
        if reason in ("null", "blank", "malformed"):
            want[k + (reason,)] += 1
            want[k + ("quarantined",)] += 1
    got = rows_of(quality.sender_reject_rate_daily(spark, folder))
    assert len(got) == len({k[:2] for k in want})
    for g in got:
        k = (g["sender_code"], g["day"])
        assert g["deliveries"] == want[k + ("deliveries",)]
        assert g["quarantined"] == want[k + ("quarantined",)]
        for reason in ("null", "blank", "malformed"):
            assert g[f"{reason}_rows"] == want[k + (reason,)]
        assert g["quarantined_share"] == pytest.approx(g["quarantined"] / g["deliveries"])
