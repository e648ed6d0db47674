"""Agency reports against plain walks of the documents."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from helpers import multiset, rows_of
from xmlshred.plans import agencies


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def shredded(folder, *names):
    """(message row, its tables' rows) of every document."""
    rows = [r for n in names for r in pq.read_table(f"{folder}/{n}.parquet").to_pylist()]
    return [(r, brute.shred_document(root)) for r, root in brute.documents_of(rows)]


def same(df, want):
    got = rows_of(df)
    assert got and multiset(got) == multiset(want, sorted(got[0]))


def text(row, name):
    return brute.blank_null(row[name])


def test_contract_line_changes(spark, folder):
    versions = defaultdict(dict)
    for r, t in shredded(folder, "policy_messages", "agency_messages"):
        root = t["request"][0]
        if root["RequId"] is not None:
            at, _ = versions[root["RequId"]].get(root["PK_PersAutoPolicyModRq"], (r["received_at"], None))
            lines = Counter(text(p, "ContractNumber") for p in t["producer_info"])
            versions[root["RequId"]][root["PK_PersAutoPolicyModRq"]] = min(at, r["received_at"]), lines
    want = []
    for request, found in versions.items():
        ordered = [lines for _, _, lines in sorted(((at, k, n) for k, (at, n) in found.items()), key=lambda v: v[:2])]
        for i, (old, new) in enumerate(zip(ordered, ordered[1:]), 2):
            for change, diff in (("added", new - old), ("removed", old - new)):
                want += [dict(RequId=request, version=i, ContractNumber=c, change=change, lines=n) for c, n in diff.items()]
    same(agencies.contract_line_changes(spark, folder), want)


def test_producer_code_drift(spark, folder):
    seen = defaultdict(list)
    for r, t in shredded(folder, "agency_messages"):
        ids = {p["PK_PersAutoPolicyModRq_Producer"]: p["Producer_id"] for p in t["producer"]}
        for item in t["item_id"]:
            for kind in ("AgencyId", "InsurerId"):
                if ids[item[agencies.PRODUCER_KEY]] and text(item, kind) is not None:
                    seen[ids[item[agencies.PRODUCER_KEY]], kind, text(item, kind)].append(r["received_at"])
    codes = Counter(k[:2] for k in seen)
    same(agencies.producer_code_drift(spark, folder).selectExpr(
        "Producer_id", "code_type", "code", "codes", "unix_micros(first_received_at) f", "unix_micros(last_received_at) l"),
        [dict(Producer_id=p, code_type=k, code=c, codes=codes[p, k], f=micros(min(at)), l=micros(max(at)))
         for (p, k, c), at in seen.items()])


def micros(at):
    from datetime import datetime, timedelta, timezone
    at = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    return (at - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def test_agency_contract_register(spark, folder):
    items, lines = {}, {}
    for _, t in shredded(folder, "policy_messages"):
        items |= {i[agencies.PRODUCER_KEY]: (text(i, "AgencyId"), text(i, "InsurerId")) for i in t["item_id"]}
        lines |= {p["PK_Producer_ProducerInfo"]: p for p in t["producer_info"]}
    found = defaultdict(list)
    for p in lines.values():
        if p[agencies.PRODUCER_KEY] in items:
            found[*items[p[agencies.PRODUCER_KEY]], text(p, "ContractNumber")].append(p)
    same(agencies.agency_contract_register(spark, folder), [
        dict(AgencyId=a, InsurerId=i, ContractNumber=c, lines=len(ps), documents=len({p["FK_PersAutoPolicyModRq"] for p in ps}),
             sub_codes=len({text(p, "ProducerSubCode") for p in ps} - {None})) for (a, i, c), ps in found.items()])


def grouped(used):
    """Groups of agencies by walking from each one over shared tax ids."""
    users, out = defaultdict(set), {}
    for agency, taxes in used.items():
        for tax in taxes:
            users[tax].add(agency)
    for first in sorted(used):
        todo = [first] if first not in out else []
        while todo:
            agency = todo.pop()
            if agency not in out:
                out[agency] = first
                todo += [other for tax in used[agency] for other in users[tax]]
    return out


def test_agency_groups(spark, folder):
    used = defaultdict(set)
    for _, t in shredded(folder, "policy_messages", "agency_messages"):
        agency = {i[agencies.PRODUCER_KEY]: text(i, "AgencyId") for i in t["item_id"] if text(i, "AgencyId") is not None}
        for a in agency.values():
            used[a]
        for n in t["tax_identity"]:
            if n[agencies.PRODUCER_KEY] in agency and text(n, "TaxId") is not None:
                used[agency[n[agencies.PRODUCER_KEY]]].add(text(n, "TaxId"))
    groups = grouped(used)
    members = defaultdict(list)
    for a, g in groups.items():
        members[g].append(a)
    same(agencies.agency_groups(spark, folder), [
        dict(AgencyId=a, group_id=g, agencies=len(members[g]), tax_ids=len(set().union(*(used[m] for m in members[g]))))
        for a, g in groups.items()])


def test_a_long_chain_of_agencies_is_one_group(spark):
    used = [(f"A{(i * 7) % 30:02}", f"T{i + k}") for i in range(30) for k in (0, 1)] + [("B", None)]
    got = agencies.group_agencies(spark.createDataFrame(used, "AgencyId string, TaxId string"))
    assert {r["AgencyId"]: r["group_id"] for r in got.collect()} == {a: "B" if a == "B" else "A00" for a, _ in used}
