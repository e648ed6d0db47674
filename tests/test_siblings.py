"""Sibling-array queries against brute-force walks of the parsed documents."""

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from helpers import multiset, rows_of
from xmlshred.plans import siblings
from xmlshred.policy import ROOT_TAG


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def producers(folder):
    """(root key, producer key, parsed producer) for every Producer of every document."""
    rows = pq.read_table(f"{folder}/policy_messages.parquet").to_pylist()
    out = []
    for _, root in brute.documents_of(rows):
        doc = brute.parse_value(root, brute.element_row(ROOT_TAG))
        pk_root = brute.key(None, ROOT_TAG, 0, doc)
        for i, prod in enumerate(doc["Producer"] or []):
            out.append((pk_root, brute.key(pk_root, "Producer", i, prod), prod))
    return out


def _value(leaf):
    return brute.blank_null((leaf or {}).get("_VALUE"))


def test_zip_siblings_pairs_each_name_with_its_own_fields(spark, folder):
    want = []
    for _, pk_p, prod in producers(folder):
        for gi, gp in enumerate(prod["GeneralPartyInfo"] or []):
            pk_g = brute.key(pk_p, "GeneralPartyInfo", gi, gp)
            for ni, nm in enumerate(gp["NameInfo"] or []):
                want.append(dict(PK_Producer_GeneralPartyInfo=pk_g, position=ni, NameInfo_id=nm["_id"],
                                 CommercialName=_value((nm["CommlName"] or {}).get("CommercialName")),
                                 TaxId=_value((nm["TaxIdentity"] or {}).get("TaxId"))))
    got = rows_of(siblings.zip_siblings(spark, folder))
    assert want
    assert multiset(got) == multiset(want)


def test_array_field_keeps_document_order(spark, folder):
    want = []
    for _, pk_p, prod in producers(folder):
        infos = prod["ProducerInfo"] or []
        want.append(dict(PK_PersAutoPolicyModRq_Producer=pk_p,
                         contract_numbers=tuple(_value(p["ContractNumber"]) for p in infos),
                         contract_lines=len(infos)))
    got = [dict(r, contract_numbers=tuple(r["contract_numbers"]))
           for r in rows_of(siblings.array_field(spark, folder))]
    assert multiset(got) == multiset(want)


def test_content_key_groups(spark, folder):
    groups = defaultdict(lambda: dict(occurrences=0, docs=set(), ids=set()))
    for pk_root, _, prod in producers(folder):
        g = groups[hashlib.sha1(brute.to_json(prod).encode("utf-8")).hexdigest()]
        g["occurrences"] += 1
        g["docs"].add(pk_root)
        if prod["_id"] is not None:
            g["ids"].add(prod["_id"])
    want = [dict(content_key=k, occurrences=g["occurrences"], documents=len(g["docs"]),
                 Producer_id=min(g["ids"]) if g["ids"] else None) for k, g in groups.items()]
    got = rows_of(siblings.content_key_groups(spark, folder))
    assert multiset(got) == multiset(want)
    assert any(r["occurrences"] > 1 for r in want)
