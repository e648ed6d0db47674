"""A slow, single-process shredder written straight from the table rules.

Tests compare the Spark jobs with it row for row. It parses each document with
the standard library's XML parser, walks the tree by hand and renders content
JSON the way Spark's ``to_json`` does, so keys can be compared exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
import xml.etree.ElementTree as ET

from xmlshred.policy import POLICY_ELEMENTS, POLICY_ENTITIES, ROOT_TAG

WS_ONLY = re.compile(r"^[ \t\r\n]*$")


def children_of(path):
    rows = [r for r in POLICY_ELEMENTS if r["parent_path"] == path]
    return sorted(rows, key=lambda r: r["ordinal"])


def element_row(path):
    return next(r for r in POLICY_ELEMENTS if r["path"] == path)


def text_of(el):
    return "".join(el.itertext())


def parse_value(el, row):
    """The parsed value of one element, shaped like Spark's record schema."""
    kind = row["kind"]
    if kind == "bare":
        return text_of(el)
    out = {}
    if kind == "leaf":
        t = text_of(el)
        out["_VALUE"] = None if WS_ONLY.match(t) else t
        for a in row["attributes"]:
            out["_" + a] = el.get(a)
        return out
    for a in row["attributes"]:
        out["_" + a] = el.get(a)
    for c in children_of(row["path"]):
        found = [x for x in el if x.tag == c["tag"]]
        if c["kind"] == "repeated":
            out[c["tag"]] = [parse_value(x, c) for x in found] or None
        else:
            out[c["tag"]] = parse_value(found[-1], c) if found else None
    return out


def to_json(v):
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def key(parent, tag, pos, node):
    content = "null" if node is None else to_json(node)
    return hashlib.sha1("|".join([parent or "", tag, str(pos), content]).encode("utf-8")).hexdigest()


def classify(xml):
    if xml is None:
        return "null", None
    if WS_ONLY.match(xml):
        return "blank", None
    try:
        root = ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return "malformed", None
    if root.tag != ROOT_TAG:
        return "other_root", None
    return None, root


def blank_null(t):
    return None if t is None or WS_ONLY.match(t) else t


def shred_document(root):
    """All eight tables' rows for one document, as dicts keyed by entity."""
    rrow = element_row(ROOT_TAG)
    doc = parse_value(root, rrow)
    out = {e["entity"]: [] for e in POLICY_ENTITIES}
    pk_root = key(None, ROOT_TAG, 0, doc)
    out["request"].append(dict(
        PK_PersAutoPolicyModRq=pk_root, RequId=blank_null(doc["RequId"]),
        TransactionRequestDt=(doc["TransactionRequestDt"] or {}).get("_VALUE"),
        TransactionRequestDt_id=(doc["TransactionRequestDt"] or {}).get("_id"),
        TransactionEffectiveDt=(doc["TransactionEffectiveDt"] or {}).get("_VALUE"),
        TransactionEffectiveDt_id=(doc["TransactionEffectiveDt"] or {}).get("_id")))
    for pi, prod in enumerate(doc["Producer"] or []):
        pk_p = key(pk_root, "Producer", pi, prod)
        fk2 = dict(FK_PersAutoPolicyModRq=pk_root, FK_PersAutoPolicyModRq_Producer=pk_p)
        out["producer"].append(dict(FK_PersAutoPolicyModRq=pk_root, PK_PersAutoPolicyModRq_Producer=pk_p,
                                    Producer_id=prod["_id"]))
        items = prod["ItemIdInfo"] or []
        if items:
            it = items[0]
            ag, ins = it["AgencyId"] or {}, it["InsurerId"] or {}
            out["item_id"].append(dict(**fk2, PK_PersAutoPolicyModRq_Producer_ItemIdInfo=key(pk_p, "ItemIdInfo", 0, it),
                                       ItemIdInfo_id=it["_id"], AgencyId=ag.get("_VALUE"), AgencyId_id=ag.get("_id"),
                                       InsurerId=ins.get("_VALUE"), InsurerId_id=ins.get("_id")))
        for gi, gp in enumerate(prod["GeneralPartyInfo"] or []):
            pk_g = key(pk_p, "GeneralPartyInfo", gi, gp)
            fk3 = dict(**fk2, FK_Producer_GeneralPartyInfo=pk_g)
            out["party"].append(dict(**fk2, PK_Producer_GeneralPartyInfo=pk_g, GeneralPartyInfo_id=gp["_id"]))
            for ni, nm in enumerate(gp["NameInfo"] or []):
                pk_n = key(pk_g, "NameInfo", ni, nm)
                fk4 = dict(**fk3, FK_GeneralPartyInfo_NameInfo=pk_n)
                out["name"].append(dict(**fk3, PK_GeneralPartyInfo_NameInfo=pk_n, NameInfo_id=nm["_id"]))
                cn = nm["CommlName"]
                cname = (cn or {}).get("CommercialName") or {}
                out["commercial_name"].append(dict(**fk4, PK_NameInfo_CommlName=key(pk_n, "CommlName", 0, cn),
                                                   CommlName_id=(cn or {}).get("_id"),
                                                   CommercialName=cname.get("_VALUE"),
                                                   CommercialName_id=cname.get("_id")))
                tx = nm["TaxIdentity"]
                if tx is not None:
                    tt, ti = tx["TaxIdTypeCd"] or {}, tx["TaxId"] or {}
                    out["tax_identity"].append(dict(**fk4, PK_NameInfo_TaxIdentity=key(pk_n, "TaxIdentity", 0, tx),
                                                    TaxIdentity_id=tx["_id"], TaxIdTypeCd=tt.get("_VALUE"),
                                                    TaxIdTypeCd_id=tt.get("_id"), TaxId=ti.get("_VALUE"),
                                                    TaxId_id=ti.get("_id")))
        for ri, pr in enumerate(prod["ProducerInfo"] or []):
            cnum, sub = pr["ContractNumber"] or {}, pr["ProducerSubCode"] or {}
            out["producer_info"].append(dict(**fk2, PK_Producer_ProducerInfo=key(pk_p, "ProducerInfo", ri, pr),
                                             ProducerInfo_id=pr["_id"], ContractNumber=cnum.get("_VALUE"),
                                             ContractNumber_id=cnum.get("_id"), ProducerSubCode=sub.get("_VALUE"),
                                             ProducerSubCode_id=sub.get("_id")))
    return out


def shred_messages(rows):
    """Tables over message rows (dicts with an ``xml`` key); rejects skipped."""
    out = {e["entity"]: [] for e in POLICY_ENTITIES}
    for r in rows:
        reason, root = classify(r["xml"])
        if reason is None:
            for k, v in shred_document(root).items():
                out[k].extend(v)
    return out


# -- Brute-force versions of the reports -----------------------------------------

def documents_of(rows):
    """(row, root element) for every row that is a policy document."""
    out = []
    for r in rows:
        reason, root = classify(r["xml"])
        if reason is None:
            out.append((r, root))
    return out


def elements_at(root, path):
    tags = path.split("/")
    nodes = [root] if root.tag == tags[0] else []
    for t in tags[1:]:
        nodes = [c for n in nodes for c in n if c.tag == t]
    return nodes


def cardinality_profile(rows):
    docs = documents_of(rows)
    out = {}
    for e in POLICY_ELEMENTS:
        path = e["path"]
        if e["kind"] == "root":
            n = len(docs)
            out[path] = dict(path=path, kind="root", documents=n, occurrences=n, max_per_parent=1 if n else 0,
                             violations=0)
            continue
        parent = "/".join(path.split("/")[:-1])
        documents = occ = mx = viol = 0
        for _, root in docs:
            counts = [sum(1 for c in p if c.tag == e["tag"]) for p in elements_at(root, parent)]
            total = sum(counts)
            documents += total > 0
            occ += total
            mx = max([mx] + counts)
            viol += sum(1 for c in counts if c >= 2)
        out[path] = dict(path=path, kind=e["kind"], documents=documents, occurrences=occ, max_per_parent=mx,
                         violations=0 if e["kind"] == "repeated" else viol)
    return list(out.values())


def blank_text(rows):
    docs = documents_of(rows)
    out = []
    for e in POLICY_ELEMENTS:
        if e["kind"] not in ("bare", "leaf"):
            continue
        o = em = bl = pa = 0
        for _, root in docs:
            for el in elements_at(root, e["path"]):
                t = text_of(el)
                o += 1
                if t == "":
                    em += 1
                elif WS_ONLY.match(t):
                    bl += 1
                elif t[0] in " \t\r\n" or t[-1] in " \t\r\n":
                    pa += 1
        out.append(dict(path=e["path"], occurrences=o, empty=em, blank=bl, padded=pa))
    return out


def infer_paths(rows):
    docs = documents_of(rows)
    info = {}
    for _, root in docs:
        seen = set()

        def walk(el, path):
            d = info.setdefault(path, dict(attributes=set(), repeated=False, has_text=False, documents=0))
            d["attributes"] |= set(el.attrib)
            own_text = (el.text or "") + "".join(c.tail or "" for c in el)
            if not WS_ONLY.match(own_text):
                d["has_text"] = True
            seen.add(path)
            tags = [c.tag for c in el]
            for c in el:
                cp = path + "/" + c.tag
                walk(c, cp)
                if tags.count(c.tag) >= 2:
                    info[cp]["repeated"] = True

        walk(root, root.tag)
        for p in seen:
            info[p]["documents"] += 1
    return [dict(path=p, attributes=tuple(sorted(d["attributes"])), repeated=d["repeated"], has_text=d["has_text"],
                 documents=d["documents"]) for p, d in info.items()]


def repeated_singles(rows):
    out = []
    for r, root in documents_of(rows):
        reqs = [c for c in root if c.tag == "RequId"]
        if len(reqs) >= 2:
            out.append(dict(msg_id=r["msg_id"], element="RequId", occurrences=len(reqs),
                            kept=blank_null(text_of(reqs[-1])), dropped=blank_null(text_of(reqs[0]))))
        for p in [c for c in root if c.tag == "Producer"]:
            items = [c for c in p if c.tag == "ItemIdInfo"]
            if len(items) >= 2:
                def agency(it):
                    ags = [c for c in it if c.tag == "AgencyId"]
                    return blank_null(text_of(ags[-1])) if ags else None
                out.append(dict(msg_id=r["msg_id"], element="ItemIdInfo", occurrences=len(items),
                                kept=agency(items[0]), dropped=agency(items[-1])))
    return out


def flatten_producers(rows):
    tags = ["ItemIdInfo", "GeneralPartyInfo", "NameInfo", "ProducerInfo"]
    leaves = ["AgencyId", "InsurerId", "CommercialName", "TaxIdTypeCd", "TaxId", "ContractNumber", "ProducerSubCode"]
    declared = {r["path"] for r in POLICY_ELEMENTS}
    out = []
    for _, root in documents_of(rows):
        doc = parse_value(root, element_row(ROOT_TAG))
        pk_root = key(None, ROOT_TAG, 0, doc)
        for i, (p_el, p) in enumerate(zip([c for c in root if c.tag == "Producer"], doc["Producer"] or [])):
            last = {}

            def walk(el, path):
                for c in el:
                    cp = path + "/" + c.tag
                    if cp in declared:
                        last[c.tag] = c
                        walk(c, cp)

            walk(p_el, ROOT_TAG + "/Producer")
            row = dict(PK_PersAutoPolicyModRq_Producer=key(pk_root, "Producer", i, p), Producer_id=p_el.get("id"))
            for t in tags:
                row[t + "_id"] = last[t].get("id") if t in last else None
            for t in leaves:
                row[t] = blank_null(text_of(last[t])) if t in last else None
            out.append(row)
    return out
