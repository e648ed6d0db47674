"""Numbered elements against plain walks of the same documents."""

import xml.etree.ElementTree as ET
from collections import defaultdict

from pyspark.sql import functions as F

from xmlshred.plans import elements
from xmlshred.sources.numbered import element_rows


def parsed(text):
    try:
        return ET.fromstring(text) if text is not None else None
    except ET.ParseError:
        return None


def direct_text(e):
    text = (e.text or "") + "".join(c.tail or "" for c in e)
    return text if text.strip(" \t\r\n") else None


def content(e, numbers):
    """A number for what a fingerprint stands for; ``numbers`` gives equal contents the same one."""
    out, solid = [e.text or ""], lambda t: bool(t.strip(" \t\r\n"))
    for c in e:
        out += [content(c, numbers), c.tail or ""]
    return numbers.setdefault((e.tag, tuple(sorted(e.attrib.items())), tuple(x for x in out if not isinstance(x, str) or solid(x))), len(numbers))


def walk(e, path=(), above=()):
    """Elements in document order with their path and the chain of elements above them."""
    yield e, (*path, e.tag), above
    for c in e:
        yield from walk(c, (*path, e.tag), (*above, e))


def messages(spark, folder):
    return spark.read.parquet(f"{folder}/policy_messages.parquet").select("msg_id", "received_at", "xml").collect()


def test_fingerprints_stand_for_content(spark, odd_dir):
    got = {(r.msg_id, r.received_at, r.element_no): r for r in elements.element_fingerprints(spark, odd_dir).collect()}
    want, numbers, meaning, salted = 0, {}, defaultdict(set), defaultdict(set)
    for m in {(m.msg_id, m.received_at): m for m in messages(spark, odd_dir)}.values():
        root = parsed(m.xml)
        rows = list(walk(root)) if root is not None else []
        of = {id(e): content(e, numbers) for e, _, _ in rows}
        for no, (e, path, above) in enumerate(rows):
            r = got[m.msg_id, m.received_at, no]
            assert r.path == "/".join(path)
            meaning[r.fingerprint].add(of[id(e)])
            salted[r.salted].add((of[id(e)], *[of[id(a)] for a in above]))
            want += 1
    assert want == len(got) > 1000
    for groups in (meaning, salted):
        assert all(len(g) == 1 for g in groups.values()) and len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_fingerprint_details():
    top = lambda xml: element_rows(xml)[0]["fingerprint"]
    same = ["<a x='1' y='2'>t<b/> </a>", "<a y='2' x='1'><!-- c -->t<b></b></a>", "<a x='1' y='2'><![CDATA[t]]><b/>\n</a>"]
    assert len({top(x) for x in same}) == 1
    other = ["<a>xy<b/></a>", "<a>x<b/>y</a>", "<a><b/>xy</a>", "<a> xy<b/></a>", "<a>xy<B/></a>", "<a xy=''><b/></a>", "<a>text<c/></a>", "<a><text/><c/></a>"]
    assert len({top(x) for x in other}) == len(other)
    assert element_rows("<a>") is None and element_rows(None) is None and element_rows("") is None


def test_descendants_at_any_depth(spark, odd_dir):
    want = set()
    for m in messages(spark, odd_dir):
        root = parsed(m.xml)
        rows = list(walk(root)) if root is not None else []
        number = {id(e): i for i, (e, _, _) in enumerate(rows)}
        for e, path, above in rows:
            want |= {(m.msg_id, m.received_at, number[id(a)], number[id(e)], "/".join(path[i:]), direct_text(e))
                     for i, a in enumerate(above) if e.tag == "TaxId" and a.tag == "Producer"}
    assert {tuple(r) for r in elements.descendant_search(spark, odd_dir).collect()} == want and len(want) > 100
    nested = spark.createDataFrame([(1, "<a><a>x<b/><a/></a></a>")], "msg_id long, xml string").withColumn("received_at", F.current_timestamp())
    assert sorted(r[2:] for r in map(tuple, elements.find_below(nested, "a", "a").collect())) == [(0, 1, "a/a", "x"), (0, 3, "a/a/a", None), (1, 3, "a/a", None)]


def test_content_rules(spark, odd_dir):
    seen, at = defaultdict(list), lambda m: (m.received_at, m.msg_id)
    for m in messages(spark, odd_dir):
        root = parsed(m.xml)
        for e, path, _ in walk(root) if root is not None else ():
            seen["/".join(path)].append((at(m), [c.tag for c in e]))
    want = set()
    for path, found in seen.items():
        tags = sorted({t for _, children in found for t in children})
        def add(rule, a, b, those, broken):
            bad = [m for m, c in those if broken(c)]
            want.add((path, rule, a, b, len(those), len(bad), min(bad)[1] if bad else None))
        for a in tags:
            add("required", a, None, found, lambda c: a not in c)
            add("single", a, None, found, lambda c: c.count(a) > 1)
            for b in tags:
                both = [(m, c) for m, c in found if a in c and b in c]
                if a < b:
                    add("exclusive", a, b, found, lambda c: a in c and b in c)
                if a != b and both:
                    add("order", a, b, both, lambda c: len(c) - 1 - c[::-1].index(a) > c.index(b))
    assert {tuple(r) for r in elements.element_content_rules(spark, odd_dir).collect()} == want


def test_shapes_are_counted_where_they_are_read(spark):
    xml = "<a>" + "<b><c/></b>" * 50 + "</a>"
    rows = spark.range(200).selectExpr("id AS msg_id", "timestamp_micros(1000 - id) AS received_at", f"'{xml}' AS xml")
    found = elements.count_shapes(rows.coalesce(2)).collect()
    assert len(found) <= 2 * 3  # a row for each task and shape, not one for each element
    assert {p: sum(r.n for r in found if r.path == p) for p in ("a", "a/b", "a/b/c")} == {"a": 200, "a/b": 10_000, "a/b/c": 10_000}
    assert min((r.received, r.msg_id) for r in found) == (801, 199)
