"""Web pages, archives and vector search on small rows made up here."""

import math
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from xmlshred.llm import main_text, top_k, warc

PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
<header><p>Site name, slogan</p></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice"><p>We use cookies, many, many.</p></div>
{}<aside><p>Other news, more, and more.</p></aside><div id="comments"><p>First, I disagree, strongly, with this.</p></div>
<form><p>Search</p></form><footer>&copy; 2025</footer></body></html>"""


@pytest.mark.parametrize("body, want", [
    ("<article><h1>A &amp; B</h1><p>One\n  two,<br>three <b>four<p>Five &lt;b&gt;</article>", "A & B\n\nOne two, three four\n\nFive <b>"),
    ("<div class=content><p>Long text, with commas, and more text than elsewhere.</p><p>Short.</p></div>",
     "Long text, with commas, and more text than elsewhere.\n\nShort."),
    ("<article><section><p>One, two, three, four.</section><section><p>Tiny</section></article>", "One, two, three, four.\n\nTiny"),
    ("<article></article>", ""),
    *((f"<div class='{name}'><article><p>One, two.</article></div>", "One, two.") for name in ("content has-sidebar", "post no-comments", "elementor-widget-container", "widget")),
    ("<article><div class=widget><p>" + "Long text, all of it. " * 9 + "</div></article>", ("Long text, all of it. " * 9).strip()),
    ("<div class='page-content no-sidebar'><p>One, two, three.</div>", "One, two, three."),
    ("<div class=widget><p>" + "Long text, all of it. " * 9 + "</div>", ("Long text, all of it. " * 9).strip()),
    ("<section><p>" + "Long text, all of it. " * 30 + "</section><section><p>One short paragraph.</section>",
     ("Long text, all of it. " * 30).strip() + "\n\nOne short paragraph."),
    ("<form action='/page'><input name=state><div><p>One, two.</p><p>Three.</p></div><button>Go</button></form>", "One, two.\n\nThree."),
    ("<form><main><p>One, two.</main><label>Name</label></form>", "One, two."),
    ("<article><p>One, two.</p><form><p>Your name, please</p></form></article>", "One, two."),
    ("<main><h1>Title</h1><article><p>One, two.</article><p>After it.</p><ul><li><a href=x>Next page</a></ul></main>", "Title\n\nOne, two.\n\nAfter it."),
    ("<main><article><p>One, two.</article><article><p>Three.</article></main>", "One, two.\n\nThree."),
    ("<h1>Title</h1><article><p>One, two.</article>", "Title\n\nOne, two."),
    ("<div><p>One, two.</p></div><div class='comments-area'><p>" + "I say, no. " * 50 + "</div>", "One, two."),
    ("<main><article><p>One, two.</article><div id=comments><article><p>" + "I say, no. " * 50 + "</article></div></main>", "One, two."),
    ("<p title='a > b' class=x>One, two.</p><p lang=it's>Three.</p>", "One, two.\n\nThree."),
])
def test_main_text(body, want):
    assert main_text.main_text(PAGE.format(body)) == want


@pytest.mark.parametrize("part", ["<a ", "<div>x", "<span class=ad>x", "<a x='<b>' ", "<ul>", "<!", "</script ", "<p>x, "])
def test_long_broken_markup(part):
    """The work grows with the length of the page, not with its square."""
    def took(n):
        begin = time.process_time()
        main_text.main_text("<script></script>" + part * n)
        return time.process_time() - begin

    assert took(80_000) < 16 * took(20_000) + 2


def test_extract_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "plain", 5), (4, "<p>open <a href='x", 5), (5, "<p>" + "long, " * 200_000, 5), (5, "<!-- never closed <p>x", 5)],
                                  "page_id long, html string, n_chars int")
    got = [(r.page_id, r.text[:20], r.n_chars) for r in main_text.extract(pages).collect()]
    assert got == [(1, "", 0), (2, "", 0), (3, "plain", 5), (4, "open <a href='x", 15), (5, "long, long, long, lo", 1_199_999), (5, "", 0)]
    assert main_text.extract(pages.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b", "same"), (7, "u", "same"), (3, None, "same"), (4, "u\r\nX: y", "own é"), (5, "u", None), (6, "u", ""), (8, "u", "r\r\n\r\nWARC/1.1\r\n"), (9, "u", "twice"), (9, "u", "twice")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    written = warc.write_archives(pages, str(tmp_path / "whole"), archive_bytes=700)
    got = warc.read_records(warc.normalise(warc.originals(written), str(tmp_path / "members"))).collect()
    payload = {i: (h or "").encode() for i, _, h in rows}
    assert Counter(r.page_id for r in got) == Counter(r[0] for r in rows)
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(payload[r.page_id]), warc.payload_digest(payload[r.page_id]))
        original = max(i for i in payload if payload[i] == payload[r.page_id])
        if r.page_id != 9:
            assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))
    assert sorted((r.record_type, r.refers_to) for r in got if r.page_id == 9) == [("response", None), ("revisit", 9)]
    assert len(list((tmp_path / "members").glob("*.index.jsonl"))) == written.select("archive").distinct().count()
    empty = warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_records(warc.normalise(warc.originals(empty), str(tmp_path / "none2"))).count() == 0


def test_top_products(spark):
    import random

    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1 / (j + 1)) for j in range(40)]) for i in range(400)]
    rows += [(400, None), (500, [1.0, None]), (600, [float("nan")] * 40), (700, [float("inf")] * 40), (800, [0.0] * 40), (900, rows[3][1]), (3, rows[3][1]), (None, [1.0] * 40), (1000, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", top_k.scaled("embedding").alias("vector"))
    whole = {r.vec_id: r.vector + [0] * (40 - len(r.vector)) for r in vectors.collect() if r.vector is not None and r.vec_id is not None}
    got = defaultdict(list)
    for r in top_k.top_products(vectors, F.col("vec_id") % 100 == 0, k=7, leading=5, query_rows=4, candidate_rows=60).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(got) == {i for i in whole if i % 100 == 0}
    for q in got:
        best = sorted((-sum(map(math.prod, zip(whole[q], v))), i) for i, v in whole.items() if i != q)[:7]
        assert sorted(got[q]) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert top_k.top_products(vectors.limit(0), F.lit(True)).count() == 0
