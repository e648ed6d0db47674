"""Url rules and host scores on small rows made up here."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from xmlshred.llm import url_filter

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "bad.org/")]


def link(*hosts):
    return " ".join(f"<a class=x HREF = 'https://{h}/p?q'>x</a>" for h in hosts)


PAGES = [
    (1, "http://Example.COM/en/1?x", link("fan.org")), (2, "http://www.example.com/en/1", link("good.org", "GOOD.org")),
    (3, "http://example.com/de", None), (4, "http://notexample.com/en/", ""), (5, "http://example.com", "<a href=/local>x</a>"),
    (6, "https://bad.org/a", link("other.net")), (7, "https://fan.org/a", link("bad.org")), (7, "https://fan.org/a", link("bad.org")),
    (8, "http://good.org/", link("friend.org", "good.org")), (9, "http://friend.org/#a", ""), (10, None, link("bad.org")),
    (11, "no scheme", ""), (12, "", ""), (13, "x://://b/c", ""), (14, "http://sub.bad.org/?a://b", link("bad.org")), (15, "http://h?p/com/", "href" * 5000),
    (16, "a\nb://multi.com/x\ny#z", ""),
]


def plain(pages, damping, rounds, threshold):
    """The same judgement by loops over all pages and links."""
    def parts(url):
        if not url or "://" not in url:
            return "", ""
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        return "".join(c.lower() if c.isascii() else c for c in host), re.match(r"[^?#]*", rest[len(host):])[0]

    def rule(host, path):
        fit = [(len(r), r, v) for v, r in RULES for h, p in [r.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        return max(fit)[1:] if fit else (None, None)

    rows = [(i, *parts(u), *rule(*parts(u)), h) for i, u, h in pages]
    seen, kinds, links = Counter(), defaultdict(Counter), set()
    for _, host, _, _, verdict, html in rows:
        if host:
            seen[host] += 1
            kinds[verdict][host] += 1
            links |= {(host, to.lower()) for to in re.findall(r"(?i)href *= *'https://([^/]*)/", html or "") if to.lower() != host}
    score = {}
    for verdict, ways in (("allow", links), ("block", {(b, a) for a, b in links})):
        now = {h: kinds[verdict][h] * url_filter.UNIT // seen[h] for h in seen}
        total = Counter(now)
        for _ in range(rounds):
            after = Counter()
            for a, b in ways:
                after[b] += int(now.get(a, 0) * damping / sum(x == a for x, _ in ways))
            total, now = total + after, after
        score[verdict] = total
    return sorted((i, h, p, r, v or ("block" if score["block"][h] > score["allow"][h] and score["block"][h] >= threshold * url_filter.UNIT else "allow"))
                  for i, h, p, r, v, _ in rows)


@pytest.mark.parametrize("threshold", [0.3, 0.75])
def test_same_as_loops(spark, threshold):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumns({"Host": F.lit(1), "trust": F.lit("x")})
    got = url_filter.judge_pages(pages, RULES, threshold=threshold)
    assert got.columns == ["page_id", "url", "html", "host", "path", "rule", "verdict", "trust", "distrust"]
    key = lambda r: tuple((x is None, x) for x in r)
    rows = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in got.collect()]
    assert sorted(rows, key=key) == sorted(plain(PAGES, 0.85, 20, threshold), key=key)
    assert {r[4] for r in rows if r[0] == 7} == {"block" if threshold < 0.4 else "allow"}
    assert url_filter.judge_pages(pages.limit(0), RULES).count() == 0
