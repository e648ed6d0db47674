"""Changed elements between versions against a plain comparison of the parsed documents."""

import datetime as dt
from collections import defaultdict

import brute
from pyspark.sql import functions as F

from xmlshred.plans import corrections
from xmlshred.policy import ROOT_TAG


def pruned(el, row):
    """The element's text, or its children by tag, without what is blank or undeclared."""
    if row["kind"] in ("bare", "leaf"):
        return brute.blank_null(brute.text_of(el))
    out = []
    for c in brute.children_of(row["path"]):
        found = [x for x in el if x.tag == c["tag"]]
        kept = [p for p in (pruned(x, c) for x in (found if c["kind"] == "repeated" else found[-1:])) if p is not None]
        if kept:
            out.append((c["path"], tuple(kept)))
    return tuple(out) or None


def by_path(node, path, out):
    if node is not None:
        out[path].append(node)
        for child, nodes in node if isinstance(node, tuple) else ():
            for n in nodes:
                by_path(n, child, out)
    return out


def common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last, row = row, [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


def test_changes_match_plain_comparison(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        first, trees = {}, {}
        for r in corrections.both_queues(spark, folder).collect():
            reason, root = brute.classify(r.xml)
            if reason is None:
                row = brute.element_row(ROOT_TAG)
                parsed = brute.parse_value(root, row)
                key, request = brute.key(None, ROOT_TAG, 0, parsed), brute.blank_null(parsed["RequId"])
                if request is not None:
                    trees[key] = by_path(pruned(root, row), ROOT_TAG, defaultdict(list))
                    first[request, key] = min(first.get((request, key), r.received_at), r.received_at)
        versions = defaultdict(list)
        for (request, key), at in first.items():
            versions[request].append((at, key))
        want = set()
        for request, keys in versions.items():
            keys.sort()
            for n, ((_, old), (_, new)) in enumerate(zip(keys, keys[1:]), 2):
                for path in {*trees[old], *trees[new]}:
                    a, b = trees[old][path], trees[new][path]
                    if a != b:
                        k = common(a, b)
                        want.add((request, n, path, k, len(a) - k, len(b) - k))
        got = [tuple(r) for r in corrections.request_element_changes(spark, folder).collect()]
        assert len(got) == len(set(got)) and set(got) == want and want


def test_versions_of_a_shared_id_are_ranked_across_ranges(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [("shared", f"k{i * 7919 % 3001:04}", at + dt.timedelta(hours=i // 3)) for i in range(3000)] + [("a", "k", at), ("z", "k", at)]
    seen = spark.createDataFrame(rows, f"RequId string, {corrections.KEY} string, first_received_at timestamp").repartition(4)
    got = {(r[0], r[2]): r.version for r in corrections.number_versions(seen).collect()}
    ordered = sorted((t, k) for r, k, t in rows if r == "shared")
    assert got == {("a", "k"): 1, ("z", "k"): 1} | {("shared", k): n for n, (_, k) in enumerate(ordered, 1)}
    assert corrections.number_versions(seen.where(F.lit(False))).count() == 0


def test_most_pairs():
    assert [corrections.most_pairs(list(a), list(b)) for a, b in (("", "a"), ("abcb", "bcab"), ("aab", "aba"), ("xyz", "abc"))] == [0, 3, 2, 0]
