"""Phrases against plain counting, on texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from xmlshred.llm import phrases


def plain(rows, least, best, share):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if a >= least and len(p[1]) > 1}
    out = []
    for (lang, p), a in candidates.items():
        around = [b for (m, q), b in candidates.items() if m == lang and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if any(100 * b >= share * a for b in around):
            continue
        score, k = min((2000000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p)))
        out.append((lang, -score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    rank, result = Counter(), []
    for lang, score, a, p, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= best:
            result.append((lang, rank[lang], p.decode(), -a, l, r, n[lang], -score))
    return result


def made(seed, docs=400):
    r = random.Random(seed)
    word = lambda: r.choice(["New", "York", "city", "hall", "É", "é", "a", "b", "c", "..", "x y", "\U0001f600"] + [f"w{r.randint(0, 4000)}"] * 6)
    end = lambda: r.choice([" ", "  ", "\t", " ", " ", ", ", "\n", "\x0b", "!"])
    text = lambda: "".join(r.choice(["new york ", "City hall of fame ", ""]) + word() + end() for _ in range(r.randint(0, 60)))
    return [(text(), r.choice(["en", "en", "en", "de", None, ""])) for _ in range(docs)] + [(None, "en"), ("", "fr"), (" ", "fr")]


@pytest.mark.parametrize("least, best, share", [(5, 2000, 80), (12, 7, 50)])
def test_same_as_counting(spark, monkeypatch, least, best, share):
    monkeypatch.setattr(phrases, "RANGE_RUNS", 3000)
    rows = made(least)
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as a", "'x' as phrase").repartition(5)
    got = sorted(map(tuple, phrases.collocations(docs, least, best, share).collect()))
    assert got == sorted(plain(rows, least, best, share)) and len(got) > 10
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_summary_keeps_what_is_frequent():
    r = np.random.default_rng(3)
    parts = [np.concatenate([r.integers(0, 1 << 31, 900), np.repeat([5, 7 << 28], 3)]).astype(np.uint32) for _ in range(40)]
    summary = phrases.Summary(sum(map(len, parts)) // 100 + 1)
    for part in parts:
        keys, counts = np.unique(part, return_counts=True)
        again = phrases.unpacked(phrases.packed(keys, counts))
        assert (again[0] == keys).all() and (again[1] == counts).all()
        summary.add(*again)
    assert {5, 7 << 28} <= set(summary.possible(100).tolist()) and summary.missed and len(summary.keys) <= summary.capacity
