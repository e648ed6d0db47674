"""Clusters against plain loops, on vectors made up here."""

import hashlib

import numpy as np
import pytest

from xmlshred.llm import centroids


def plain(rows, k, rounds):
    """Assign and average with whole numbers of any size."""
    rows = [(i, v) for i, v in rows if v is not None]
    digest = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    cs = [list(v) for _, v in sorted(rows, key=lambda r: (digest(r[0]), r[1]))[:k]]
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    place = lambda v: min(range(len(cs)), key=lambda j: (far(v, cs[j]), j))
    for _ in range(rounds):
        at = [place(v) for _, v in rows]
        for j in set(at):
            own = [v for (_, v), a in zip(rows, at) if a == j]
            cs[j] = [sum(col) // len(own) for col in zip(*own)]
    got = [(i, place(v), far(v, cs[place(v)])) for i, v in rows]
    total = lambda j: sum(d for _, c, d in got if j in (c, None))
    return [(i, c, d, total(c), total(None), hashlib.sha256(",".join(map(str, cs[c])).encode()).hexdigest()) for i, c, d in got]


def made(kind):
    r = np.random.default_rng(5)
    if kind == "groups":
        v = r.normal(0, 60, (20, 12))[r.integers(0, 20, 700)] + r.normal(0, 9, (700, 12))
    elif kind == "ties":
        v = r.integers(-1, 2, (300, 3))
    elif kind == "line":
        v = np.outer(r.integers(-9, 9, 200), [1, 2, 3])
    else:
        v = r.integers(-centroids.LARGEST, centroids.LARGEST, (60, 5))
    rows = [(i, [int(x) for x in np.floor(row)]) for i, row in enumerate(v)]
    return rows + [(None, rows[0][1]), (7, rows[7][1]), (5000, None), (5001, rows[3][1])]


@pytest.mark.parametrize("kind", ["groups", "ties", "line", "large"])
def test_same_as_loops(spark, kind):
    rows = made(kind)
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, vector array<long>, cluster int").repartition(5)
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, centroids.cluster(df).collect()), key=key) == sorted(plain(rows, 16, 3), key=key)


def test_few_rows_and_errors(spark):
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert centroids.cluster(make([])).count() == 0
    assert centroids.cluster(make([(1, None)])).count() == 0
    same = [(i, [4, 4]) for i in range(3)]
    assert sorted(map(tuple, centroids.cluster(make(same)).collect())) == plain(same, 16, 3)
    with pytest.raises(Exception, match="beyond"):
        centroids.cluster(make([(1, [1 << 40])])).count()


def test_bounds_spare_comparisons():
    v = np.array([x for i, x in made("groups") if x], float)
    simplex = centroids.Simplex(v[:16], 8)
    best, distance, compared = centroids.nearest(v, simplex.apexes(v), v[:16], simplex)
    every = ((v[:, None] - v[None, :16]) ** 2).sum(2)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert compared < 0.4 * every.size


def test_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([1.0],), (None,)]
    df = spark.createDataFrame(rows, "e array<float>")
    assert [r[0] for r in df.select(centroids.whole("e", 2, 64)).collect()] == [[32, -1]] + [None] * 5
