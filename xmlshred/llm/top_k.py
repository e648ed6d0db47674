"""Exact search for the largest inner products.

Vectors are turned so that their first coordinates carry most of their length
(the rotation comes from the singular vectors of all rows). Each task takes
candidates in order of falling length. The product of the first coordinates plus
the product of the lengths of the rest bounds the score from above
(Cauchy-Schwarz); only pairs whose bound reaches the query's k-th best score so
far are computed in full, on the unrotated integers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .tables import stage

_EXACT = 2.0 ** 53  # below this, sums of integers in doubles are exact


def scaled(column: str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or any component
    is null or not finite."""
    ok = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(ok, F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, leading: int = 24,
                 query_rows: int = 4096, candidate_rows: int = 8192) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers, or null
    for rows that take no part. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores go to the smaller ``vec_id``. A query is never its
    own candidate: rows that repeat its ``vec_id`` are left out too. A repeated
    row is one candidate and one query. Shorter vectors count as padded with
    zeros. Rows with a null ``vec_id`` take no part.

    Queries and candidates meet in blocks of ``query_rows`` and
    ``candidate_rows``; each pair of blocks returns at most ``k`` rows a query."""
    rows = stage(vectors.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
                 .select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("query")).distinct(), "vectors")
    n, queries, width = rows.agg(F.count("*"), F.count_if("query"), F.max(F.size("vector"))).first()
    width = max(1, width or 0)
    turn = rotation(rows, width)
    q_blocks, c_blocks = max(1, -(-queries // query_rows)), max(1, -(-n // candidate_rows))
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    of = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    asked = rows.where("query").select("vec_id", "vector", of(q_blocks).alias("q"), numbers(c_blocks).alias("c"))
    offered = rows.select("vec_id", "vector", of(c_blocks).alias("c"), numbers(q_blocks).alias("q"))
    found = asked.groupBy("q", "c").cogroup(offered.groupBy("q", "c")).applyInArrow(
        _search(turn, width, k, leading), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of doubles, padded with zeros to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width)[None, :] < size[:, None]] = column.flatten().to_numpy()
    return out


def rotation(rows: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows, from a ``width`` by ``width`` sum of products."""

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            m = matrix(batch.column(0), width)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "sums"])

    parts = rows.select("vector").mapInArrow(products, "i int, sums array<double>")
    summed = (parts.select("i", F.posexplode("sums").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).collect())
    total = np.zeros((width, width))
    for r in summed:
        total[r["i"], r["j"]] = r["v"]
    return np.linalg.eigh((total + total.T) / 2)[1][:, ::-1]


def _search(turn: np.ndarray, width: int, k: int, leading: int, step: int = 1024) -> Callable:
    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        q_id, c_id = (t["vec_id"].to_numpy() for t in (asked, offered))
        found_q, found_c, found_s = [], [], []
        if len(q_id) and len(c_id):
            q, c = matrix(asked["vector"], width), matrix(offered["vector"], width)
            length = np.sqrt((c * c).sum(1))
            order = np.lexsort((c_id, -length))
            c, c_id, length = c[order], c_id[order], length[order]
            q_length = np.sqrt((q * q).sum(1))
            exact = q_length.max() * length.max() < _EXACT
            q_turned, c_turned = q @ turn, c @ turn
            q_rest, c_rest = (np.sqrt((m[:, leading:] ** 2).sum(1)) for m in (q_turned, c_turned))
            slack = 1e-9 * q_length.max() * length.max() + 0.5  # for rounding; scores are whole
            floor = np.full(len(q), -np.inf)
            top = [[] for _ in q_id]
            for at in range(0, len(c), step):
                live = np.flatnonzero(q_length * length[at] + slack >= floor)
                if not len(live):
                    break  # all later candidates are shorter still
                part = slice(at, at + step)
                bound = q_turned[live, :leading] @ c_turned[part, :leading].T + np.outer(q_rest[live], c_rest[part])
                a, b = np.nonzero((bound + slack >= floor[live, None]) & (q_id[live, None] != c_id[None, part]))
                a, b = live[a], b + at
                if exact:
                    score = np.concatenate([np.einsum("ij,ij->i", q[a[i:i + 65536]], c[b[i:i + 65536]])
                                            for i in range(0, len(a), 65536)] or [np.zeros(0)]).astype(np.int64)
                else:
                    score = np.array([sum(int(x) * int(y) for x, y in zip(q[i], c[j])) for i, j in zip(a, b)], np.int64)
                cuts = np.searchsorted(a, np.arange(len(q) + 1))
                for i in np.flatnonzero(np.diff(cuts)):
                    s = slice(cuts[i], cuts[i + 1])
                    got = np.concatenate([top[i], np.rec.fromarrays([score[s], c_id[b[s]]], names="s,v")]) if len(top[i]) else np.rec.fromarrays([score[s], c_id[b[s]]], names="s,v")
                    top[i] = got[np.lexsort((got["v"], -got["s"]))[:k]]
                    if len(top[i]) == k:
                        floor[i] = top[i]["s"][-1]
            for i, got in enumerate(top):
                if len(got):
                    found_q.append(np.full(len(got), q_id[i]))
                    found_c.append(got["v"])
                    found_s.append(got["s"])
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
        return pa.table({"query_id": join(found_q), "vec_id": join(found_c), "score": join(found_s)})

    return search
