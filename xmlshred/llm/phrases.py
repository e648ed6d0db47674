"""Mine phrases whose words stand together far more often than apart.

Counting every run of words exactly would need a table of nearly the size of the
corpus, so the texts are read twice. The first pass counts hashes of runs. Each range of
hashes has a summary of limited size that slices of text are merged into (Misra-Gries):
where it overflows, all counts fall by the same amount. A summary that holds more
counters than the runs in its range divided by ``least`` never loses a run that occurs
``least`` times. The second pass counts the runs that survive, as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .tables import stage
from .words import Words, mix, runs_of, slices, text_bytes

LONGEST = 4
SPARE = 8  # times the counters that the guarantee needs, so that few rare runs survive
RANGE_RUNS = 4 << 20  # runs in one range of hashes, about
FILTER_BITS = 29  # the broadcast filter takes 2**29 bits (64 MB) at most
_BREAKS = b".,;:!?\n\v\f\r"
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(_BREAKS)] = 10
_U = np.uint64


class Runs:
    """The words of several texts of one language, and which runs of them stand within one piece."""

    def __init__(self, texts: pa.Array, lang: str):
        data, bounds = text_bytes(texts)
        data = _PLAIN[data]
        self.words = Words(data, bounds)
        start = self.words.start
        self.piece = np.cumsum(data == 10)[start] + np.searchsorted(bounds, start, "right")
        self.hashes = self.words.hashes() ^ _U(int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8], "big"))

    def within(self, length: int) -> np.ndarray:
        """Where a run of ``length`` words begins that no break divides."""
        n = len(self.words) - length + 1
        return np.flatnonzero(self.piece[length - 1:] == self.piece[:n]) if n > 0 else np.zeros(0, np.int64)

    def keys(self, length: int, at: np.ndarray) -> np.ndarray:
        return mix(runs_of(self.hashes, length)[at] + _U(length))

    def codes(self) -> tuple[np.ndarray, list[bytes]]:
        """Each word as the number of its text, and the texts."""
        w = self.words
        ends = np.concatenate([[0], np.cumsum(w.end - w.start)]).astype(np.int64)
        letters = w.data[(w.data != 32) & (w.data != 10) & (w.data != 9)]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(w), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        encoded = texts.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_pylist()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Runs]]:
    for whole in batches:
        for batch in slices(whole, most=8 << 20):
            langs = batch.column("lang").dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                yield lang, Runs(batch.column("text").filter(pa.array(langs.indices.to_numpy() == i)), lang)


def packed(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted 32-bit keys and their counts, as differences with like bytes side by side, which compress well."""
    rows = np.stack([np.diff(keys, prepend=np.uint32(0)), np.minimum(counts, 2**32 - 1) - 1]).astype("<u4")
    return rows.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1).tobytes()


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(data, np.uint8).reshape(2, 4, -1).transpose(0, 2, 1).copy().view("<u4")[..., 0]
    return np.cumsum(rows[0], dtype=np.uint32), rows[1].astype(np.int64) + 1


class Summary:
    """Counts of the most frequent keys among those added, too small by at most ``missed``."""

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add other counts; they are merged once they are as many as the summary may hold."""
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) >= self.capacity:
            self.merge()

    def merge(self) -> None:
        parts, self.waiting = [(self.keys, self.counts), *self.waiting], []
        both = np.concatenate([k.astype(np.uint64) << _U(32) | np.minimum(c, 2**32 - 1).astype(np.uint64) for k, c in parts])
        both.sort()
        keys, amounts = (both >> _U(32)).astype(np.uint32), (both & _U(2**32 - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        self.keys, self.counts = keys[first], np.add.reduceat(amounts, first) if len(first) else amounts
        if len(self.keys) > self.capacity:
            cut = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            kept = self.counts > cut
            self.keys, self.counts, self.missed = self.keys[kept], self.counts[kept] - cut, self.missed + int(cut)

    def possible(self, least: int) -> np.ndarray:
        """The keys that may have been added ``least`` times; all that were are among them."""
        self.merge()
        return self.keys[self.counts + self.missed >= least]


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (in words) and ``a``, how often it occurs, of each run of up to
    ``LONGEST`` words that occurs ``least`` times. The empty phrase stands for all words of a language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text").isNotNull())
    size, = texts.agg(F.sum(F.octet_length("text"))).first()
    bits = max(0, ((size or 0) * 2 // 3 // RANGE_RUNS).bit_length())

    def summed(batches):
        for _, runs in _by_language(batches):
            keys = np.concatenate([runs.keys(n, runs.within(n)) for n in range(1, LONGEST + 1)]) >> _U(32 - bits)
            keys.sort()
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
            counts, keys = np.diff(np.append(first, len(keys))), keys[first]
            edges = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << _U(32))
            held = np.flatnonzero(np.diff(edges))
            low = keys.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.astype(np.int32)), pa.array([int(counts[edges[r]:edges[r + 1]].sum()) for r in held], pa.int64()),
                 pa.array([packed(low[edges[r]:edges[r + 1]], counts[edges[r]:edges[r + 1]]) for r in held], pa.binary())], ["range", "runs", "counts"])

    def merged(table: pa.Table) -> pa.Table:
        summary = Summary(SPARE * (sum(table["runs"].to_pylist()) // least + 1))
        for part in table["counts"]:
            summary.add(*unpacked(part.as_py()))
        keys = summary.possible(least)
        return pa.table({"range": table["range"][:1], "keys": pa.array([keys.astype("<u4").tobytes()], pa.binary())})

    survivors = stage(texts.mapInArrow(summed, "range int, runs long, counts binary").groupBy("range")
                      .applyInArrow(merged, "range int, keys binary"), "phrase-keys")
    n, = survivors.agg(F.sum(F.octet_length("keys") / 4)).first()
    width = min(FILTER_BITS, max(bits + 8, int(n or 0).bit_length() + 8))
    wanted = texts.sparkSession.sparkContext.broadcast(_filter(survivors, width, bits))

    def counted(batches):
        passes = np.frombuffer(wanted.value, np.uint8)
        for lang, runs in _by_language(batches):
            codes, words = runs.codes()
            rows = [("", 0, len(codes))]
            for length in range(1, LONGEST + 1):
                at = runs.within(length)
                bit = runs.keys(length, at) >> _U(64 - width)
                at = at[(passes[bit >> _U(3)] >> (bit & _U(7)).astype(np.uint8)) & 1 > 0]
                first, counts = _distinct(codes, at, length, len(words))
                rows += [(b" ".join(words[c] for c in codes[i:i + length]), length, k) for i, k in zip(first.tolist(), counts.tolist())]
            phrase, length, count = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()),
                                              pa.array(length, pa.int32()), pa.array(count, pa.int64())], ["lang", "phrase", "size", "a"])

    return stage(texts.mapInArrow(counted, "lang string, phrase string, size int, a long").groupBy("lang", "phrase", "size")
                 .agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("size") == 0)), "phrase-counts")


def _filter(survivors: DataFrame, width: int, bits: int) -> bytes:
    """A bit for each value of the first ``width`` bits of a key: whether a surviving key begins so."""

    def cut(batches):
        for b in batches:
            for keys in b.column("keys"):
                on = np.zeros(1 << (width - bits), np.uint8)
                on[np.frombuffer(keys.as_py(), "<u4") >> np.uint32(32 - width + bits)] = 1
                yield pa.RecordBatch.from_arrays([b.column("range")[:1], pa.array([np.packbits(on, bitorder="little").tobytes()], pa.binary())], ["range", "bits"])
                b = b.slice(1)

    size = 1 << (width - bits - 3)
    out = bytearray(1 << (width - 3))
    for r in survivors.mapInArrow(cut, "range int, bits binary").toLocalIterator():
        out[r.range * size:(r.range + 1) * size] = r.bits
    return bytes(out)


def _distinct(codes: np.ndarray, at: np.ndarray, length: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each different run among those at ``at`` first begins, and how many are equal to it."""
    key = codes[at]
    for i in range(1, length):
        if i > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * words + codes[at + i]
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return at[first], counts


def collocations(docs: DataFrame, least: int = 30, best: int = 2000, share: int = 80) -> DataFrame:
    """The ``best`` phrases of two to ``LONGEST`` words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``.

    ``docs`` has ``text`` and ``lang``; null languages count as ``und``, null texts as empty, and repeated
    rows each time. Only A-Z are lower-cased. ``a`` is how often the phrase occurs, at least ``least`` times,
    and ``n`` the number of all words. Of the cuts into a first and a second part, which occur ``l`` and ``r``
    times, the one with the lowest ``score`` counts, two million times ``a`` by ``l + r``; on ties the earliest.
    A phrase goes if a longer one around it occurs at least ``share`` percent as often. Ties in score rank by
    ``a``, then by phrase."""
    counts = count_phrases(docs, least)
    parts = counts.where("size > 0").select("lang", "phrase", "a")
    found = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = (found.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumns({"first": joined(F.lit(1), F.col("k")), "rest": joined(F.col("k") + 1, F.col("size") - F.col("k"))})
            .join(_named(parts, "first", "l"), ["lang", "first"]).join(_named(parts, "rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("cast(2000000 * cast(a as decimal(20, 0)) as decimal(38, 0)) div cast(l + r as decimal(20, 0))"))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " ")))))
    around = found.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = cuts.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(counts.where("size = 0").select("lang", F.col("a").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))


def _named(parts: DataFrame, phrase: str, count: str) -> DataFrame:
    return parts.select("lang", F.col("phrase").alias(phrase), F.col("a").alias(count))
