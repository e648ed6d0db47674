"""Tell the language of a text by how briefly a model of each language codes it.

The models are trees of byte contexts, as in prediction by partial matching: a
byte is coded in the longest context seen in training; where it never followed
that context, an escape is coded and the next shorter context is tried. Counts
are frozen after training, so the code length of a byte depends on the bytes just
before it alone, and a table holds it for every context. The language with the
shortest code for the whole text wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from .tables import without
from .words import slices, text_bytes

SYMBOLS, ORDER, UNKNOWN = 64, 3, "und"


def _classes() -> np.ndarray:
    """Bytes as 64 symbols: letters without case, all other ASCII as a gap, the
    later bytes of a character by their low five bits (which merges the cases of
    most accented letters), and its first byte by script."""
    out = np.zeros(256, np.int32)
    for i in range(26):
        out[65 + i] = out[97 + i] = 1 + i
    for b in range(0x80, 0xC0):
        out[b] = 27 + (b & 31)
    out[0xC0:0xE0] = 59
    out[0xC3], out[0xC4:0xC6], out[0xCE:0xD3] = 60, 61, 62
    out[0xE0:] = 63
    return out


_CLASS = _classes()


def symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text, its context and itself as one number of base
    64; and where the texts begin and end. A text begins after a gap."""
    data, at = text_bytes(column)
    one = _CLASS[data]
    out = one.copy()
    place = np.ones(len(one), np.int32) * ORDER
    for k in range(ORDER):
        starts = at[:-1] + k
        starts = starts[starts < at[1:]]
        place[starts] = k
    shifted = one
    for k in range(1, ORDER + 1):
        shifted = np.concatenate([[0], shifted[:-1]]).astype(np.int32)
        out += np.where(place >= k, shifted, 0) << (6 * k)
    return out, at


def count_contexts(sample: DataFrame) -> DataFrame:
    """How often each byte follows each longest context: ``lang``, ``gram``, ``n``."""

    def counted(batches):
        for whole in batches:
            for batch in slices(whole):
                for lang in batch.column("lang").unique():
                    own = batch.filter(pc.equal(batch.column("lang"), lang))
                    grams, times = np.unique(symbols(own.column("text"))[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams, pa.int32()),
                         pa.array(times, pa.int64())], ["lang", "gram", "n"])

    return (sample.select("lang", "text").mapInArrow(counted, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class Model:
    """Frozen counts: ``grams[l]`` (contexts with the byte that followed) and ``times[l]`` of language ``l``."""

    langs: tuple[str, ...]
    grams: tuple[np.ndarray, ...]
    times: tuple[np.ndarray, ...]

    def code_lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """The row of each longest context, and the bits of each byte after the
        context of a row, by language.

        An escape weighs as much as the number of different bytes seen after the
        context. A context never seen costs nothing: its row is that of the next
        shorter one."""
        rows = np.zeros(1, np.int64)
        bits = np.full((1, SYMBOLS, len(self.langs)), np.log2(SYMBOLS), np.float32)
        for order in range(ORDER + 1):
            grams = [g & (SYMBOLS ** (order + 1) - 1) for g in self.grams]
            seen = np.unique(np.concatenate([g // SYMBOLS for g in grams])) if grams else np.zeros(0, np.int64)
            shorter = rows[seen % max(1, SYMBOLS ** (order - 1) if order else 1)]
            own = bits[shorter]
            for lang, (g, n) in enumerate(zip(grams, self.times)):
                count = np.bincount(np.searchsorted(seen, g // SYMBOLS) * SYMBOLS + g % SYMBOLS, n, len(seen) * SYMBOLS).reshape(-1, SYMBOLS)
                known = count.any(1)
                count, kinds = count[known], (count[known] > 0).sum(1, keepdims=True)
                whole = np.log2(count.sum(1, keepdims=True) + kinds)
                escaped = whole - np.log2(kinds) + own[known, :, lang]
                own[known, :, lang] = np.where(count > 0, whole - np.log2(np.maximum(count, 1)), escaped)
            rows = np.tile(rows, SYMBOLS if order else 1)
            rows[seen] = len(bits) + np.arange(len(seen))
            bits = np.concatenate([bits, own])
        return rows, bits.reshape(-1, len(self.langs))


def train(labelled: DataFrame, texts_per_language: int = 1500) -> Model:
    """Count contexts in about ``texts_per_language`` whole texts of each language,
    picked by the hash of the text, or in all if there are fewer. ``labelled`` has
    ``text`` and ``lang``; rows where either is null are left out."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return Model((), (), ())
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, texts_per_language / r["count"]))])
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = count_contexts(picked).toArrow()
    langs = tuple(sorted(pc.unique(counts["lang"]).to_pylist()))
    own = [counts.filter(pc.equal(counts["lang"], lang)) for lang in langs]
    return Model(langs, tuple(t["gram"].to_numpy().astype(np.int64) for t in own), tuple(t["n"].to_numpy() for t in own))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the text alone.

    The whole text counts. ``score`` compares the code lengths: the share of the
    best language when each has the weight 2 to the power of minus its bits a byte
    times ten. Null texts, texts without a letter and a model without languages
    give ``und`` and 0. Columns of ``docs`` with these names are replaced."""
    docs = without(docs, "lang_pred", "score", "readable")
    langs = model.langs
    if not langs:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    names = pa.array([*langs, UNKNOWN])
    tables: list[tuple[np.ndarray, np.ndarray]] = []

    def scored(batches):
        if not tables:
            tables.append(model.code_lengths())
        rows, bits = tables[0]
        for whole in batches:
            for batch in slices(whole, most=1 << 20):
                grams, at = symbols(batch.column("text"))
                size = np.diff(at)
                full = np.flatnonzero((size > 0) & batch.column("readable").to_numpy(zero_copy_only=False))
                best, score = np.full(len(size), len(langs)), np.zeros(len(size))
                if len(full):
                    each = bits[rows[grams >> 6] * SYMBOLS + (grams & (SYMBOLS - 1))]
                    total = np.add.reduceat(each, at[:-1][size > 0], axis=0, dtype=np.float64)[(np.cumsum(size > 0) - 1)[full]]
                    best[full] = total.argmin(1)
                    behind = (total - total.min(1, keepdims=True)) / size[full, None]
                    score[full] = 1 / np.exp2(-10 * behind).sum(1)
                out = batch.drop_columns(["readable"])
                yield pa.RecordBatch.from_arrays([*out.columns, names.take(pa.array(best)), pa.array(score)],
                                                 [*out.schema.names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("readable", readable).mapInArrow(scored, schema)
