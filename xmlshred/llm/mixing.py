"""Mix the sources of a corpus in stated proportions.

The words of each source, document after document, are packed into blocks of a
fixed number of words. The mix is a row of slots, dealt over output shards: a
multinomial draw says how many slots of a shard each source fills, a source's
slots run through its blocks in a pseudorandom order that changes with every
pass, and the slots are joined with the blocks by block number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .permute import permute
from .tables import without
from .words import WORD

_PLACE = ("source_rank", "bucket", "place", "size", "start", "text_hash")


@dataclass(frozen=True)
class Recipe:
    """``weights`` go to the sources in code point order, null last, and repeat.
    The targets add up to ``share`` of all words; no source is passed more than
    ``most_passes`` times. ``shards`` is the number of output shards, and a draw
    is held for each shard and source."""

    weights: Sequence[float] = (3, 1, 2)
    share: float = 1.5
    most_passes: int = 2
    block_words: int = 128
    shards: int = 256
    buckets: int = 1024
    seed: int = 17


def targets(sizes: Sequence[int], recipe: Recipe) -> list[float]:
    """Words wanted of each source. What a source can't give within
    ``most_passes`` goes to the others by weight, until all are within it."""
    caps = np.array(sizes, float) * recipe.most_passes
    weights = np.array([recipe.weights[i % len(recipe.weights)] for i in range(len(sizes))], float)
    out, left = np.zeros(len(sizes)), min(float(sum(sizes)) * recipe.share, float(caps.sum()))
    free = caps > 0
    while free.any():
        wanted = left * weights / weights[free].sum()
        full = free & (wanted >= caps)
        if not full.any():
            out[free] = wanted[free]
            break
        out[full] = caps[full]
        left -= caps[full].sum()
        free &= ~full
    return out.tolist()


def draw(quotas: np.ndarray, recipe: Recipe) -> np.ndarray:
    """Slots that each source fills in each shard: multinomial draws on what is
    left of the quotas, so that each quota is used up exactly by the last shard."""
    rng = np.random.default_rng(recipe.seed)
    left, out = quotas.astype(np.int64).copy(), np.zeros((recipe.shards, len(quotas)), np.int64)
    each = -(-int(left.sum()) // recipe.shards)
    for row in out:
        need = min(each, int(left.sum()))
        while need:
            if need == left.sum():
                got = left.copy()
            else:
                got = np.minimum(rng.multinomial(need, left / left.sum()), left)
            row += got
            left -= got
            need -= int(got.sum())
    return out


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, recipe: Recipe = Recipe(), with_text: bool = True) -> DataFrame:
    """The documents' parts in the mix, a row for each time that a part is used.

    Adds to the columns of ``docs``: ``size`` (words of the document),
    ``source_size`` and ``target`` (words of its source, and wanted of it),
    ``row_key`` (tells repeated rows apart), ``shard``, ``slot`` and ``block``
    (null where the mix leaves a part out), and ``taken`` (words of the part, 0
    if left out). With ``with_text``, ``text`` is the part's own text, with its
    spacing. Documents without words give one row with ``taken`` 0; a null source
    is a source of its own. Columns of ``docs`` with these names are replaced.

    The driver holds one row for each source and the counts of each shard.
    Within a source, documents are placed by bucket, so that a source with most
    of the rows is placed by many tasks."""
    docs = without(docs, "size", "source_size", "target", "row_key", "shard", "slot", "block", "taken", *_PLACE)
    sized = docs.withColumns({
        "size": _size(), "text_hash": F.xxhash64("text"),
        "bucket": F.pmod(F.xxhash64("doc_id", "text"), F.lit(recipe.buckets)).cast("int")})
    spark = docs.sparkSession
    sources = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sources = sorted(((r["source"], r["n"]) for r in sources), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [n for _, n in sources]
    wanted = targets(sizes, recipe)
    blocks = np.array([-(-n // recipe.block_words) for n in sizes], np.int64)
    quotas = np.array([min(recipe.most_passes * b, round(t * b / n)) if n else 0
                       for b, t, n in zip(blocks.tolist(), wanted, sizes)], np.int64)
    table = spark.createDataFrame(
        [(s, i, n, t) for i, ((s, n), t) in enumerate(zip(sources, wanted))],
        "mix_source string, source_rank int, source_size long, target double")
    ranked = sized.join(table, sized["source"].eqNullSafe(table["mix_source"])).drop("mix_source")

    inside = Window.partitionBy("source_rank", "bucket").orderBy("doc_id", "text_hash", "size")
    placed = ranked.withColumns({
        "place": F.row_number().over(inside),
        "start": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")})
    before = Window.partitionBy("source_rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranked.groupBy("source_rank", "bucket").agg(F.sum("size").alias("n"))
               .select("source_rank", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    placed = placed.join(offsets, ["source_rank", "bucket"]).withColumn("start", F.col("start") + F.col("offset"))
    parts = _parts(placed, recipe.block_words, with_text)
    slots = _slots(docs, blocks, quotas, recipe)
    mixed = parts.join(slots, ["source_rank", "block"], "left")
    kept = [c for c in docs.columns if c != "text" or not with_text]
    return mixed.select(
        *[F.col(f"`{c}`") for c in kept], *[F.col("part_text").alias("text")] * with_text,
        "size", "source_size", "target", F.struct("source_rank", "bucket", "place").alias("row_key"),
        "shard", "slot", F.when(F.col("slot").isNotNull(), F.col("block")).alias("block"),
        F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0).cast("long").alias("taken"))


def _parts(placed: DataFrame, length: int, with_text: bool) -> DataFrame:
    """A row for each block that a document lies in, with its words there."""
    first, last = F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size") - 1) / length)
    start, end = F.col("start"), F.col("start") + F.col("size")

    def part(words: Column | None, b: Column) -> Column:
        lo, hi = F.greatest(b * length, start), F.least((b + 1) * length, end)
        text = [] if words is None else [
            F.when(first == last, F.col("text")).otherwise(
                F.array_join(F.slice(words, (lo - start + 1).cast("int"), (hi - lo).cast("int")), "")).alias("part_text")]
        return F.struct(b.alias("block"), (hi - lo).alias("words"), *text)

    numbers = F.when(F.col("size") > 0, F.sequence(first, last))
    if not with_text:
        parts = F.transform(numbers, lambda b: part(None, b))
    else:  # the outer transform splits the text once for all parts
        spaced = F.when(first == last, F.array()).otherwise(F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)))
        parts = F.flatten(F.transform(F.array(spaced), lambda w: F.transform(numbers, lambda b: part(w, b))))
    return placed.withColumn("part", F.explode_outer(parts)).select("*", "part.*").drop("part")


def _slots(docs: DataFrame, blocks: np.ndarray, quotas: np.ndarray, recipe: Recipe) -> DataFrame:
    """The mix, slot by slot: which block of which source fills it."""
    counts = draw(quotas, recipe)
    sources = len(quotas)
    ends = np.cumsum(counts.reshape(-1))  # by shard, then source
    used = np.cumsum(counts, axis=0).reshape(-1) - counts.reshape(-1)  # slots of the source in earlier shards
    seed = recipe.seed

    def fill(batches):
        for batch in batches:
            slot = batch.column(0).to_numpy()
            cell = np.searchsorted(ends, slot, "right")
            shard, rank = cell // sources, cell % sources
            turn = used[cell] + slot - (ends[cell] - counts.reshape(-1)[cell])
            size = blocks[rank]
            key = (seed * 1_000_003 + rank) * 1_000_003 + turn // size
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), pa.array(slot, pa.int64()), pa.array(rank, pa.int32()),
                 pa.array(permute(turn % size, size, key), pa.int64())],
                ["shard", "slot", "source_rank", "block"])

    every = docs.sparkSession.range(int(quotas.sum()))
    return every.mapInArrow(fill, "shard int, slot long, source_rank int, block long")
