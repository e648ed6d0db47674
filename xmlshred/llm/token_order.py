"""Token sequences in the order in which training reads them.

Texts become tokens once, back to back in sequences of equal length. Sequence
number ``i`` of ``n`` goes to slot ``permute(i, n, key)``, a keyed permutation that
needs no table, so any slot can be worked out from the key alone. Slots are cut
into shards of equal size by range. Since all sequences have the same number of
bytes, a reader that stopped at some slot goes on from a position in one file.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .permute import permute
from .shared_files import opened, written
from .tables import stage

#: How a byte-level vocabulary splits text before merging; no run gives anything back.
PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END = 50256
_ENCODERS: dict[str, Callable[[str], list[int]]] = {}


def encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """The tokenizer of a rank file, loaded once in each process."""
    if vocabulary not in _ENCODERS:
        import tiktoken

        with open(vocabulary, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        _ENCODERS[vocabulary] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return _ENCODERS[vocabulary]


SHUFFLE_LEVEL = 9  # of zstd; sequences are compressed one by one for the shuffle


def training_order(docs: DataFrame, key: int, length: int = 2048, shard_sequences: int = 4096, vocabulary: str | None = None) -> DataFrame:
    """All tokens of ``docs`` in training order: ``slot``, ``shard``, ``position`` (the
    byte where the sequence begins in its shard), ``doc_ids`` (the documents that it
    holds parts of), ``n_tokens`` and ``tokens`` (``length`` little-endian 16-bit ids).

    An end token follows each document. The last sequence of each input partition
    is filled up with end tokens, which ``n_tokens`` leaves out. Null texts are left
    out; empty ones are an end token. Each shard is sorted and lies in one
    partition. ``vocabulary`` is a rank file present on all machines; without it,
    the 50,256-rank one in the folder that TOKENIZER_DIR names is read."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def tokenised(batches) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(vocabulary), TaskContext.get().partitionId()
        held, size, ids, number = [], 0, [], 0

        def batch(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(rows), pa.int32()), *(pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary())))],
                ["part", "number", "doc_ids", "n_tokens", "tokens"])

        rows = []
        for whole in batches:
            for doc_id, text in zip(whole.column("doc_id").to_pylist(), whole.column("text")):
                tokens = np.array([*encode(text.as_py()), END], "<u2")
                ids.append(doc_id)
                held.append(tokens)
                size += len(tokens)
                if size >= length:
                    joined = np.concatenate(held)
                    for at in range(0, size - length + 1, length):
                        rows.append((number, ids if at == 0 else [doc_id], length, joined[at:at + length].tobytes()))
                        number += 1
                    rest = size % length
                    held, size, ids = [joined[len(joined) - rest:]], rest, [doc_id] * bool(rest)
                    if len(rows) >= 1024:
                        yield batch(rows)
                        rows = []
        if size:
            rows.append((number, ids, size, np.concatenate([*held, np.full(length - size, END, "<u2")]).tobytes()))
        if rows:
            yield batch(rows)

    sequences = stage(docs.select("doc_id", "text").where(F.col("text").isNotNull()).mapInArrow(
        tokenised, "part int, number long, doc_ids array<long>, n_tokens int, tokens binary"), "token-sequences")
    counts = {r["part"]: r["count"] for r in sequences.groupBy("part").count().collect()}
    first = np.zeros(max(counts, default=0) + 2, np.int64)
    for part, n in counts.items():
        first[part + 1] = n
    first = np.cumsum(first)
    total = int(first[-1])

    @F.pandas_udf("long")
    def slot(part: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(permute(first[part.to_numpy()] + number.to_numpy(), total, key))

    @F.pandas_udf("binary")
    def small(tokens: pd.Series) -> pd.Series:
        codec = pa.Codec("zstd", compression_level=SHUFFLE_LEVEL)
        return tokens.map(lambda t: codec.compress(t, asbytes=True))

    @F.pandas_udf("binary")
    def plain(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda t: pa.decompress(t, length * 2, codec="zstd", asbytes=True))

    shards = max(1, -(-total // shard_sequences))
    return (sequences.withColumn("slot", slot("part", "number"))
            .select("slot", F.floor(F.col("slot") / shard_sequences).cast("long").alias("shard"),
                    (F.col("slot") % shard_sequences * length * 2).alias("position"), "doc_ids", "n_tokens", small("tokens").alias("tokens"))
            .repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot").withColumn("tokens", plain("tokens")))


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write the result of :func:`training_order` as files of nothing but token ids,
    ``<folder>/<shard>.bin``; returns ``shard``, ``path``, ``first_slot`` and ``sequences``."""

    def write(batches):
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("shard", "slot", "tokens"))))
        row = next(rows, None)
        while row is not None:
            shard, first, n = row[0], row[1], 0
            path = f"{folder}/{shard:08d}.bin"
            with written(path) as out:
                while row is not None and row[0] == shard:
                    out.write(row[2])
                    n, row = n + 1, next(rows, None)
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (shard, path, first, n)], ["shard", "path", "first_slot", "sequences"])

    return stage(ordered.select("shard", "slot", "tokens").mapInArrow(write, "shard long, path string, first_slot long, sequences long"), "token-shards")


def read_from(folder: str, slot: int, length: int, shard_sequences: int) -> Iterator[np.ndarray]:
    """Sequences from ``slot`` on to the end of its shard, as a resumed training run reads them."""
    with opened(f"{folder}/{slot // shard_sequences:08d}.bin") as file:
        file.seek(slot % shard_sequences * length * 2)
        while data := file.read(length * 2):
            yield np.frombuffer(data, "<u2")
