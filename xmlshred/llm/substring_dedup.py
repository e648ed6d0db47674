"""Remove passages that occur more than once in a corpus.

The corpus is dealt into reference blocks of a few megabytes. Each block gets a
sorted index of its word windows, and every document is parsed against the
indexes of all blocks, its own included: a factor is the longest run of words
whose every window is indexed at another place. Since a factor ends where the
next window is not found, windows that cross a factor's end are judged too, and
the factors of a document are exactly its words inside repeated windows.

Only index entries travel between blocks, cut by hash range, and one bit for
each entry travels back. A passage that a third of all documents share is one
entry in each block's index, so no task gathers its copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from .tables import without
from .words import Words, runs_of, words_of

_BLOCK, _RANGE, _WORDS, _REMOVED, _KEPT = "_block", "_range", "n_words", "n_removed", "kept_text"


def remove_repeats(docs: DataFrame, window: int = 35, block_bytes: int = 6 << 20,
                   range_entries: int = 1 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` is the text without the words covered by a window of ``window``
    words that also starts elsewhere in the corpus, the same document included;
    what stood between two removed passages keeps its own spacing, and a space
    joins the parts. Null and empty texts have no words and give an empty
    ``kept_text``; texts shorter than the window stay whole. Repeated rows are
    copies of each other. Input columns named like the three new ones are
    replaced. ``block_bytes`` of text and ``range_entries`` index entries bound
    what one task holds."""
    docs = without(docs, _WORDS, _REMOVED, _KEPT, _BLOCK)
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    bits = max(0, (size // 6 // range_entries).bit_length())
    dealt = docs.withColumn(_BLOCK, F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def index(table: pa.Table) -> pa.Table:
        """The block's distinct windows, in order, a row for each hash range."""
        found = np.unique(_windows(words_of(table["text"]), window)[0])
        cuts = _cuts(found, bits)
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({
            _BLOCK: np.full(len(full), table[_BLOCK][0].as_py()), _RANGE: full,
            "entries": pa.array([_planes(found[cuts[r]:cuts[r + 1]]) for r in full], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        """For each block's entries of one range, a bit that tells whether another block has the entry."""
        parts = [_values(e.as_buffer()) for e in table["entries"]]
        every = np.sort(np.concatenate(parts))
        shared = every[1:][every[1:] == every[:-1]]
        return pa.table({
            _BLOCK: table[_BLOCK], _RANGE: table[_RANGE],
            "found": pa.array([np.packbits(_among(p, shared)).tobytes() for p in parts], pa.binary())})

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = words_of(table["text"])
        windows, starts = _windows(words, window)
        entries, place, times = np.unique(windows, return_inverse=True, return_counts=True)
        repeated = times > 1
        cuts = _cuts(entries, bits)
        for r, found in zip(answers[_RANGE].to_pylist(), answers["found"]):
            lo, hi = cuts[r], cuts[r + 1]
            repeated[lo:hi] |= np.unpackbits(np.frombuffer(found.as_buffer(), np.uint8), count=hi - lo).astype(bool)
        gone = cover(starts[repeated[place]], window, len(words))
        n = np.diff(words.first)
        total = np.concatenate([[0], np.cumsum(gone)])
        removed = total[words.first[1:]] - total[words.first[:-1]]
        kept = [_kept(words, i, gone, removed[i]) for i in range(table.num_rows)]
        out = table.drop_columns([_BLOCK])
        for name, values in ((_WORDS, pa.array(n, pa.int64())), (_REMOVED, pa.array(removed, pa.int64())), (_KEPT, pa.array(kept, pa.binary()).cast(pa.string()))):
            out = out.append_column(name, values)
        return out

    entries = dealt.groupBy(_BLOCK).applyInArrow(index, f"{_BLOCK} long, {_RANGE} long, entries binary")
    answers = entries.groupBy(_RANGE).applyInArrow(compare, f"{_BLOCK} long, {_RANGE} long, found binary")
    schema = T.StructType([*docs.schema.fields, T.StructField(_WORDS, T.LongType()),
                           T.StructField(_REMOVED, T.LongType()), T.StructField(_KEPT, T.StringType())])
    return dealt.groupBy(_BLOCK).cogroup(answers.groupBy(_BLOCK)).applyInArrow(parse, schema)


def cover(starts: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the factors that begin at the given window starts:
    successive windows form one factor, which ends with its last window."""
    depth = np.zeros(n + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + window, -1)
    return np.cumsum(depth[:-1]) > 0


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that lie in one document, and the word where each starts."""
    inside = np.zeros(len(words) + 1, np.int32)
    n = np.diff(words.first)
    long = n >= window
    np.add.at(inside, words.first[:-1][long], 1)
    np.add.at(inside, words.first[1:][long] - window + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    return (runs_of(words.hashes(), window)[starts] if len(starts) else np.zeros(0, np.uint64)), starts


def _kept(words: Words, i: int, gone: np.ndarray, removed: int) -> bytes:
    data = words.data
    if not removed:
        return data[words.bounds[i]:words.bounds[i + 1]].tobytes()
    lo, hi = words.first[i], words.first[i + 1]
    stay = np.concatenate([[False], ~gone[lo:hi], [False]])
    edges = np.flatnonzero(stay[1:] != stay[:-1]) + lo
    return b" ".join(data[words.start[a]:words.end[b - 1]].tobytes() for a, b in zip(edges[::2], edges[1::2]))


def _cuts(entries: np.ndarray, bits: int) -> np.ndarray:
    """Where each of ``2 ** bits`` equal hash ranges begins among sorted entries."""
    edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
    return np.concatenate([np.searchsorted(entries, edges), [len(entries)]])


def _among(values: np.ndarray, those: np.ndarray) -> np.ndarray:
    if not len(those):
        return np.zeros(len(values), bool)
    return those[np.minimum(np.searchsorted(those, values), len(those) - 1)] == values


def _planes(values: np.ndarray) -> bytes:
    """Sorted values with their first bytes together, then the second and so on,
    since the high bytes of neighbours repeat and compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(planes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1)
