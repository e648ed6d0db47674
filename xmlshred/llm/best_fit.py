"""Pack documents into sequences of bounded length.

Best fit, longest first: a document goes to the fullest sequence that has room
for it and allows it. A sequence allows no second document of the same duplicate
cluster and at most a few of the same source. Sequences are kept by the room
they have left, as bit sets, one bit for each sequence; so are the sequences
that hold a source or a cluster. The search starts at the room just large enough
and moves on to the next larger until a compatible sequence is found.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .words import words_of


class Bins:
    """Open sequences of ``capacity`` words, searched by the room left in them."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.rooms: list[int] = []  # the different rooms left, ascending
        self.with_room: dict[int, int] = defaultdict(int)
        self.of_cluster: dict[object, int] = defaultdict(int)
        self.of_source: dict[object, list[int]] = defaultdict(lambda: [0] * per_source)  # by documents held
        self.count = 0

    def place(self, size: int, source: object, cluster: object) -> int:
        held, barred = self.of_source[source], self.of_cluster[cluster]
        barred |= held[-1]
        for room in self.rooms[bisect_left(self.rooms, size):]:
            if fits := self.with_room[room] & ~barred:
                bit = fits & -fits
                self.with_room[room] ^= bit
                if not self.with_room[room]:
                    self.rooms.pop(bisect_left(self.rooms, room))
                break
        else:
            bit, room = 1 << self.count, self.capacity
            self.count += 1
        left = room - size
        if left:
            if not self.with_room[left]:
                insort(self.rooms, left)
            self.with_room[left] |= bit
        self.of_cluster[cluster] |= bit
        for i, having in enumerate(held):
            if not having & bit:
                held[i] |= bit
                break
        return bit.bit_length() - 1


def pack(items: Iterable[tuple[int, object, object]], capacity: int, per_source: int) -> list[int]:
    """The sequence of each ``(size, source, cluster)``; no size is over ``capacity``."""
    items, bins = list(items), Bins(capacity, per_source)
    out = [0] * len(items)
    for i in sorted(range(len(items)), key=lambda i: -items[i][0]):
        out[i] = bins.place(*items[i])
    return out


def pack_documents(docs: DataFrame, capacity: int = 4096, per_source: int = 4, cluster: str | None = None,
                   group_bytes: int = 6 << 20) -> DataFrame:
    """Sequences of at most ``capacity`` words: ``sequence_id``, ``n_words``,
    ``doc_ids`` (in the order of their text) and ``text``, parts joined by an
    empty line.

    A document longer than ``capacity`` is cut into full sequences and a rest,
    which is packed like a document. ``cluster`` names the column whose equal
    values are duplicates of each other; without it, equal texts are. Texts that
    are null or have no words take no room and are in no sequence. Null sources
    count as one source, null clusters as different ones.

    Documents are dealt at random into groups of about ``group_bytes``, packed
    independently: one source or cluster may hold most rows without a large task."""
    size, = docs.agg(F.sum(F.octet_length("text") + 64)).first()
    groups = max(1, -(-(size or 0) // group_bytes))
    same = F.col(f"`{cluster}`").cast("string") if cluster else F.md5("text")
    items = docs.select("doc_id", "source", "text", same.alias("cluster")).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
    return items.groupBy("group").applyInArrow(
        _packer(capacity, per_source), "sequence_id string, n_words long, doc_ids array<long>, text string")


def _packer(capacity: int, per_source: int) -> Callable[[pa.Table], pa.Table]:
    def pack_group(table: pa.Table) -> pa.Table:
        words = words_of(table["text"])
        data, first = words.data, words.first.tolist()
        ids, sources, clusters = (table[c].to_pylist() for c in ("doc_id", "source", "cluster"))
        parts = [(i, a, min(a + capacity, first[i + 1])) for i in range(len(ids)) for a in range(first[i], first[i + 1], capacity)]
        parts.sort(key=lambda p: (p[1] - p[2], ids[p[0]] is None, ids[p[0]] or 0, p[1]))
        placed = pack(((b - a, sources[i], (i, None) if clusters[i] is None else clusters[i]) for i, a, b in parts), capacity, per_source)
        held: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for at, part in zip(placed, parts):
            held[at].append(part)
        group = table["group"][0].as_py()
        text = lambda a, b: data[words.start[a]:words.end[b - 1]].tobytes()
        rows = sorted(held.items())
        return pa.table({
            "sequence_id": pa.array([f"{group}-{k}" for k, _ in rows], pa.string()),
            "n_words": pa.array([sum(b - a for _, a, b in ps) for _, ps in rows], pa.int64()),
            "doc_ids": pa.array([[ids[i] for i, _, _ in ps] for _, ps in rows], pa.list_(pa.int64())),
            "text": pa.array([b"\n\n".join(text(a, b) for _, a, b in ps) for _, ps in rows], pa.binary()).cast(pa.string())})

    return pack_group
