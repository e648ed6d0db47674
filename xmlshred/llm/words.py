"""Words of Arrow text batches as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, so the words of a text are those of
``text.encode().split()``. Everything here works on whole batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The pattern of one word, for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
#: The pattern of the space between words.
GAP = r"[\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PIECE = 1 << 20  # bytes hashed at a time
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown as needed."""

    def __init__(self, base: int = _BASE):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(10, (n - 1).bit_length())
            for name, b in (("up", self.base), ("down", pow(self.base, -1, 1 << 64))):
                row = np.full(size, b, np.uint64)
                row[0] = 1
                setattr(self, name, np.cumprod(row, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_POWERS = Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets where each begins
    and the last ends. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if offsets else np.zeros(1, np.int64)
    all_bytes = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return all_bytes[at[0]:at[-1]], at - at[0]


class Words:
    """The words of several texts: ``start`` and ``end`` byte positions, and
    ``first[i]:first[i + 1]``, the words of text ``i``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        solid = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before = np.ones(len(data), bool)
        after = np.ones(len(data), bool)
        if len(data):
            before[1:] = ~solid[:-1] | edge[1:-1]
            after[:-1] = ~solid[1:] | edge[1:-1]
        self.start = np.flatnonzero(solid & before)
        self.end = np.flatnonzero(solid & after) + 1
        self.first = np.searchsorted(self.start, bounds)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal in every process."""
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(self):
            at = int(self.start[i])
            j = max(i + 1, int(np.searchsorted(self.end, at + _PIECE, "right")))
            part = self.data[at:int(self.end[j - 1])]
            up, down = _POWERS.upto(len(part) + 1)
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_CODE[part] * up[:-1], dtype=np.uint64, out=total[1:])
            s, e = self.start[i:j] - at, self.end[i:j] - at
            out[i:j] = (total[e] - total[s]) * down[s]
            i = j
        return mix(out + (self.end - self.start).astype(np.uint64))


def words_of(column: pa.Array) -> Words:
    return Words(*text_bytes(column))


def runs_of(hashes: np.ndarray, length: int, powers: Powers = Powers(0xD6E8FEB86659FD93)) -> np.ndarray:
    """A hash of every run of ``length`` successive values."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers.upto(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], dtype=np.uint64, out=total[1:])
    return mix((total[length:] - total[:n]) * down[:n])


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text, or one row."""
    _, at = text_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j
