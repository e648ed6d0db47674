"""Pseudorandom permutations of ``0 .. size - 1`` that need no table."""

from __future__ import annotations

import numpy as np

from .words import mix

_ROUNDS = 6
_U = np.uint64


def permute(index, size, key) -> np.ndarray:
    """Where a keyed Feistel network sends each index below its ``size``.

    The network permutes the smallest even number of bits that holds ``size``;
    a value that lands outside is sent through again (cycle-walking), at most
    a few times on average. The arguments broadcast against each other."""
    index, size, key = (a.astype(np.uint64) for a in np.broadcast_arrays(index, size, key))
    out = index.copy()
    bits = np.maximum(1, np.ceil(np.log2(np.maximum(size, _U(2)).astype(np.float64)) / 2)).astype(np.uint64)
    bits += (_U(1) << np.minimum(_U(2) * bits, _U(63))) < size
    left = np.arange(len(out.reshape(-1)))
    out, size, key, bits = out.reshape(-1), size.reshape(-1), key.reshape(-1), bits.reshape(-1)
    while len(left):
        x, b, k = out[left], bits[left], key[left]
        mask = (_U(1) << b) - _U(1)
        high, low = x >> b, x & mask
        for r in range(_ROUNDS):
            high, low = low, high ^ (mix(low + mix(k + _U(r + 1))) & mask)
        out[left] = (high << b) | low
        left = left[out[left] >= size[left]]
    return out.astype(np.int64).reshape(index.shape)
