"""Static binary-fuse filters: membership of 64-bit keys at about 9 bits a key.

Every key maps to three slots in neighbouring segments, and the exclusive or
of the slots' bytes gives the key's fingerprint.  A key of the set is always
found; another one passes with probability 1/256.
"""

from __future__ import annotations

import math

import numpy as np

_HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("span", "<u4")])


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of the keys."""
    h = keys + np.uint64(seed)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, span: int) -> np.ndarray:
    """The three slots of each hash, as rows; one in each of three neighbouring segments."""
    mask = np.uint64(segment - 1)
    first = ((h >> np.uint64(32)) * np.uint64(span)) >> np.uint64(32)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _fingerprints(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(32))) & np.uint64(0xFF)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of uint64 keys (repeats count once)."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    span = max(1, math.ceil(n * factor / segment) - 2) * segment
    seed = 1
    while True:
        h = _mixed(keys, seed)
        slots = _slots(h, segment, span)
        order = _peel(slots, span + 2 * segment)
        if order is not None:
            break
        seed += 1
        if seed % 10 == 0:  # tiny sets sometimes need more room
            span += segment
    table = np.zeros(span + 2 * segment, np.uint8)
    prints = _fingerprints(h)
    for peeled, own in reversed(order):
        a, b, c = slots[:, peeled]
        table[own] = prints[peeled] ^ table[a] ^ table[b] ^ table[c]
    return np.array([(seed, segment, span)], _HEADER).tobytes() + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, their own slots): each key is alone in its slot once all
    earlier rounds are gone.  None if some keys never are."""
    ids = np.arange(slots.shape[1])
    count = np.bincount(slots.ravel(), minlength=size)
    mixed = np.zeros(size, np.int64)
    for row in slots:
        np.bitwise_xor.at(mixed, row, ids)
    order, left = [], len(ids)
    single = np.flatnonzero(count == 1)
    while len(single):
        peeled, at = np.unique(mixed[single], return_index=True)
        order.append((peeled, single[at]))
        left -= len(peeled)
        touched = slots[:, peeled].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(mixed, touched, np.tile(peeled, 3))
        touched = np.unique(touched)
        single = touched[count[touched] == 1]
    return None if left else order


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each uint64 key, whether the filter may hold it."""
    head = np.frombuffer(filter_bytes, _HEADER, 1)[0]
    table = np.frombuffer(filter_bytes, np.uint8, offset=_HEADER.itemsize)
    h = _mixed(keys, int(head["seed"]))
    a, b, c = _slots(h, int(head["segment"]), int(head["span"]))
    return (table[a] ^ table[b] ^ table[c]) == _fingerprints(h)
