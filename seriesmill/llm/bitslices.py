"""Hamming distances of many 64-bit values at once, on vertical bit planes.

Plane b holds bit b of all values, 64 values to a word. One XOR of a plane with
its own shifted copy gives that bit's difference for 64 pairs; carry-save
counters add the planes up, and words whose pairs all exceed the radius leave.
"""

from __future__ import annotations

import numpy as np

PLANES_PER_STEP = 8


def pack_bits(flags: np.ndarray, words: int) -> np.ndarray:
    """Flags along the last axis as little-endian 64-bit words, zero-padded."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    missing = [(0, 0)] * (packed.ndim - 1) + [(0, 8 * words - packed.shape[-1])]
    return np.ascontiguousarray(np.pad(packed, missing)).view(np.uint64)


def bit_planes(values: np.ndarray, words: int) -> np.ndarray:
    """The 64 bit planes of uint64 values, one row each."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return pack_bits(bits.T, words)


def near_at_offset(planes: np.ndarray, wanted: np.ndarray, offset: int, radius: int) -> np.ndarray:
    """Positions i, among the flagged ones, whose value and that at i + offset differ in at most ``radius`` bits."""
    skip, shift = divmod(offset, 64)
    words = planes.shape[1] - skip - 1
    lanes = pack_bits(wanted, planes.shape[1])[:words]
    at = np.flatnonzero(lanes)
    lanes = lanes[at]
    size = int(radius).bit_length()
    # The counters start so high that the (radius + 1)th difference overflows them.
    start = (1 << size) - 1 - radius
    counters = [np.full(len(at), -(start >> k & 1), np.int64).view(np.uint64) for k in range(size)]
    over = np.zeros(len(at), np.uint64)
    for first in range(0, 64, PLANES_PER_STEP):
        if not len(at):
            break
        rows = planes[first:first + PLANES_PER_STEP]
        other = rows[:, at + skip]
        if shift:
            other = other >> np.uint64(shift) | rows[:, at + skip + 1] << np.uint64(64 - shift)
        differs = rows[:, at] ^ other
        for one, two in zip(differs[::2], differs[1::2]):
            carries = [one, two]
            for k, counter in enumerate(counters):
                if len(carries) == 2:  # a full adder: three bits in, a sum and a carry out
                    one_two = carries[0] ^ carries[1]
                    carry = carries[0] & carries[1] | counter & one_two
                    counters[k] = counter ^ one_two
                else:
                    carry = counter & carries[0]
                    counters[k] = counter ^ carries[0]
                carries = [carry]
            for carry in carries:
                over |= carry
        open_words = (lanes & ~over) != 0
        if not open_words.all():
            at, lanes, over = at[open_words], lanes[open_words], over[open_words]
            counters = [c[open_words] for c in counters]
    near = np.unpackbits((lanes & ~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, lane = np.nonzero(near)
    return at[word] * 64 + lane


def connect_near(values: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """For each value the position of its component's first value.

    ``groups`` is sorted; two values are linked if they share a group and differ
    in at most ``radius`` bits. Pairs that are connected already are not compared
    again, so a dense group takes few passes.
    """
    root = np.arange(len(values))
    if len(values) < 2:
        return root
    _, group_start, sizes = np.unique(groups, return_index=True, return_counts=True)
    size_of = np.repeat(sizes, sizes)
    rows = np.flatnonzero(size_of > 1)
    packed, offset = 0, 0
    while True:
        offset += 1
        if not packed or 2 * np.count_nonzero(size_of[rows] > offset) < packed:
            rows = rows[size_of[rows] > offset]
            if not len(rows):
                return root
            words = len(rows) // 64 + 2
            planes, packed, own = bit_planes(values[rows], words), len(rows), groups[rows]
        if offset >= len(rows):
            return root
        parents = root[rows]
        wanted = (own[:-offset] == own[offset:]) & (parents[:-offset] != parents[offset:])
        if not wanted.any():
            if offset >= size_of[rows].max():
                return root
            continue
        hits = near_at_offset(planes, wanted, offset, radius)
        for a, b in zip(rows[hits], rows[hits + offset]):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        if len(hits):
            while (root[root] != root).any():
                root = root[root]
