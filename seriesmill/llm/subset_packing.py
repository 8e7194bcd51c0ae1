"""Fill windows of a fixed capacity from a stock of lengths, each as closely as the stock allows."""

from __future__ import annotations

import numpy as np


def fill_window(stock: dict[int, int], longest: int, capacity: int) -> dict[int, int]:
    """The counts of lengths that, with one piece of length ``longest``, come closest to ``capacity``.

    Bit s of ``reach`` says whether some pieces add up to s. Each step offers a
    number of pieces of one length; the walk back over the steps gives the counts.
    """
    room = capacity - longest
    reach, mask, steps = 1, (1 << room + 1) - 1, []
    for length, count in stock.items():
        if reach >> room:
            break
        if length > room:
            continue
        left, lot = min(count - (length == longest), room // length), 1
        while left > 0:
            lot = min(lot, left)
            steps.append((length, lot, reach))
            reach |= reach << length * lot & mask
            left, lot = left - lot, lot * 2
    total, used = reach.bit_length() - 1, {longest: 1}
    for length, lot, before in reversed(steps):
        if not before >> total & 1:
            total -= length * lot
            used[length] = used.get(length, 0) + lot
    return used


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Positions of ``lengths`` for each window, from the longest piece left and what fits it best."""
    order = np.argsort(-lengths, kind="stable")
    values, starts = np.unique(-lengths[order], return_index=True)
    piles = {int(-v): order[a:b].tolist() for v, a, b in zip(values, starts, [*starts[1:], len(order)])}
    stock = {length: len(pile) for length, pile in piles.items()}
    windows = []
    while stock:
        longest = next(iter(stock))
        window = []
        for length, count in fill_window(stock, longest, capacity).items():
            pile = piles[length]
            window += pile[-count:]
            del pile[-count:]
            stock[length] -= count
            if not stock[length]:
                del stock[length]
        windows.append(np.array(window))
    return windows
