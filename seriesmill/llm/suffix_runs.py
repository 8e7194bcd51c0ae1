"""Runs of repetition in a sequence, from a suffix automaton whose tree of suffix links is a link-cut tree.

The nodes from the root to the node of a prefix are that prefix's suffixes. An
access joins them to one path and marks it with the prefix's end. On the way it
meets the paths of earlier ends: each gives the longest suffix that was last seen
there. If the way back to that end is no longer than the suffix, the two lie side
by side or overlap, which is a repetition with that distance as its period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GROUP = 4  # words per group when looking for stretches that may hold a run, or fewer for short runs


class SuffixTree:
    """The suffix-link tree of a sequence's suffix automaton; node 0 stands for none, the root included."""

    def __init__(self, words: list[int]):
        self.length, self.up = [0], [0]
        ways: list[dict[int, int]] = [{}]
        self.prefixes, last = [], 0
        length, up = self.length, self.up
        for word in words:
            new, at = len(length), last
            length.append(length[last] + 1)
            up.append(0)
            ways.append({})
            while word not in ways[at]:
                ways[at][word] = new
                if not at:
                    break
                at = up[at]
            else:
                to = ways[at][word]
                if length[to] > length[at] + 1:  # only its shorter strings also end here
                    split = len(length)
                    length.append(length[at] + 1)
                    up.append(up[to])
                    ways.append(ways[to].copy())
                    up[to] = split
                    while ways[at].get(word) == to:
                        ways[at][word] = split
                        if not at:
                            break
                        at = up[at]
                    to = split
                up[new] = to
            self.prefixes.append(new)
            last = new
        # Each path is a splay tree by depth; its root holds the end at which the path was last seen.
        self.shallow, self.deep, self.seen = [0] * len(up), [0] * len(up), [-1] * len(up)

    def _splay(self, node: int) -> None:
        """Make ``node`` the root of its path's splay tree."""
        up, shallow, deep = self.up, self.shallow, self.deep

        def lift(x: int) -> None:
            over = up[x]
            above = up[over]
            if above:
                if shallow[above] == over:
                    shallow[above] = x
                elif deep[above] == over:
                    deep[above] = x
                else:
                    self.seen[x] = self.seen[over]
            else:
                self.seen[x] = self.seen[over]
            near, far = (shallow, deep) if shallow[over] == x else (deep, shallow)
            inner = near[over] = far[x]
            if inner:
                up[inner] = over
            far[x], up[over], up[x] = over, x, above

        while (over := up[node]) and (shallow[over] == node or deep[over] == node):
            above = up[over]
            if above and (shallow[above] == over or deep[above] == over):
                lift(over if (shallow[over] == node) == (shallow[above] == over) else node)
            lift(node)

    def access(self, end: int) -> Iterator[tuple[int, int]]:
        """(end, length) of the longest suffixes of the prefix at ``end`` by where they were last seen; marks them seen here."""
        node, below = self.prefixes[end], 0
        while node:
            self._splay(node)
            seen, rest = self.seen[node], self.deep[node]
            if seen >= 0:
                yield seen, self.length[node]
            if rest:
                self.seen[rest] = seen
            self.deep[node] = below
            below, node = node, self.up[node]
        self.seen[below] = end


def runs_within(words: list[int], start: int, end: int, least_length: int, periods: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs whose first ``periods`` periods lie in ``words[start:end]``."""
    tree, runs, ends = SuffixTree(words[start:end]), [], {}
    for at in range(end - start):
        for seen, length in tree.access(at):
            period = at - seen
            if length < (periods - 1) * period or ends.get(period, 0) > start + at:
                continue
            first, last = start + at - period, start + at + 1
            while first and words[first - 1] == words[first - 1 + period]:
                first -= 1
            while last < len(words) and words[last] == words[last - period]:
                last += 1
            ends[period] = last
            if last - first >= least_length:
                runs.append((first, last - first, period))
    return runs


def repetitive_stretches(words: np.ndarray, least_length: int, periods: int) -> list[tuple[int, int]]:
    """Stretches of ``words`` that hold all runs; elsewhere no group of words comes back soon enough for one.

    In a run of period p, every group of words from the second period on was
    last seen at most p words before. Periods are taken from one power of two to
    the next.
    """
    def words_after_first(low: int) -> int:
        """The fewest words behind the first period, for periods from ``low`` to its double."""
        return min(max(least_length, periods * p) - p for p in range(low, min(2 * low, max(low, least_length) + 1)))

    group = min(GROUP, *(words_after_first(1 << i) for i in range(least_length.bit_length() + 1)))
    hashes = np.zeros(max(len(words) - group + 1, 0), np.uint64)
    for i in range(group):  # equal groups have equal hashes; others may too, which only adds stretches
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i:len(hashes) + i].astype(np.uint64) + np.uint64(1)
    order = np.argsort(hashes, kind="stable")
    again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    places, back = order[again + 1], order[again + 1] - order[again]
    by_place = np.argsort(places)
    places, back = places[by_place], back[by_place]
    found, low = [], 1
    while periods * low <= len(words) and len(places):
        near = places[back < 2 * low]
        cuts = np.flatnonzero(np.diff(near, prepend=-2, append=len(words) + 1) != 1)
        firsts, lasts = near[cuts[:-1]], near[cuts[1:] - 1]
        long = lasts - firsts + 1 >= words_after_first(low) - group + 1
        found += zip(np.maximum(firsts[long] - 2 * low, 0).tolist(), (lasts[long] + group).tolist())
        low *= 2
    stretches = []
    for first, last in sorted(found):
        if stretches and first <= stretches[-1][1]:
            stretches[-1][1] = max(last, stretches[-1][1])
        else:
            stretches.append([first, last])
    return [(first, last) for first, last in stretches]


def find_runs(words: np.ndarray, least_length: int = 6, periods: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run in ``words`` by start and period.

    A run is a stretch with a smallest period that can't be extended without
    breaking it, at least ``periods`` (2 or more) periods and ``least_length`` words long.
    """
    listed = words.tolist()
    return sorted({run for start, end in repetitive_stretches(words, least_length, periods)
                   for run in runs_within(listed, start, end, least_length, periods)})
