"""Runs of repetition against a search of every period; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from seriesmill.llm import collapse_runs, suffix_runs


def runs_by_period(words, least_length, periods):
    """Every maximal stretch with a smallest period, found by comparing words that lie it apart."""
    found = []
    for p in range(1, len(words) // periods + 1):
        same = [words[i] == words[i + p] for i in range(len(words) - p)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                part = words[start:i + p]
                smaller = any(part[q:] == part[:-q] for q in range(1, p))
                if len(part) >= max(least_length, periods * p) and not smaller:
                    found.append((start, len(part), p))
                start = None
    return sorted(found)


@pytest.mark.parametrize("least_length, periods", [(6, 4), (2, 2), (5, 3), (9, 2)])
def test_runs_equal_those_of_every_period(least_length, periods):
    draw = random.Random(least_length)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randrange(50))]
        if words and draw.random() < 0.5:
            first = draw.randrange(len(words))
            period = draw.randrange(1, 9)
            words = [w if i < first else words[first + (i - first) % period] if first + period <= len(words) else w
                     for i, w in enumerate(words)]
        assert suffix_runs.find_runs(np.array(words, int), least_length, periods) == \
            runs_by_period(words, least_length, periods), words


def test_long_runs_are_found_whole():
    draw = np.random.default_rng(0)
    part = draw.integers(0, 3000, 9_000)
    words = np.concatenate([draw.integers(3000, 6000, 500), np.resize(part, 40_000), [7000]])
    assert suffix_runs.find_runs(words) == [(500, 40_000, 9_000)]


def test_repetition_is_cut_to_one_period(spark):
    texts = {1: "so it  is" + " no" * 9 + "\nend", 2: None, 3: "", 4: "a b " * 5 + "a", 5: "a b c d", 6: "a b " * 3,
             7: "é x y " * 6, 8: "w " * 200_000}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] + [(4, texts[4], "clash")],
                                 "doc_id long, text string, runs string")
    rows = collapse_runs.collapse_repetition(docs).collect()
    assert sorted((r.doc_id, r.collapsed, [tuple(run) for run in r.runs]) for r in rows) == [
        (1, "so it is no end", [(3, 9, 1)]), (2, "", []), (3, "", []), (4, "a b", [(0, 11, 2)]), (4, "a b", [(0, 11, 2)]),
        (5, "a b c d", []), (6, "a b a b a b", []), (7, "é x y", [(0, 6, 1)]), (8, "w", [(0, 200_000, 1)])]
    assert collapse_runs.collapse_repetition(docs.limit(0)).count() == 0
