"""Shorten stretches of a text that repeat over and over to one turn of what they repeat."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seriesmill.llm import suffix_runs
from seriesmill.llm.shared import ship_by_value

TEXTS_AT_ONCE = 256
LEAST_WORDS = 6
LEAST_PERIODS = 4

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

ship_by_value(__name__)
ship_by_value(suffix_runs.__name__)


def collapse_text(text: str | None, least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text and its words, less those that a run holds after its first period."""
    words = (text or "").encode().split()  # bytes are split at ASCII white space alone
    numbers = defaultdict(count().__next__)
    runs = suffix_runs.find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)),
                                 least_words, least_periods)
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode()


def collapse_repetition(docs: DataFrame, least_words: int = LEAST_WORDS,
                        least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``docs`` (doc_id, text) to doc_id, ``runs`` and ``collapsed``, the text without their later periods.

    A run (start, length and period in words, the first word being 0) is a
    stretch that repeats its first ``period`` words, at least ``least_periods``
    times and for ``least_words`` words, and can't be extended. Words are parted
    by ASCII white space and joined by one space. A null text has no words; a
    repeated row is treated like any other, and an empty table gives no rows.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                runs, texts = zip(*(collapse_text(text, least_words, least_periods)
                                    for text in part.column("text").to_pylist()))
                named = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(named, RUNS), pa.array(texts, pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")
