"""Training sequences of a fixed length with very little padding.

Documents are cut at full windows; only the rest of each is left to place. A
task then fills one window after another with the rests whose lengths come
closest to the window's capacity (see ``subset_packing``).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from seriesmill.llm import subset_packing, tokens
from seriesmill.llm.shared import read_table, ship_by_value
from seriesmill.session import materialize

WINDOW = 2048
END_OF_TEXT = 1
TOKENIZER = "byte_bpe_50k.json"
TEXTS_AT_ONCE = 500
ROWS_AT_ONCE = 1024  # pieces read or returned at a time, which may hold their ids
STOCK_ROWS = 8192  # rests to choose from at a time
LOOSE = 0.01  # windows with more padding than this share are filled again from the next stock

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

ship_by_value(__name__)
ship_by_value(tokens.__name__)
ship_by_value(subset_packing.__name__)


def cut_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) to pieces of at most ``window`` ids, each document's closing id included.

    A null text has the closing id only. Every executor must be able to read
    ``tokenizer_file``. With ``with_ids``, the pieces hold their ids as well.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokens.WordEncoder(tokenizer_file), END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows = batch.slice(first, TEXTS_AT_ONCE), []
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    for at in range(0, len(ids), 4 * window):
                        piece = ids[at:at + 4 * window]
                        rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                     *([np.frombuffer(piece, "<i4")] if with_ids else [])))
                yield pa.RecordBatch.from_arrays([pa.array(column, type=kind) for column, kind in
                                                  zip(zip(*rows), kinds)], names)

    schema = PIECE + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, window: int = WINDOW, stock_rows: int = STOCK_ROWS) -> DataFrame:
    """``pieces`` (length, ...) with sequence_id and the offset there; each piece lies in one sequence.

    Every task packs what it reads, a stock at a time. ``pieces`` should be a
    written table: a task that runs again then builds the same sequences.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        stock = None
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = pa.Table.from_batches([batch.slice(first, ROWS_AT_ONCE)])
                full = part["length"].to_numpy() == window
                whole, rest = np.flatnonzero(full), part.filter(~full)
                yield from place(part, whole, next_id + np.arange(len(whole)), np.zeros(len(whole), int))
                next_id += len(whole)
                stock = rest if stock is None else pa.concat_tables([stock, rest])
                if len(stock) >= stock_rows:
                    count, packed, stock = fill(stock, next_id, LOOSE)
                    yield from packed
                    next_id += count
        if stock is not None:
            yield from fill(stock, next_id, 1.0)[1]

    def place(rows: pa.Table, order: np.ndarray, sequence: np.ndarray, offset: np.ndarray) -> Iterator[pa.RecordBatch]:
        for first in range(0, len(order), ROWS_AT_ONCE):
            now = slice(first, first + ROWS_AT_ONCE)
            yield from (rows.take(order[now]).append_column("sequence_id", pa.array(sequence[now], pa.int64()))
                        .append_column("offset", pa.array(offset[now], pa.int64())).combine_chunks().to_batches())

    def fill(stock: pa.Table, next_id: int, loose: float) -> tuple[int, Iterator[pa.RecordBatch], pa.Table]:
        stock = stock.combine_chunks()
        lengths = stock["length"].to_numpy()
        windows = subset_packing.pack_lengths(lengths, window)
        again = [w for w in windows if window - lengths[w].sum() > loose * window]
        if sum(map(len, again)) > len(stock) // 2:  # these lengths don't go together any better
            again = []
        left = np.concatenate([np.empty(0, int), *again])
        kept = np.isin(np.arange(len(stock)), left, invert=True)
        windows = [w for w in windows if kept[w[0]]]
        order = np.concatenate([np.empty(0, int), *windows])
        sizes = np.array([len(w) for w in windows], int)
        before = np.cumsum(lengths[order]) - lengths[order]
        starts = np.cumsum(sizes) - sizes
        return len(windows), place(stock, order, np.repeat(next_id + np.arange(len(windows)), sizes),
                                   before - np.repeat(before[starts], sizes)), stock.take(left)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(pack, f"{fields}, sequence_id long, offset long")


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW,
               with_ids: bool = True) -> DataFrame:
    """``docs`` (doc_id, text, ...) as packed pieces; rows with a sequence_id in order of offset make a sequence.

    The tokenizer defaults to the byte-level one in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_pieces(materialize(cut_documents(docs, tokenizer_file, window, with_ids), "pieces"), window)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 2048 ids.

    Repeated rows are packed one by one; an empty table gives no rows.
    """
    packed = pack_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), with_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
