"""Packing tokenized documents into training sequences of a fixed length.

Documents are dealt into groups, and each group is packed by best-fit decreasing. Dual feasible
functions give a lower bound on the sequences that a group needs; a group that meets its bound is
finished, and the others exchange documents and are packed again.
"""

from __future__ import annotations

import zlib
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import map_rows, stored
from farebox.llm.tokens import byte_bpe_ids, tokenizer_folder

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECE}, sequence_id long, offset long, gap long"


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, int, int]]:
    """``(start, length, crc32)`` of the pieces of a document; only the first may be short."""
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    starts = [0, *ends][:len(ends)]
    return [(a, b - a, zlib.crc32(ids[a:b].astype("<u4").tobytes())) for a, b in zip(starts, ends)]


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, tokenizer_dir: str | None = None, separator: int = 0
                 ) -> DataFrame:
    """One row per piece of each document: its ids followed by ``separator``.

    A null text is empty and gives the separator alone. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_folder(tokenizer_dir)

    def rows(batch):
        out = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = np.append(byte_bpe_ids(text or "", folder, special=True), np.uint32(separator))
            out += [(doc_id, n, *piece) for n, piece in enumerate(cut(ids, capacity))]
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*out)))

    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                F.col(text_col).alias("text")), rows, PIECE)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold ``lengths``, from two dual feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * size)
    # Lengths below a count nothing and those above capacity - a fill a sequence.
    a = np.arange(1, capacity // 2 + 1)
    filled = (number[-1] - number[capacity - a]) * capacity + total[capacity - a] - total[a - 1]
    bounds = [-(-int(filled.max()) // capacity), -(-int(total[-1]) // capacity)]
    # Lengths are rounded down to whole k-ths of a sequence, of k + 1 where they fit exactly.
    for k in range(1, 20):
        parts, rest = np.divmod(size * (k + 1), capacity)
        value = np.where(rest == 0, size * k, parts * capacity)
        bounds.append(-(-int((counts * value).sum()) // (k * capacity)))
    return max(bounds)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: the sequence and offset of each length, and how many sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some sequence has room for exactly r more tokens
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at, used = capacity, used, used + 1
        sequence[i], offset[i] = at, capacity - room
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return sequence, offset, used


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = 20_000, rounds: int = 3
         ) -> DataFrame:
    """``pieces`` with the sequence and the place there of each: ``sequence_id``, ``offset``.

    ``group_pieces`` is about how many are packed together. After ``rounds`` exchanges, groups
    above their lower bound stay as they are; an exchange that saves nothing ends the work sooner.
    """
    def packed(rows: DataFrame, turn: int) -> DataFrame:
        groups = max(1, round(rows.count() / group_pieces))

        def run(key: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
            lengths = frame["length"].to_numpy()
            at, offset, used = best_fit(lengths, capacity)
            return frame.drop(columns="group").assign(
                sequence_id=(turn << 56) + (int(key[0]) << 24) + at, offset=offset,
                gap=used - fewest_sequences(lengths, capacity))

        # Rows are dealt by their place in the stored files: no key can fill one group, and
        # the rows of an earlier group go to all the new ones.
        dealt = stored(rows.withColumn("group", F.monotonically_increasing_id() % groups),
                       "pieces-dealt")
        return stored(dealt.groupBy("group").applyInPandas(run, PACKED), "pieces-packed")

    def sequences(rows: DataFrame) -> int:
        return rows.where("offset = 0").count()

    done, rest = None, packed(stored(pieces, "pieces"), 0)
    for turn in range(1, rounds + 1):
        finished, gaps = rest.where("gap = 0"), rest.where("gap > 0")
        if gaps.isEmpty():
            break
        again = packed(gaps.drop("sequence_id", "offset", "gap"), turn)
        if sequences(again) >= sequences(gaps):
            break
        done, rest = finished if done is None else done.union(finished), again
    return (rest if done is None else done.union(rest)).drop("gap")
