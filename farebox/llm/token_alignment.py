"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes.

Both token lists of a text are reduced to the byte offsets where tokens end. The shorter list
searches the longer one by galloping: steps that double until they pass a value, then a binary
search of the last step. Offsets in both lists cut the tokens into groups, and the ranks found say
which tokens of the longer list each token of the shorter one overlaps. How many documents link two
tokens is then counted over the corpus, in blocks of texts that are small enough to hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farebox.llm.common import stored
from farebox.llm.tokens import (byte_bpe_ids, byte_bpe_sizes, piece_bpe, piece_sizes, piece_tokens,
                                tokenizer_folder)

#: Bits of a link's step: it goes on to the next token of A, of B, or (a new group) of both.
NEXT_A, NEXT_B, NEW_GROUP = 1, 2, 3
PAIR_BITS = 16
#: A block of texts ends with the one that brings it to either size.
BLOCK_CHARS, BLOCK_TEXTS = 1 << 20, 10_000
ALIGNED = ("block long, doc_ids array<long>, a_sizes array<int>, b_sizes array<int>, "
           "links array<int>, a_ids binary, b_ids binary, steps binary, pairs array<long>, "
           "docs array<long>")
SCORED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
          "count_sum long, groups string")


def gallop(values: np.ndarray, ends: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where in the ascending ``ends`` the first one that is not below each value stands.

    The search of each value starts at ``first``; the end at ``last`` is not below it.
    """
    low, high, step = first.copy(), first.copy(), 1
    behind = np.flatnonzero(ends[high] < values)
    while len(behind):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, last[behind])
        behind = behind[ends[high[behind]] < values[behind]]
        step *= 2
    unsure = np.flatnonzero(low < high)
    while len(unsure):
        middle = (low[unsure] + high[unsure]) >> 1
        below = ends[middle] < values[unsure]
        low[unsure[below]] = middle[below] + 1
        high[unsure[~below]] = middle[~below]
        unsure = unsure[low[unsure] < high[unsure]]
    return low


def link_steps(a_ends: np.ndarray, b_ends: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """The steps from each pair of overlapping tokens to the next, and how many each text has.

    ``a_ends`` and ``b_ends`` are byte offsets that go on from one text to the next, and the sizes
    count the tokens of each text.
    """
    short, ends, sizes, others, next_short, next_long = (
        (a_ends, b_ends, a_sizes, b_sizes, NEXT_A, NEXT_B) if len(a_ends) <= len(b_ends)
        else (b_ends, a_ends, b_sizes, a_sizes, NEXT_B, NEXT_A))
    if not len(short):
        return np.zeros(0, np.int8), sizes
    stop = np.cumsum(others)
    rank = gallop(short, ends, np.repeat(stop - others, sizes), np.repeat(stop - 1, sizes))
    common = ends[rank] == short
    # A token starts in the one that holds the end before it, or in the next if both end there.
    before = np.concatenate(([-1], rank[:-1]))
    fresh = np.concatenate(([True], common[:-1]))
    links = rank - before + ~fresh
    steps = np.full(links.sum(), next_long, np.int8)
    steps[np.cumsum(links) - links] = np.where(fresh, NEW_GROUP, next_short)
    return steps, _sums(links, sizes)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of the values of each text."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    stop = np.cumsum(sizes)
    return total[stop] - total[stop - sizes]


@dataclass
class Links:
    """The tokens of a block of texts and the steps between their links, as flat arrays.

    The sizes count the tokens of A, those of B and the links of each text.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    steps: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    sizes: np.ndarray

    def pairs(self) -> np.ndarray:
        """Both ids of each link: that of A above ``PAIR_BITS`` bits with that of B."""
        a_ids = self.a_ids[np.cumsum(self.steps & NEXT_A) - 1].astype(np.int64)
        return a_ids << PAIR_BITS | self.b_ids[np.cumsum(self.steps >> 1) - 1]

    def linked_texts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of ids, and how many texts link each."""
        text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        once = np.unique(text << 2 * PAIR_BITS | self.pairs())
        return np.unique(once & ((1 << 2 * PAIR_BITS) - 1), return_counts=True)

    def groups(self) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of A, a bar, ids of B."""
        new = np.flatnonzero(self.steps == NEW_GROUP)
        a_stop, b_stop = (np.append((np.cumsum(moves) - 1)[new][1:], len(ids)).astype(int)
                          for moves, ids in ((self.steps & NEXT_A, self.a_ids),
                                             (self.steps >> 1, self.b_ids)))
        out = np.empty(len(self.a_ids) + len(self.b_ids), object)
        if len(new):
            # Tokens of B before a token of A are those of earlier groups.
            for ids, stop, others, end in (
                    (self.a_ids, a_stop, np.append(0, b_stop[:-1]), "|"),
                    (self.b_ids, b_stop, a_stop, ";")):
                place = np.arange(len(ids)) + np.repeat(others, np.diff(stop, prepend=0))
                distinct, which = np.unique(ids, return_inverse=True)
                out[place] = np.array([f"{i}," for i in distinct], object)[which]
                out[place[stop - 1]] = np.array([f"{i}{end}" for i in distinct],
                                                object)[which[stop - 1]]
        stops = np.cumsum(self.a_sizes + self.b_sizes)
        parts = out.tolist()
        return ["".join(parts[a:b])[:-1] for a, b in zip([0, *stops], stops)]


def aligned_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer_dir: str | None = None) -> DataFrame:
    """A row for each block of texts: their tokens, links, and how many texts link two tokens.

    A is the byte-level BPE and reads the text after a space, B is the SentencePiece model, which
    puts that space itself. ``a_ids``, ``b_ids`` and ``steps`` are the flat arrays of ``Links`` as
    zstandard frames. Texts that are null or empty have no tokens, nor have those whose B tokens do
    not spell the text.
    """
    folder = tokenizer_folder(tokenizer_dir)

    def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        if text:
            b_ids = piece_bpe(folder).encode(text)
            if b"".join(map(piece_tokens(folder).__getitem__, b_ids)) == f" {text}".encode():
                return (byte_bpe_ids(f" {text}", folder, special=False).astype(np.uint16),
                        np.array(b_ids, np.uint16))
        return np.zeros(0, np.uint16), np.zeros(0, np.uint16)

    def aligned(block: int, ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
        a_ids, b_ids = zip(*map(tokens, texts))
        a_sizes, b_sizes = (np.array([len(i) for i in side]) for side in (a_ids, b_ids))
        a_all, b_all = np.concatenate(a_ids), np.concatenate(b_ids)
        steps, sizes = link_steps(np.cumsum(byte_bpe_sizes(folder)[a_all]),
                                  np.cumsum(piece_sizes(folder)[b_all]), a_sizes, b_sizes)
        pairs, linked = Links(a_all, b_all, steps, a_sizes, b_sizes, sizes).linked_texts()
        return pa.RecordBatch.from_pylist([dict(zip(arrow_schema.names, (
            block, ids, a_sizes, b_sizes, sizes,
            *(zstandard.compress(flat.tobytes()) for flat in (a_all, b_all, steps)),
            pairs, linked)))], schema=arrow_schema)

    arrow_schema = to_arrow_schema(StructType.fromDDL(ALIGNED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts, chars = TaskContext.get().partitionId() << 33, [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.to_pydict().values()):
                ids.append(doc_id)
                texts.append(text)
                chars += len(text or "")
                if chars >= BLOCK_CHARS or len(ids) >= BLOCK_TEXTS:
                    yield aligned(block, ids, texts)
                    block, ids, texts, chars = block + 1, [], [], 0
        if ids:
            yield aligned(block, ids, texts)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInArrow(run, ALIGNED)


def aligned_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links of the tokens of every text, rated by how common they are in all texts.

    ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every row. A link is a
    pair of tokens that share bytes, its count the number of rows with such a link of the same ids.
    ``n_best`` are the links that no other id of B beats for their id of A, and ``count_sum`` adds up
    the counts. ``groups`` lists the ids between offsets where tokens of both end.

    Texts without tokens (see ``aligned_tokens``) have zeros and an empty list. Rows that repeat an
    id are counted one by one.
    """
    blocks = stored(aligned_tokens(docs, id_col, text_col, tokenizer_dir), "aligned-tokens")
    found = blocks.select(F.col("block").alias("linked_in"),
                          F.inline(F.arrays_zip("pairs", "docs")).alias("pair", "docs"))
    # A token of A is linked to as many ids as B has at most, whatever the number of texts.
    counts = (found.groupBy("pair").agg(F.sum("docs").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(
                  Window.partitionBy(F.shiftright("pair", PAIR_BITS)))))

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        row, = block.to_pylist()
        links = Links(*(np.frombuffer(zstandard.decompress(row[name]), kind) for name, kind in
                        (("a_ids", np.uint16), ("b_ids", np.uint16), ("steps", np.int8))),
                      *(np.array(row[name]) for name in ("a_sizes", "b_sizes", "links")))
        pairs = known["pair"].to_numpy()
        order = np.argsort(pairs)
        at = order[np.searchsorted(pairs, links.pairs(), sorter=order)]
        columns = (links.a_sizes, links.b_sizes, _sums(links.steps == NEW_GROUP, links.sizes),
                   links.sizes, _sums(known["best"].to_numpy()[at], links.sizes),
                   _sums(known["count"].to_numpy()[at], links.sizes))
        return pa.table([pa.array(row["doc_ids"], pa.int64()),
                         *(pa.array(c, pa.int64()) for c in columns),
                         pa.array(links.groups(), pa.string())],
                        names=[field.split()[0] for field in SCORED.split(", ")])

    return (blocks.drop("pairs", "docs").groupBy("block")
            .cogroup(found.drop("docs").join(counts, "pair").groupBy("linked_in"))
            .applyInArrow(score, SCORED))
