"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Two fingerprints within two bits have a value between them that is at most one bit from each.
So every distinct fingerprint is entered in a hash table under all values of the one-bit Hamming
balls of its segments, and fingerprints that meet under a value are verified by their complete
distance. At most 65 fingerprints can meet under one value, however many copies a text has.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import map_rows, stored, utf8
from farebox.llm.components import connected_components

BITS = 64
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit fingerprint: a bit is set if over half of the shingle hashes have it.

    Words are split at ASCII white space and A-Z count as a-z. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    ends = ends[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], seed) for a, b in
                  zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<i8")[0])


def simhash_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row."""
    def rows(batch):
        return {"doc_id": batch["doc_id"],
                "fingerprint": [simhash(t, shingle_words) for t in batch["text"]]}

    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                utf8(F.col(text_col)).alias("text")),
                    rows, "doc_id long, fingerprint long")


def fingerprint_links(prints: DataFrame, segments: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within two bits of each other."""
    width = BITS // segments
    flips = [np.int64(np.uint64(1 << (s * width + bit)).view(np.int64))
             for s in range(segments) for bit in range(width)]
    ball = F.explode(F.lit([0, *map(int, flips)]).cast("array<bigint>"))
    table = (prints.select("fingerprint", ball.alias("flip"))
             .withColumn("value", F.col("fingerprint").bitwiseXOR(F.col("flip"))))
    met = Window.partitionBy("value").orderBy("fingerprint")
    return (table.select("fingerprint", F.lag("fingerprint").over(met).alias("other"))
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= 2)
            .select(F.col("other").alias("a"), F.col("fingerprint").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the smallest id reachable over near-duplicate links.

    Texts are linked if their fingerprints differ in at most two bits. A null text is an empty
    one, and empty texts are copies of each other. Rows that repeat an id each get a result row.
    A row without an id takes part in linking; a component of such rows alone has a null id.
    """
    prints = stored(simhash_table(docs, id_col, text_col, shingle_words), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(distinct.select("fingerprint"))
    # xxhash64 maps 64-bit numbers one to one, and gives the nodes the random order that
    # connected_components wants.
    labels = connected_components(links.select(F.xxhash64("a").alias("a"),
                                               F.xxhash64("b").alias("b")))
    named = stored(distinct.withColumn("node", F.xxhash64("fingerprint")).join(labels, "node", "left")
                   .select("fingerprint", "first_id",
                           F.coalesce("component", "node").alias("component")), "simhash-named")
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(ids, "component").select("fingerprint", "component_id"),
                        "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
