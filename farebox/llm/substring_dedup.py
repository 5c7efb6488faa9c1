"""Removal of passages that an earlier document already has, whatever their place in the texts.

Any two equal strings of ``length`` bytes have the same smallest GRAM-byte hash inside them. So
a stretch of text under one smallest hash can only repeat under the same hash elsewhere. Stretches
that agree as a whole are settled by their hashes. The others, mostly the edges of what repeats, are
moved to the task that owns their smallest hash. There their suffixes are sorted by bucket-pointer
refinement, as in the construction of suffix arrays: the first bytes give the initial buckets, and
sorting on the buckets found at later offsets refines them.

A passage that many documents have in different surroundings gives each of them such an edge under
one smallest hash. These common hashes are split: their windows are compared one by one, each in the
task that owns the window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from farebox.llm.common import map_rows, utf8

GRAM = 20
WINDOWS_AT_ONCE = 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)
STRETCH = "key long, doc_id long, text_hash long, first long, windows long, bytes binary"
MARKS = ("repeats", "unsure", "common")
SPAN = "doc_id long, text_hash long, first long, end long"
STRETCHES_AT_ONCE = 20_000
#: In how many steps a pass refines the buckets; each uses the results of those before it.
PARTS = 4
#: Keys with more differing stretches than this can be compared window by window; see ``most_at_key``.
COMMON = 100


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - width + span], values[width - span:])


@dataclass(frozen=True)
class Stretches:
    """Runs of windows (strings of the wanted length) in a text that have one smallest hash.

    ``key`` is made from that hash, and ``content`` is a 64-bit hash of all the windows of a run.
    """
    key: np.ndarray
    content: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def stretches(text: bytes, length: int) -> Stretches:
    """The stretches of a text, in order; none if it is shorter than ``length``."""
    found = [(np.zeros(0, np.int64),) * 4]
    for at in range(0, len(text) - length + 1, WINDOWS_AT_ONCE):
        hashed = np.frombuffer(text[at:at + WINDOWS_AT_ONCE + length - 1], np.uint8
                               ).astype(np.uint64) + np.uint64(1)
        four = None
        for span in (1, 2, 4, 8):  # each hash of 2n bytes joins two of n bytes
            hashed = (hashed[:-span] * MIX ^ hashed[:-span] >> np.uint64(31)) + hashed[span:]
            four = hashed if span == 2 else four
        hashed = (hashed[:len(hashed) - GRAM + 16] * MIX) ^ four[16:]
        hashed *= MIX
        hashed ^= hashed >> np.uint64(32)
        hashed *= MIX
        least = _smallest(hashed, length - GRAM + 1)
        starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        # Hashes at three places cover a window of up to three times their bytes.
        whole = hashed[:len(least)] * MIX + hashed[(length - GRAM) // 2:][:len(least)]
        whole = (whole ^ whole >> np.uint64(29)) * MIX + hashed[length - GRAM:]
        whole = (whole ^ whole >> np.uint64(32)) * MIX
        content = np.add.reduceat(whole ^ whole >> np.uint64(29), starts)
        # Smallest hashes are small numbers, which the product spreads over all numbers.
        found.append(((least[starts] * MIX).view(np.int64), content.view(np.int64), starts + at,
                      np.diff(starts, append=len(least))))
    return Stretches(*map(np.concatenate, zip(*found)))


def pack_ids(ids: np.ndarray) -> bytes:
    """Document ids as differences from the smallest, in as few bytes each as they need."""
    above = (ids - ids.min()).view(np.uint64)
    return int(ids.min()).to_bytes(8, "little", signed=True) + above.astype(
        np.min_scalar_type(above.max())).tobytes()


def unpack_ids(data: bytes, count: int) -> np.ndarray:
    least = int.from_bytes(data[:8], "little", signed=True)
    return np.frombuffer(data, f"<u{(len(data) - 8) // count}", offset=8).astype(np.int64) + least


def most_at_key(buckets: int) -> int:
    """How many differing stretches of one key are compared together.

    Single windows take many times the space of their stretch. So the number grows with the text: what
    a given share of the documents has in common is compared in the same way in a larger corpus. It
    stays within what a task compares at once.
    """
    return max(COMMON, min(4 * buckets, STRETCHES_AT_ONCE))


def packed_stretches(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Keys, contents and document ids of all stretches, as packed arrays by range of keys.

    A stretch that repeats one of an earlier document in the same batch is settled at once: its
    mark is in a row that has a ``doc_id``. For each stretch one document asks the other batches,
    so a common one has few entries wherever it is compared. Of a key with more than ``most_at_key``
    stretches in the batch just enough ask to show that it is common; the marks of all of them are
    the ``contents`` of rows that have a ``doc_id``.
    """
    most = most_at_key(buckets)

    def rows(batch):
        found = [stretches(t, length) for t in batch["text"]]
        ids = np.repeat(np.array(batch["doc_id"], np.int64), [len(f.key) for f in found])
        key, content = (np.concatenate([getattr(f, c) for f in found]) for c in ("key", "content"))
        order = np.lexsort((ids, content, key.view(np.uint64)))
        key, content, ids = key[order], content[order], ids[order]
        first = np.concatenate(([True], (key[1:] != key[:-1]) | (content[1:] != content[:-1])))
        settled = ids[first][np.cumsum(first) - 1] < ids
        out = [(doc % buckets, doc, marks.tobytes(), None, None) for doc, marks in
               by_document(ids[settled], content[settled])]
        key, content, ids = key[first], content[first], ids[first]
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(starts, append=len(key))
        common = np.repeat(sizes > most, sizes)
        out += [(doc % buckets, doc, None, marks.tobytes(), None) for doc, marks in
                by_document(ids[common], content[common])]
        asks = np.arange(len(key)) - np.repeat(starts, sizes) <= most
        key, content, ids = key[asks], content[asks], ids[asks]
        bucket = (key.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        edges = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1), len(bucket)]
        # The bucket stands for the upper half of a key.
        out += [(int(bucket[a]), None, key[a:b].astype("<u4").tobytes(), content[a:b].tobytes(),
                 pack_ids(ids[a:b])) for a, b in zip(edges, edges[1:])]
        return dict(zip(("bucket", "doc_id", "keys", "contents", "ids"), zip(*out)))

    return map_rows(docs, rows,
                    "bucket long, doc_id long, keys binary, contents binary, ids binary")


def by_document(ids: np.ndarray, marks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The marks of each document."""
    order = np.argsort(ids, kind="stable")
    documents, starts = np.unique(ids[order], return_index=True)
    return zip(documents.tolist(), np.split(marks[order], starts[1:]))


def shared_marks(docs: DataFrame, length: int, bucket_bytes: int = 1 << 21) -> DataFrame:
    """``(doc_id, repeats, unsure, common)``: marks of each document's stretches that occur elsewhere.

    Those in ``repeats`` are in a document with a smaller id as a whole. Those in ``unsure`` share
    their key with other stretches only, and those in ``common`` with more than ``most_at_key`` others.
    ``bucket_bytes`` is how much text has its stretches compared together; the columns are lists
    of packed arrays.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(1, size // bucket_bytes)
    most = most_at_key(buckets)

    def compared(rows: list[tuple]) -> list[tuple]:
        key, content, ids = (np.concatenate(part) for part in zip(*(
            (np.frombuffer(k, "<u4"), np.frombuffer(c, np.int64), unpack_ids(i, len(k) // 4))
            for _, _, k, c, i in rows)))
        order = np.lexsort((ids, content, key))
        key, content, ids = key[order], content[order], ids[order]
        new_key = np.concatenate(([True], key[1:] != key[:-1]))
        leads = new_key | np.concatenate(([True], content[1:] != content[:-1]))
        group = np.cumsum(new_key) - 1
        repeats = ids[leads][np.cumsum(leads) - 1] < ids
        variants = np.bincount(group, leads)[group]
        unsure, common = leads & (variants > 1) & (variants <= most), leads & (variants > most)
        return [(doc, *(marks.tobytes() if i == column else None for i in range(3)))
                for column, chosen in enumerate((repeats, unsure, common))
                for doc, marks in by_document(ids[chosen], content[chosen])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, bucket in groupby(rows, key=lambda row: row[0]):
            bucket = list(bucket)
            out = [(row[1], row[2], None, row[3]) for row in bucket if row[1] is not None]
            if len(out) < len(bucket):
                out += compared([row for row in bucket if row[1] is None])
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), *[pa.binary()] * 3))],
                    names=["doc_id", *MARKS])

    # A document's marks come from many buckets, mostly one from each. Lists of one mark would take
    # several times its space, so the marks are moved before they are put in lists.
    return (packed_stretches(docs, length, buckets)
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "doc_id long, repeats binary, unsure binary, common binary")
            .repartition("doc_id").groupBy("doc_id")
            .agg(*(F.collect_list(c).alias(c) for c in MARKS)))


def distinct_windows(text: bytes, first: int, windows: int, length: int
                     ) -> Iterator[tuple[bytes, int, int]]:
    """``(window, first, windows)`` for the windows of a stretch.

    Places of the same window that overlap or touch are one run, as they cover all bytes between.
    """
    runs: dict[bytes, tuple[int, int]] = {}
    for at in range(first, first + windows):
        window = text[at:at + length]
        start, last = runs.get(window, (at, at))
        if at - last > length:
            yield window, start, last - start + 1
            start = at
        runs[window] = start, at
    for window, (start, last) in runs.items():
        yield window, start, last - start + 1


def marked_stretches(docs: DataFrame, length: int) -> DataFrame:
    """The bytes of the stretches in ``unsure``, and without bytes the spans of ``repeats``.

    Stretches in ``common`` come as single windows, each with a digest for its key and bytes. For each
    window only the smallest document of a batch asks the others; larger ones have it as a span
    without bytes.
    """
    def rows(batch):
        out, single, least = [], [], {}
        for doc, text, repeats, unsure, common in zip(*batch.values()):
            found, text_hash = stretches(text, length), xxhash.xxh32_intdigest(text)
            repeats, unsure, common = (np.frombuffer(b"".join(m), np.int64)
                                       for m in (repeats, unsure, common))
            for i in np.flatnonzero(np.isin(found.content, common)) if len(common) else ():
                for window, first, windows in distinct_windows(
                        text, int(found.first[i]), int(found.windows[i]), length):
                    single.append((doc, text_hash, first, windows, window))
                    least[window] = min(doc, least.get(window, doc))
            gone = np.flatnonzero(np.isin(found.content, repeats))
            for run in np.split(gone, np.flatnonzero(np.diff(gone) > 1) + 1) if len(gone) else ():
                first, last = int(found.first[run[0]]), int(run[-1])
                windows = int(found.first[last] + found.windows[last]) - first
                out.append((int(found.key[last]) ^ doc, doc, text_hash, first, windows, None))
            for i in np.flatnonzero(np.isin(found.content, unsure)):
                first, windows = int(found.first[i]), int(found.windows[i])
                out.append((int(found.key[i]), doc, text_hash, first, windows,
                            text[first:first + windows + length - 1]))
        for doc, text_hash, first, windows, window in single:
            digest = xxhash.xxh3_128_digest(window)
            key = int.from_bytes(digest[:8], "little", signed=True)
            out.append((key ^ doc, doc, text_hash, first, windows, None) if least[window] < doc
                       else (key, doc, text_hash, first, windows, digest[8:12]))
        return dict(zip(("key", "doc_id", "text_hash", "first", "windows", "bytes"),
                        zip(*out) if out else [()] * 6))

    return map_rows(docs.select("doc_id", "text", *MARKS), rows, STRETCH)


def refine_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """Numbers for the suffixes of ``data``, equal where their first ``length`` bytes are.

    A bucket is named by the place of its first suffix in the order of all. Suffixes begin in
    buckets of eight bytes. Each bucket is then sorted by the buckets that its suffixes point to as
    many bytes later as they agree in. What a pass has refined already serves the rest of the pass.
    """
    depth, grams = 8, np.zeros(len(data) - 7, np.uint64)
    for i in range(depth):
        grams = grams << np.uint64(8) | data[i:len(grams) + i]
    order = np.argsort(grams, kind="stable")
    bucket = np.full(len(grams) + length, -1)  # nothing follows the last suffix
    first = np.concatenate(([True], np.diff(grams[order]) != 0))
    bucket[order] = np.flatnonzero(first)[np.cumsum(first) - 1]
    while depth < length:
        names = bucket[order]
        shared = np.concatenate((names[1:] == names[:-1], [False]))
        places = np.flatnonzero(shared | np.concatenate(([False], shared[:-1])))
        if not len(places):
            break
        names = names[places]
        borders = np.searchsorted(names, names[[len(names) * i // PARTS for i in range(PARTS)]])
        for part in np.split(places, borders[1:]):
            if len(part):
                suffixes = order[part]
                own, later = bucket[suffixes], bucket[suffixes + depth]
                ranks = np.lexsort((later, own))
                own, later = own[ranks], later[ranks]
                first = np.concatenate(([True], (np.diff(own) != 0) | (np.diff(later) != 0)))
                order[part] = suffixes[ranks]
                bucket[order[part]] = part[first][np.cumsum(first) - 1]
        depth *= 2
    # Some buckets are deeper than asked for, so neighbours in the order are compared.
    order = order[order <= len(data) - length]
    differ = np.zeros(len(order), bool)
    for at in (*range(0, length - 8, 8), length - 8):
        differ[1:] |= np.diff(grams[order + at]) != 0
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(differ)
    return numbers


def earlier_windows(keys: list[int], ids: list[int], parts: list[bytes], length: int
                    ) -> list[np.ndarray]:
    """For each stretch, which of its windows also start in one of a document with a smaller id."""
    first_with: dict[tuple[int, bytes], int] = {}
    for key, doc, part in zip(keys, ids, parts):
        first_with[key, part] = min(doc, first_with.get((key, part), doc))
    variants: dict[int, int] = {}
    for key, _ in first_with:
        variants[key] = variants.get(key, 0) + 1
    # Stretches that differ from others of their key are compared window by window.
    compared = [(key, part) for key, part in first_with
                if variants[key] > 1 and len(part) >= length]
    earlier = {}
    if compared:
        data = np.frombuffer(b"".join(part for _, part in compared), np.uint8)
        sizes = np.array([len(part) for _, part in compared])
        ends = np.cumsum(sizes)
        starts = np.concatenate([np.arange(e - s, e - length + 1) for s, e in zip(sizes, ends)])
        owner = np.repeat([first_with[c] for c in compared], sizes - length + 1)
        bucket = refine_buckets(data, length)[starts]
        order = np.lexsort((owner, bucket))
        new = np.concatenate(([True], np.diff(bucket[order]) != 0))
        least = np.empty(len(owner), np.int64)
        least[order] = owner[order][new][np.cumsum(new) - 1]
        earlier = dict(zip(compared, np.split(least, np.cumsum(sizes - length + 1)[:-1])))
    # A digest stands for one window.
    return [earlier[key, part] < doc if (key, part) in earlier and first_with[key, part] >= doc
            else np.full(max(1, len(part) - length + 1), first_with[key, part] < doc)
            for key, doc, part in zip(keys, ids, parts)]


def repeated_spans(parts: DataFrame, length: int) -> DataFrame:
    """``(doc_id, text_hash, first, end)`` of bytes that repeat an earlier document."""
    def spans(rows: list[tuple]) -> pa.RecordBatch:
        open_rows = [r for r in rows if r[5] is not None]
        out = [(r[1], r[2], r[3], r[3] + r[4] + length - 1) for r in rows if r[5] is None]
        marks = earlier_windows(*([r[i] for r in open_rows] for i in (0, 1, 5)), length)
        for (_, doc, text_hash, first, windows, _), mark in zip(open_rows, marks):
            mark = mark.repeat(windows // len(mark))  # a single window stands for its whole run
            edges = np.flatnonzero(np.diff(np.concatenate(([0], mark.view(np.int8), [0]))))
            out += [(doc, text_hash, first + int(a), first + int(b) + length - 1)
                    for a, b in zip(edges[::2], edges[1::2])]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 4)],
            names=["doc_id", "text_hash", "first", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*batch.to_pydict().values()):
                if len(held) >= STRETCHES_AT_ONCE and row[0] != held[-1][0]:
                    yield spans(held)
                    held = []
                held.append(row)
        if held:
            yield spans(held)

    return parts.repartition("key").sortWithinPartitions("key").mapInArrow(run, SPAN)


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the spans, the number of bytes removed, and of maximal removed runs."""
    kept, runs, at = [], 0, -1
    for first, end in sorted(spans):
        if first > at:
            kept.append(text[max(at, 0):first])
            runs += 1
        at = max(at, end)
    kept.append(text[max(at, 0):])
    rest = b"".join(kept)
    return rest, len(text) - len(rest), runs


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = 50) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row; ``kept`` are UTF-8 bytes.

    Every byte covered by a string of ``length`` bytes (36 to 60) that also starts in a document
    with a smaller id is removed. Null texts count as empty. A row without an id keeps its text and
    takes nothing from others. Rows that repeat an id take nothing from each other.
    """
    doc_id = F.col(id_col)
    if id_col != "doc_id" or docs.schema[id_col].dataType != LongType():
        doc_id = doc_id.cast("long").alias("doc_id")
    texts = docs.select(doc_id, utf8(F.col(text_col)).alias("text"))
    named = texts.where("doc_id is not null")
    marked = named.join(shared_marks(named.where(F.length("text") >= length), length), "doc_id")
    spans = (repeated_spans(marked_stretches(marked, length), length)
             .repartition("doc_id").groupBy("doc_id")
             .agg(F.collect_list(F.struct("text_hash", "first", "end")).alias("spans")))

    def rows(batch):
        out = []
        for doc, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
            own = xxhash.xxh32_intdigest(text) if found else 0
            kept, removed, runs = cut_spans(text, [(s["first"], s["end"]) for s in found or ()
                                                   if s["text_hash"] == own])
            out.append((doc, len(text), removed, runs, kept))
        return dict(zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), zip(*out)))

    # Both joins read the same shuffled texts, which Spark notices only as long as their plans are
    # alike to the last alias.
    unnamed = texts.where("doc_id is null").withColumn(
        "spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return map_rows(named.join(spans, "doc_id", "left").unionByName(unnamed), rows,
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
