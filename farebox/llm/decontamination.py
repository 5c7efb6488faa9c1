"""Benchmark items inside documents, also with their numbers, names and units changed.

Words become templates in which numbers, names and units are typed placeholders (slots). Windows
of template words are hash-joined between items and documents. A document holds an item if most
windows of the item occur in it with slots filled consistently: one value of the item has to stand
for one value in the document.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import map_rows, stored

# Units of measure and currency that count as one slot type.
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters
metre metres kilometer kilometers kilometre kilometres g kg mg lb lbs oz gram grams kilogram
kilograms pound pounds ounce ounces ton tons l ml liter liters litre litres gallon gallons s sec min
h hr second seconds minute minutes hour hours day days week weeks month months year years usd eur
gbp dollar dollars euro euros cent cents percent mph kph""".split())
NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*%?")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: Low bits of a word's code; the rest is a hash of the word or of its slot type.
CAPITAL, ENDS_SENTENCE, SLOT, ALL_CAPITALS, FLAGS = 1, 2, 4, 8, 15
TEMPLATE = np.uint64((1 << 64) - 1 - CAPITAL - ENDS_SENTENCE - ALL_CAPITALS)
FILTER_BITS, PART_BITS = 1 << 22, 1 << 15


def _hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) & ~FLAGS


NAME = _hash("<name>") | SLOT
WINDOW_SEED = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """Code of each word as it stands in a text, made when first asked for; 0 for mere marks."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        core, ends = EDGES.sub("", word), ENDS_SENTENCE * (word[-1] in ".!?:")
        if NUMBER.fullmatch(core):
            code = _hash("<number>") | SLOT
        elif core.lower() in UNITS:
            code = _hash("<unit>") | SLOT
        else:
            code = (_hash(core.lower()) | CAPITAL * core[:1].isupper()
                    | ALL_CAPITALS * core.isupper()) if core else 0
        self[word] = code = code | ends if core else 0
        return code


CODES = WordCodes()


class LiteralCodes(dict):
    """Code of each word as written but for its case and the marks around it."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = code = _hash(EDGES.sub("", word).lower())
        return code


LITERALS = LiteralCodes()


def word_codes(text: str) -> tuple[list[str], np.ndarray]:
    """The words of a text, without mere marks, and the code of each."""
    words = text.split()
    codes = np.fromiter(map(CODES.__getitem__, words), np.uint64, len(words))
    if not codes.all():
        words = [w for w, c in zip(words, codes) if c]
        codes = codes[codes != 0]
    return words, codes


def sentence_starts(codes: np.ndarray) -> np.ndarray:
    """Which words start a sentence."""
    return np.concatenate(([True], (codes[:-1] & ENDS_SENTENCE) != 0))[:len(codes)]


def template(codes: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """The template code of each word.

    A capitalised word is a name unless it is one of ``plain`` or stands in a passage that is all in
    capitals.
    """
    loud = np.concatenate(([False], (codes & ALL_CAPITALS) != 0, [False]))
    names = ((codes & CAPITAL) != 0) & ~plain & ~(loud[1:-1] & (loud[:-2] | loud[2:]))
    return np.where(names, np.uint64(NAME), codes & TEMPLATE)


def _mixed(codes: np.ndarray, size: int, at: np.ndarray | slice) -> np.ndarray:
    count = len(codes) - size + 1
    mixed = np.uint64(0)
    for i in range(size):
        mixed = (codes[i:i + count][at] ^ mixed) * WINDOW_SEED
        mixed ^= mixed >> np.uint64(29)
    return mixed


def windows(words: list[str], codes: np.ndarray, size: int, at: np.ndarray | slice = slice(None)
            ) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` template words, and which runs are mostly slots.

    ``at`` chooses the runs by their first word. Those of mostly slots say little as templates, so
    their hash is that of the words as written.
    """
    if len(codes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    slot = (codes & np.uint64(SLOT)) != 0
    total = np.concatenate(([0], np.cumsum(slot)))
    literal = (total[size:] - total[:-size])[at] * 2 > size
    hashed = _mixed(codes, size, at)
    if literal.any():
        written = codes.copy()
        firsts = np.arange(len(codes) - size + 1)[at][literal]
        places = np.unique(firsts[:, None] + np.arange(size))
        places = places[slot[places]]
        written[places] = np.fromiter((LITERALS[words[i]] for i in places), np.uint64, len(places))
        hashed[literal] = _mixed(written, size, firsts)
    return hashed, literal


def _slots(words: list[str], codes: np.ndarray, at: int, size: int) -> list[str]:
    return [EDGES.sub("", words[i]).lower() for i in range(at, at + size) if int(codes[i]) & SLOT]


WINDOW = "place int, window long, slots array<string>"


def item_windows(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """Every window of every item; ``literal`` tells which places have mostly slots.

    Capitalised words that start a sentence are read as words and as names, the item's first word
    also on its own. A last reading takes all names as words, as in documents that are all in small
    or capital letters.
    """
    def rows(batch):
        out = set()
        for item, text in zip(batch["item_id"], batch["text"]):
            words, codes = word_codes(text or "")
            starts = sentence_starts(codes)
            within = starts & (np.arange(len(codes)) > 0)
            readings = [template(codes, plain) for plain in (
                starts, within, np.zeros(len(codes), bool), np.ones(len(codes), bool))]
            found = [windows(words, reading, size) for reading in readings]
            mostly_slots = found[0][1] & found[1][1]
            out |= {(item, i, int(key), () if literal else tuple(_slots(words, reading, i, size)),
                     bool(mostly_slots[i]))
                    for reading, (hashed, literals) in zip(readings, found)
                    for i, (key, literal) in enumerate(zip(hashed.view(np.int64), literals))}
        return dict(zip(("item_id", "place", "window", "slots", "literal"),
                        zip(*out) if out else [()] * 5))

    return map_rows(benchmark.select(F.col(item_col).cast("long").alias("item_id"),
                                     F.col(text_col).alias("text")),
                    rows, f"item_id long, {WINDOW}, literal boolean")


def window_filter(items: DataFrame) -> np.ndarray:
    """Which slots of a fixed-size bitmap the items' windows hash to, whatever their number."""
    slot = F.pmod("window", F.lit(FILTER_BITS)) + 1  # Spark counts bitmap positions from one
    parts = (items.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bitmap = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts:
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def document_windows(docs: DataFrame, id_col: str, text_col: str, size: int,
                     wanted: np.ndarray) -> DataFrame:
    """The documents' windows that the filter ``wanted`` lets through.

    Capitalised words that start a sentence are words in reading 0 and names in reading 1; windows
    without any are in both ``readings``.
    """
    def rows(batch):
        out = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            words, codes = word_codes(text or "")
            plain = template(codes, sentence_starts(codes))
            named = template(codes, np.zeros(len(codes), bool))
            differs = np.concatenate(([0], np.cumsum(plain != named)))
            differs = differs[size:] != differs[:-size]
            changed = np.flatnonzero(differs)
            for reading, coded, at in ((0, plain, slice(None)), (1, named, changed)):
                found, literal = windows(words, coded, size, at)
                slot = (found % np.uint64(FILTER_BITS)).astype(np.int64)
                hits = (wanted[slot >> 3] >> (slot & 7) & 1).astype(bool)
                for n in np.flatnonzero(hits):
                    i = int(changed[n]) if reading else int(n)
                    out.append((doc, i, int(found[n].view(np.int64)),
                                [] if literal[n] else _slots(words, coded, i, size),
                                [reading] if differs[i] else [0, 1]))
        return dict(zip(("doc_id", "place", "window", "slots", "readings"),
                        zip(*out) if out else [()] * 5))

    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                F.col(text_col).alias("text")), rows,
                    f"doc_id long, {WINDOW}, readings array<int>")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                 window_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, similarity, changed_values)`` for each item that a document holds.

    ``similarity`` is the share of the item's windows found with consistent slots. Windows of mostly
    slots have to be found as written, and count only where that makes the share larger.
    ``changed_values`` counts the slots that the document fills otherwise than the item.
    Clean documents have no row. Null texts count as empty. Texts shorter than a window
    and items without an id match nothing. Rows that repeat a document's id are read as one
    document, as are rows that repeat an item's id.
    """
    items = stored(item_windows(benchmark, item_col, item_text_col, window_words).distinct(),
                   "item-windows")
    found = document_windows(docs, id_col, text_col, window_words, window_filter(items))
    pair = ["doc_id", "item_id"]
    met = (found.alias("d").join(items.alias("i"), "window")
           .select(*pair, "literal", F.explode("readings").alias("reading"),
                   F.col("i.place").alias("place"),
                   (F.col("d.place") - F.col("i.place")).alias("shift"),
                   F.arrays_zip(F.col("i.slots").alias("item"), F.col("d.slots").alias("doc"))
                   .alias("slots")))
    # Windows at one distance belong to one copy of the item. A name or unit must be replaced in the
    # same way throughout; equal numbers may stand for different things, so each is on its own.
    worded = F.filter("slots", lambda s: ~s["item"].rlike("[0-9]"))
    copies = (met.groupBy(*pair, "shift", "reading")
              .agg(F.collect_set("place").alias("places"),
                   F.collect_set(F.when(~F.col("literal"), F.col("place"))).alias("templates"),
                   F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
              .where(F.size(F.array_distinct(F.transform(worded, lambda s: s["item"]))) == F.size(worded)))
    total = items.groupBy("item_id").agg(
        F.count_distinct("place").alias("windows"),
        F.count_distinct(F.when(~F.col("literal"), F.col("place"))).alias("template_windows"))
    changed = F.size(F.filter("slots", lambda s: s["item"] != s["doc"]))
    return (copies.withColumn("changed", changed).groupBy(*pair)
            .agg(*(F.size(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
                   for c in ("places", "templates")),
                 F.max("changed").cast("long").alias("changed_values"))
            .join(total, "item_id").withColumn("similarity", F.greatest(
                F.try_divide("places", "windows"), F.try_divide("templates", "template_windows")))
            .where(F.col("similarity") >= similarity)
            .select(*pair, "similarity", "changed_values"))
