"""Removal of lines that many documents share, decided from line hashes alone.

The text stays where it is. Hashes of lines are counted per document, the occurrences of
repeated lines are matched with the document that keeps the line, and what comes back per
document is a bitmap of its lines. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines must share to count as equal: the trimmed line with A-Z as a-z."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return (F.when(F.octet_length(trimmed) == F.char_length(trimmed), F.lower(trimmed))
            .otherwise(F.translate(trimmed, UPPER, LOWER)))


def _hashed(lines: DataFrame, min_chars: int) -> DataFrame:
    """Replace the column ``key`` with 128 bits of hash, for keys that are long enough."""
    return (lines.where(F.char_length("key") >= min_chars)
            .withColumns({"h1": F.xxhash64("key"), "h2": F.xxhash64(F.lit(1), F.col("key"))})
            .drop("key"))


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``(doc_id, text_hash, dropped)``: a compressed bitmap of the lines each document loses.

    ``dropped`` lists the non-zero 64-bit words of the bitmap as ``(word, bits)``; documents that
    keep every line have no row. A line of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stays in the one with the largest id, with its repeats there.
    Rows without an id count as documents and keep their lines. Rows that repeat an id are
    counted one by one; ``text_hash`` tells their bitmaps apart.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                       text_lines(F.col(text_col)).alias("lines"))
    # A document counts once for each line, so counting rows counts documents, and Spark
    # combines the counts of a very common line before they are shuffled.
    keepers = stored(
        _hashed(rows.select("doc_id", F.explode(F.array_distinct(
            F.transform("lines", line_key))).alias("key")), min_chars)
        .groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs).drop("docs"), "line-keepers")
    places = _hashed(rows.select("doc_id", "text_hash", F.posexplode("lines").alias("place", "line"))
                     .select("doc_id", "text_hash", "place", line_key(F.col("line")).alias("key")),
                     min_chars)
    return (places.join(keepers, ["h1", "h2"]).where(F.col("doc_id") < F.col("keeper"))
            .groupBy("doc_id", "text_hash", F.expr("place div 64").cast("int").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, place % 64))").alias("bits"))
            .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("word", "bits")).alias("dropped")))


def without_lines(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with the lines marked in ``dropped`` taken out of the text, and one more column.

    The last column, ``dropped_lines``, counts them; an input column of that name is replaced.
    Texts that lose nothing stay as they are, null included.
    """
    kept = F.expr("""
        array_join(filter(lines, (line, i) ->
            (shiftright(coalesce(words[cast(i div 64 as int)], 0L), i % 64) & 1) = 0), '\n')""")
    own = [c for c in docs.columns if c.lower() != "dropped_lines"]
    bitmaps = dropped.select(F.col("doc_id").alias("id"), "text_hash",
                             F.map_from_entries("dropped").alias("map"))
    joined = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                          F.struct(*own).alias("row"))
              .join(bitmaps, ["id", "text_hash"], "left")
              .withColumn("lines", F.when(F.col("map").isNotNull(),
                                          text_lines(F.col("row").getField(text_col))))
              .withColumn("words", F.expr(
                  "transform(sequence(0, (size(lines) - 1) div 64), w -> map[cast(w as int)])")))
    text = F.when(F.col("map").isNull(), F.col("row").getField(text_col)).otherwise(kept)
    lost = F.expr("coalesce(aggregate(map_values(map), 0L, (n, bits) -> n + bit_count(bits)), 0L)")
    return joined.select(*[(text if c == text_col else F.col("row").getField(c)).alias(c)
                           for c in own], lost.alias("dropped_lines"))
