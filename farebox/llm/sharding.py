"""Shards of near equal size, by way of fixed virtual slots.

A record's key always hashes to the same one of some thousands of slots, and a stored map says
which shard holds each slot. Sizes are added up per slot, so that balancing the shards, or changing
their number, edits the map alone: a new version moves as few slots as it needs, and readers find
a record from its key and a version.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from farebox.llm.common import stored, utf8

SLOTS = 1 << 13
SHARD_MAP = "version int, slot int, shard int"


def virtual_slot(key: Column, text: Column) -> Column:
    """The slot of a record, from its key; records without a key are told apart by their text."""
    hashed = F.when(key.isNotNull(), F.xxhash64(key.cast("string"))).otherwise(F.xxhash64(text))
    return F.pmod(hashed, F.lit(SLOTS)).cast("int")


def sized_records(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot, row)`` for every row, stored.

    ``size`` is the text's length in UTF-8 bytes and one more for what ends a record; a null text
    counts as empty. ``row`` tells the rows apart and ascends within the part that one task reads.
    """
    text = utf8(F.col(text_col))
    return stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        virtual_slot(F.col(id_col), text).alias("virtual_slot"),
        F.monotonically_increasing_id().alias("row")), "sized-records")


def slot_sizes(records: DataFrame) -> list[int]:
    """The total size of the records in each slot; there are ``SLOTS`` numbers for any input."""
    sizes = [0] * SLOTS
    for slot, size in records.groupBy("virtual_slot").agg(F.sum("size")).collect():
        sizes[slot] = size
    return sizes


def balanced(sizes: list[int], shards: int, earlier: list[int] | None = None) -> list[int]:
    """The shard of each slot, so that shards hold near equal sizes.

    Slots stay in the shard that ``earlier`` gives them while it has room for its fair share. The
    others go, largest first, to the shard that holds least.
    """
    room, load = sum(sizes) / shards, [0] * shards
    chosen, moving = [-1] * len(sizes), []
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        home = earlier[slot] if earlier else -1
        if 0 <= home < shards and load[home] + sizes[slot] <= room:
            chosen[slot] = home
            load[home] += sizes[slot]
        else:
            moving.append(slot)
    least = [(total, shard) for shard, total in enumerate(load)]
    heapq.heapify(least)
    for slot in moving:
        total, shard = least[0]
        chosen[slot] = shard
        heapq.heapreplace(least, (total + sizes[slot], shard))
    return chosen


def write_shard_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Add a version to the shard map in the folder ``path``; one that it has already is an error."""
    (spark.range(1).select(F.posexplode(F.from_json(F.lit(json.dumps(shard_of)), "array<int>"))
                           .alias("slot", "shard"))
     .write.parquet(f"{path.rstrip('/')}/version={version}"))


def read_shard_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """``(version, slot, shard)`` of one version; there is one row for each slot."""
    return spark.read.schema(SHARD_MAP).parquet(path).where(F.col("version") == version)


def rebalanced(records: DataFrame, path: str, shards: int, version: int = 0) -> DataFrame:
    """Make version ``version + 1`` of the shard map in ``path`` for ``records``, and return it.

    Version 0 is written if it is wanted: it deals the slots out in turn, whatever they hold.
    """
    spark = records.sparkSession
    if not version:
        write_shard_map(spark, path, 0, [slot % shards for slot in range(SLOTS)])
    earlier = [row["shard"] for row in
               read_shard_map(spark, path, version).orderBy("slot").collect()]
    write_shard_map(spark, path, version + 1, balanced(slot_sizes(records), shards, earlier))
    return read_shard_map(spark, path, version + 1)


def sharded(records: DataFrame, shard_map: DataFrame) -> DataFrame:
    """``records`` with their ``shard`` and their ``place`` in it, from 0 without gaps.

    A shard map has a fixed number of rows, so it is broadcast. Records are numbered within the part
    of a shard that one task read, and the parts of a shard follow each other: no task has to hold
    a shard or a slot, however many records share a key.
    """
    placed = (records.join(F.broadcast(shard_map.select(F.col("slot").alias("virtual_slot"),
                                                        "shard")), "virtual_slot")
              .withColumn("part", F.shiftright("row", 33)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (placed.withColumn("number", number).join(parts, ["shard", "part"])
            .withColumn("place", F.col("first") + F.col("number"))
            .drop("row", "part", "number", "first"))
