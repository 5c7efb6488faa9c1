"""Groups of identical texts, found through an extendible-hash index on shared files.

The index has a slot for each 64-bit text hash. Its directory doubles wherever a bucket holds too
many slots, so each bucket is one range of hashes of bounded size. Texts whose hash occurs again
are then compared byte by byte within their slot, so texts that merely collide stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import stored, utf8
from farebox.session import new_run_dir

DIRECTORY_BITS = 12


def directory(slots: dict[int, int], capacity: int, bits: int = DIRECTORY_BITS
              ) -> list[tuple[int, int]]:
    """``(prefix, bucket)`` for each hash prefix of ``bits`` bits; buckets are numbered in order.

    ``slots`` counts the slots under each prefix. A bucket with more than ``capacity`` of them is
    split in two by the next bit, until its prefix has no more bits.
    """
    buckets, open_ranges = [], [(0, 1 << bits)]
    while open_ranges:
        first, end = open_ranges.pop()
        if end - first > 1 and sum(slots.get(p, 0) for p in range(first, end)) > capacity:
            middle = (first + end) // 2
            open_ranges += [(middle, end), (first, middle)]
        else:
            buckets.append((first, end))
    return [(p, n) for n, (first, end) in enumerate(buckets) for p in range(first, end)]


def write_index(spark: SparkSession, entries: DataFrame, capacity: int) -> DataFrame:
    """Store one slot ``(hash, docs)`` per text hash, a folder of files for each bucket."""
    slots = stored(entries.groupBy("hash").agg(F.count("*").alias("docs"))
                   .withColumn("prefix", F.shiftrightunsigned("hash", 64 - DIRECTORY_BITS)
                               .cast("int")), "hash-slots")
    counts = {r["prefix"]: r["count"] for r in slots.groupBy("prefix").count().collect()}
    lookup = spark.createDataFrame(directory(counts, capacity), "prefix int, bucket int")
    path = new_run_dir(spark, "hash-index")
    # The directory has one row for each of its 2 ** DIRECTORY_BITS prefixes, whatever the input.
    (slots.join(F.broadcast(lookup), "prefix").select("hash", "docs", "bucket")
     .hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path))
    return spark.read.schema("hash long, docs long, bucket int").parquet(path)


def identical_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    capacity: int = 20_000) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Of identical texts the row with the largest id stays. Null texts count as empty. A row
    without an id is counted in its group and never stays, unless no row of the group has an id:
    then ``keep_id`` is null and all of them stay. Rows that repeat the staying id all stay.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), utf8(F.col(text_col)).alias("text"))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    entries = stored(hashed.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")),
                     "text-hashes")
    repeated = write_index(spark, entries, capacity).where("docs > 1")
    # Grouping by the bytes compares them; copies that one task holds are combined before the
    # shuffle, so a very common text travels once per task.
    groups = stored(hashed.join(repeated, "hash").groupBy("bucket", "hash", "text")
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id",
                            "group_size"), "text-groups")
    single = F.col("group_size").isNull()
    return (entries.join(groups, ["hash", "text_sha256"], "left")
            .select("doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (single | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))
