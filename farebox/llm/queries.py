"""Corpus jobs over the tables ``documents``, ``labels`` and ``benchmark`` of a folder.

Each job applies one operator to a whole table and returns a row per document (or per piece or
finding), with digests where the operator itself returns texts or spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (decontamination, exact_dedup, fill_in_middle, language, line_dedup, packing,
                         quality, secret_scan, sharding, simhash, substring_dedup, token_alignment)
from farebox.llm.common import corpus_table, stored
from farebox.session import new_run_dir


def fold(doc_id: Column, folds: int) -> Column:
    """The fold a document belongs to, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality; fold 1 of 3 is held out."""
    docs, labels = (corpus_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = quality.learn_quality(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    return quality.score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; fold 2 of 4 is held out."""
    docs = corpus_table(spark, data_dir, "documents")
    model = language.learn_languages(docs.where(fold(F.col("doc_id"), 4) != 2))
    return language.identify_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages of 50 bytes that an earlier one has."""
    return substring_dedup.without_repeats(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, all spans, and a digest of the pattern spans."""
    found = secret_scan.find_secrets(corpus_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *map(number, ("assign", "access", "hex")),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(corpus_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated(*(corpus_table(spark, data_dir, t)
                                          for t in ("documents", "benchmark")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without lines that three or more documents share."""
    docs = corpus_table(spark, data_dir, "documents")
    kept = line_dedup.without_lines(
        docs.select("doc_id", "text", F.size(line_dedup.text_lines(F.col("text"))).alias("n")),
        line_dedup.dropped_lines(docs))
    return kept.select("doc_id", F.col("n").cast("long").alias("n_lines"),
                       F.col("dropped_lines").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of identical texts of each document, and which document of it stays."""
    return exact_dedup.identical_texts(corpus_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tokenized document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(corpus_table(spark, data_dir, "documents")))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut and reordered to train filling in the middle, with digests."""
    texts = stored(fill_in_middle.framed_texts(corpus_table(spark, data_dir, "documents")),
                   "text-frames")
    return fill_in_middle.with_digests(fill_in_middle.filled_in(texts)).withColumnRenamed(
        "n_chars", "n")


def token_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document, with a digest of the groups."""
    found = token_alignment.aligned_documents(corpus_table(spark, data_dir, "documents"))
    return found.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256))
                            .otherwise("")).drop("groups")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document out of 16 that hold near equal bytes, and its place there."""
    records = sharding.sized_records(corpus_table(spark, data_dir, "documents"))
    shard_map = sharding.rebalanced(records, new_run_dir(spark, "shard-map"), shards=16)
    return sharding.sharded(records, shard_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
