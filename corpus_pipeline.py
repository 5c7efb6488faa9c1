"""From a table of documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and works on all of them. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontamination, language, line_dedup, packing, simhash
from farebox.llm.common import corpus_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any of the languages that the corpus is labelled with."""
    return docs.where(language.recognised(F.col("text"), language.learn_languages(docs)))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that three or more documents share, except where they stand last."""
    kept = line_dedup.without_lines(docs, line_dedup.dropped_lines(docs))
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
                           ).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without an id stay.
    """
    copies = stored(simhash.near_duplicates(docs).where("doc_id <> component_id")
                    .select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = stored(decontamination.contaminated(docs, corpus_table(spark, data_dir, "benchmark"))
                   .select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; each result is stored and reread."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
