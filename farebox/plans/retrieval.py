"""Document vectors and retrieval of the most similar documents for each question.

``embed_documents`` rebuilds a vector table from a text corpus with a caller-supplied
encoder (run on Arrow batches) or, by default, a JVM-side hashed bag of words.
``retrieve_context`` scores every usable candidate against each question by cosine
similarity and keeps the best three per question. Questions are stored first, so Spark
knows their size: it broadcasts a small set, and the candidates are scanned once without a
shuffle. The per-question top three is planned with a map-side group limit, so each task
ships at most three rows per question.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.plans.common import run_dir, table

DEFAULT_DIMENSIONS = 256


def hashed_counts(docs: DataFrame, text: str, dimensions: int = DEFAULT_DIMENSIONS) -> DataFrame:
    """``docs`` with ``_tf``: how often each whole text has the words of each hash."""
    words = RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=r"\W+", toLowercase=True)
    hashed = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dimensions)
    return hashed.transform(words.transform(docs))


def hashed_bag_of_words(docs: DataFrame, text: str, dimensions: int = DEFAULT_DIMENSIONS
                        ) -> DataFrame:
    """Unit-length hashed word counts of each whole text, computed in the JVM."""
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0)
    vectors = unit.transform(hashed_counts(docs, text, dimensions))
    return vectors.withColumn("embedding", vector_to_array("_unit", "float32")).drop(
        "_tokens", "_tf", "_unit")


def encode_with(docs: DataFrame, text: str, encoder: Callable[[pd.Series], np.ndarray]
                ) -> DataFrame:
    """Vectors from a caller's encoder, applied to Arrow batches of whole texts."""
    @F.pandas_udf("array<float>")
    def _encode(texts: pd.Series) -> pd.Series:
        out = np.asarray(encoder(texts), dtype="float32")
        return pd.Series(list(out))

    return docs.withColumn("embedding", _encode(F.col(text)))


def embed_documents(spark: SparkSession, data_dir: str, encoder=None,
                    table_name: str = "document_vectors") -> DataFrame:
    """Rebuild the catalog table ``table_name`` of document vectors, for any session to read.

    Each rebuild writes a fresh folder, so readers of the previous vectors can finish.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit(""))
                                                      .alias("text"))
    vectors = encode_with(docs, "text", encoder) if encoder else hashed_bag_of_words(docs, "text")
    output = f"{run_dir(spark, 'embed_documents')}/{table_name}"
    (vectors.select("doc_id", "embedding").write.mode("overwrite").option("path", output)
     .saveAsTable(table_name))
    return spark.table(table_name)


def _as_double(vec: Column) -> Column:
    return F.transform(vec, lambda x: x.cast("double"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def usable_vectors(vectors: DataFrame, id_col: str, vec_col: str,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-empty vectors with no NULL element and a non-zero norm, as doubles with norms."""
    v = _as_double(F.col(vec_col))
    out = vectors.select(F.col(id_col).alias("vec_id"), v.alias("v"), *keep)
    out = out.filter(F.col("v").isNotNull() & (F.size("v") > 0)
                     & F.forall("v", lambda x: x.isNotNull()))
    out = out.withColumn("norm", F.sqrt(_dot(F.col("v"), F.col("v"))))
    return out.filter(F.col("norm") > 0)


def retrieve(vectors: DataFrame, is_question: Column, k: int = 3, id_col: str = "vec_id",
             vec_col: str = "embedding") -> DataFrame:
    """Top ``k`` candidates by cosine similarity for each usable question vector.

    Ties go to the smaller id; candidates must have the question's length.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors.withColumn("_question", is_question), id_col, vec_col,
                            keep=("_question",)).withColumn("length", F.size("v"))
    folder = run_dir(spark, "retrieve_questions")
    (usable.filter("_question").select("length", F.col("vec_id").alias("question_id"),
                                       F.col("v").alias("question"),
                                       F.col("norm").alias("question_norm"))
     .write.parquet(folder))
    score = _dot(F.col("v"), F.col("question")) / (F.col("norm") * F.col("question_norm"))
    scored = (usable.filter("not _question").join(spark.read.parquet(folder), "length")
              .select("question_id", F.col("vec_id").alias("doc_id"), score.alias("score")))
    best = Window.partitionBy("question_id").orderBy(F.col("score").desc(), "doc_id")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("question_id", "rank", "doc_id", "score"))


def retrieve_context(spark: SparkSession, data_dir: str, k: int = 3,
                     question_below: int = 5) -> DataFrame:
    """The three most similar document vectors to each question vector (ids below 5)."""
    vectors = table(spark, data_dir, "embeddings")
    return retrieve(vectors, F.col("vec_id") < question_below, k)


RETRIEVE_CONTEXT_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings),
u AS (
  SELECT vec_id, e, sqrt(list_dot_product(e, e)) AS n FROM v
  WHERE e IS NOT NULL AND len(e) > 0 AND list_count(e) = len(e)),
ok AS (SELECT * FROM u WHERE n > 0),
s AS (
  SELECT q.vec_id AS question_id, c.vec_id AS doc_id,
         list_dot_product(q.e, c.e) / (q.n * c.n) AS score
  FROM ok q JOIN ok c ON len(q.e) = len(c.e) AND c.vec_id >= 5
  WHERE q.vec_id < 5)
SELECT question_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS rank
  FROM s)
WHERE rank <= 3
"""
