"""Documents for every question that users asked, and the prompts that hold them.

Questions and documents become word counts, and a question's score with each document is the cosine
of the two. Questions go round in blocks of limited size: each block is sent to all tasks, which
score it against their documents by matrix products and pass on the best few of each question.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.plans.common import run_dir, table
from farebox.plans.retrieval import hashed_counts

QUESTIONS_AT_ONCE = 32768
#: So many documents are scored for so many questions in one step, which bounds the memory of a task.
DOCUMENTS_AT_ONCE = 512
COLUMNS_AT_ONCE = 1024
DECIMALS = 9
#: More than single precision and rounding can change a score.
MARGIN = 1e-6
INSTRUCTION = ("Answer the question from the documents below. If they do not hold the answer, say "
               "so.")


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with ``counts``, how often each text has the words of each hash; without words, none."""
    counted = hashed_counts(texts.where(F.col(text).isNotNull()), text)
    return (counted.withColumn("counts", vector_to_array("_tf", "float32")).drop("_tokens", "_tf")
            .where(F.exists("counts", lambda n: n > 0)))


def ranks(groups: np.ndarray) -> np.ndarray:
    """The place of each row within its group, from 0; ``groups`` is sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def without_copies(rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of equal rows, only the ``k`` with the smallest ids: the others are never among the best."""
    whole = np.ascontiguousarray(rows).view(np.dtype((np.void, rows.strides[0]))).ravel()
    group = np.unique(whole, return_inverse=True)[1]
    order = np.lexsort((ids, group))
    kept = np.sort(order[ranks(group[order]) < k])
    return rows[kept], ids[kept]


class Best:
    """The ``k`` highest scores of each question and their documents, ties in favour of smaller ids."""

    def __init__(self, questions: int, k: int):
        self.scores = np.full((k, questions), -1.0)
        self.ids = np.zeros((k, questions), np.int64)

    def add(self, question: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the documents ``ids`` with ``scores`` for the questions at ``question``."""
        k, changed = len(self.scores), np.unique(question)
        question = np.concatenate((np.tile(changed, k), question))
        ids = np.concatenate((self.ids[:, changed].ravel(), ids))
        scores = np.concatenate((self.scores[:, changed].ravel(), scores))
        order = np.lexsort((ids, -scores, question))
        question = question[order]
        rank = ranks(question)
        kept = rank < k
        place, order = (rank[kept], question[kept]), order[kept]
        self.scores[place], self.ids[place] = scores[order], ids[order]


def weigh(best: Best, at: int, sides: np.ndarray, lengths: np.ndarray, rows: np.ndarray,
          row_lengths: np.ndarray, ids: np.ndarray) -> None:
    """Score documents for the questions from ``at`` on, and add those that may be among the best.

    ``sides`` has the word counts of a question in each column, ``rows`` those of a document in each row.
    Products of word counts are whole numbers. Single precision is much faster and holds them exactly
    up to 2**24; longer texts take double. All documents are compared roughly with the last of the
    best so far, and those that come within ``MARGIN`` of it get their exact score.
    """
    k = len(best.scores)
    exact = np.float32 if row_lengths.max() * lengths.max() < 2 ** 24 else np.float64
    found = rows.astype(exact, copy=False) @ sides.astype(exact, copy=False)
    rough = found * (1 / row_lengths).astype(found.dtype)[:, None]
    least = (best.scores[-1, at:at + len(lengths)] - MARGIN) * lengths
    open_ = np.flatnonzero(rough.max(axis=0) >= least)
    if not len(open_):
        return
    rough, least = rough[:, open_], least[open_]
    if len(rows) > k:
        least = np.maximum(least, np.partition(rough, -k, axis=0)[-k] - MARGIN * lengths[open_])
    row, column = np.nonzero(rough >= least)
    column = open_[column]
    scores = found[row, column].astype(np.float64) / (row_lengths[row] * lengths[column])
    best.add(at + column, ids[row], scores.round(DECIMALS))


def best_documents(documents: DataFrame, questions: pa.Table, k: int) -> DataFrame:
    """``(question_id, doc_id, score)``: the best documents of each task for every question."""
    asked = questions["question_id"].to_numpy()
    counts = _matrix(questions["counts"].combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, best = _lengths(counts), Best(len(asked), k)
        sides = np.ascontiguousarray(counts.T)
        for batch in (b for b in batches if b.num_rows):
            rows, ids = without_copies(_matrix(batch["counts"]), batch["doc_id"].to_numpy(), k)
            for start in range(0, len(ids), DOCUMENTS_AT_ONCE):
                part = slice(start, start + DOCUMENTS_AT_ONCE)
                row_lengths = _lengths(rows[part])
                for at in range(0, len(asked), COLUMNS_AT_ONCE):
                    some = slice(at, at + COLUMNS_AT_ONCE)
                    weigh(best, at, sides[:, some], lengths[some], rows[part], row_lengths,
                          ids[part])
        found = best.scores >= 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.broadcast_to(asked, found.shape)[found]), pa.array(best.ids[found]),
             pa.array(best.scores[found])], names=["question_id", "doc_id", "score"])

    return documents.select("doc_id", "counts").mapInArrow(
        run, "question_id bigint, doc_id bigint, score double")


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def contexts(questions: DataFrame, documents: DataFrame, work: str, k: int = 3) -> DataFrame:
    """``(question, rank, doc_id, score)``: the ``k`` most similar documents of each question.

    ``questions`` has distinct texts in ``question``, ``documents`` has ``doc_id`` and ``text``.
    Texts that are null or have no word neither ask nor answer. Scores are rounded to nine decimals;
    ties go to the smaller id.
    """
    spark = questions.sparkSession
    (word_counts(questions, "question").withColumn("question_id", F.monotonically_increasing_id())
     .write.parquet(f"{work}/questions"))
    word_counts(documents.select("doc_id", "text"), "text").drop("text").write.parquet(
        f"{work}/documents")
    asked, answers = (spark.read.parquet(f"{work}/{side}") for side in ("questions", "documents"))
    blocks = -(-asked.count() // QUESTIONS_AT_ONCE)
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("question_id"), F.lit(blocks)) == block)
        best_documents(answers, chosen.select("question_id", "counts").toArrow(), k).write.parquet(
            f"{work}/found/block={block}")
    if not blocks:
        return spark.createDataFrame([], "question string, rank int, doc_id bigint, score double")
    found = spark.read.parquet(f"{work}/found")
    order = Window.partitionBy("question_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked, "question_id").select("question", "rank", "doc_id", "score")


def prompts(found: DataFrame, documents: DataFrame) -> DataFrame:
    """``(question, prompt)``: each question after the whole texts of its documents, best first."""
    entry = F.concat(F.lit("Document "), F.col("rank").cast("string"), F.lit(":\n"), F.col("text"))
    listed = F.array_sort(F.collect_list(F.struct("rank", entry.alias("entry"))))
    question = F.concat(F.lit("Question: "), F.col("question"))
    return (found.join(documents.select("doc_id", "text"), "doc_id").groupBy("question")
            .agg(F.transform(listed, lambda part: part["entry"]).alias("entries"))
            .select("question", F.concat_ws("\n\n", F.lit(INSTRUCTION), "entries", question)
                    .alias("prompt")))


def question_contexts(spark: SparkSession, data_dir: str, k: int = 3, work: str | None = None
                      ) -> DataFrame:
    """The three most relevant documents for every question that users asked.

    A question is a distinct text of a conversation's user. Its prompt, with the texts of its
    documents, is written to the folder ``prompts`` of the work folder.
    """
    work = work or run_dir(spark, "question_contexts")
    questions = (table(spark, data_dir, "conversations").where("role = 'user' AND text IS NOT NULL")
                 .select(F.col("text").alias("question")).distinct())
    documents = table(spark, data_dir, "documents")
    contexts(questions, documents, work, k).write.parquet(f"{work}/contexts")
    found = spark.read.parquet(f"{work}/contexts")
    prompts(found, documents).write.parquet(f"{work}/prompts")
    return found
