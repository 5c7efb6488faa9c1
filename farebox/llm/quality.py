"""Text quality by compression.

One zstandard dictionary is built from good texts and one from bad texts. A text resembles the
class whose dictionary compresses it better. The normalised difference of the two compressed sizes
is calibrated on other labelled texts, together with how far the text shrinks at all: text that only
repeats itself shrinks alike with either dictionary. The result is the probability of a good text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import map_rows, utf8

BLOCK = 4096
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of both classes, and the weights that turn compressed sizes into log-odds."""
    good: bytes
    bad: bytes
    weights: tuple[float, float, float]
    share: float  # of good texts among the labelled ones

    def score(self, text: bytes) -> float:
        if not text:
            return self.share
        odds = float(np.dot(self.weights, (*compressed_sizes(text, self.good, self.bad), 1.0)))
        return 1 / (1 + math.exp(-min(max(odds, -30.0), 30.0)))


def build_dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the end of the texts themselves where they are too few to train."""
    blocks = [t[i:i + BLOCK] for t in texts for i in range(0, len(t), BLOCK)]
    try:
        return zstandard.train_dictionary(size, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-size:] or b"-" * 8


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def compressed_sizes(text: bytes, good: bytes, bad: bytes) -> tuple[float, float]:
    """How much smaller the good dictionary makes a text, as a share of both compressed sizes, and
    the logarithm of the share of its size that remains.

    The text is compressed in blocks, so that the dictionaries matter throughout a long one.
    """
    blocks = [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]
    a, b = (sum(len(c.compress(block)) for block in blocks) for c in map(compressor, (good, bad)))
    return (b - a) / (a + b), math.log((a + b) / (2 * len(text)))


def calibrate(sizes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression on the columns of ``sizes`` and a constant."""
    x = np.column_stack([sizes, np.ones(len(sizes))])
    beta, ridge = np.zeros(x.shape[1]), 1e-3 * np.eye(x.shape[1])
    for _ in range(100):  # Newton's method, in bounded steps
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (weights * np.maximum(p * (1 - p), 1e-9))[:, None]
        step = np.linalg.solve((x * curve).T @ x + ridge,
                               x.T @ (weights * (labels - p)) - ridge @ beta)
        beta += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, beta))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  sample_documents: int = 3000, dictionary_bytes: int = 1 << 15) -> QualityModel:
    """Fit the model on at most ``sample_documents`` labelled documents of each class (1 and 0).

    Documents are drawn by a hash of their id. Half of them build the dictionaries and half
    calibrate the score, weighted by how common each class is. Other labels and ids that are null
    are ignored; if a class has no document, every score is the share of good labels.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
                          ).where("id is not null and label in (0, 1)")
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id")
             .limit(sample_documents) for label in (0, 1)]
    # At most 2 * sample_documents ids, so their texts are found without a shuffle.
    sample = (docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text"))
              .join(F.broadcast(drawn[0].union(drawn[1])), "id")
              .withColumn("builds", F.xxhash64("id", F.lit("half")) % 2 == 0))
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in sample.where("builds").select("label", "text").toLocalIterator():
        texts[row["label"]].append(bytes(row["text"]))
    good, bad = (build_dictionary(texts[label], dictionary_bytes) for label in (1, 0))

    def rows(batch):
        shares, remains = zip(*(compressed_sizes(t, good, bad) for t in batch["text"]))
        return {"label": batch["label"], "difference": shares, "remains": remains}

    share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
    measured = map_rows(sample.where("not builds and length(text) > 0").select("label", "text"), rows,
                        "label int, difference double, remains double").toPandas()
    if measured["label"].nunique() < 2:
        return QualityModel(good, bad, (0.0, 0.0, math.log(share / (1 - share))), share)
    counts = measured["label"].value_counts()
    common = measured["label"].map(lambda label: totals[label] / counts[label]).to_numpy()
    return QualityModel(good, bad, calibrate(measured[["difference", "remains"]].to_numpy(),
                                             measured["label"].to_numpy(float),
                                             common / common.mean()), share)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row; null and empty texts get the share of
    good texts among the labelled ones."""
    def rows(batch):
        return {"doc_id": batch["doc_id"],
                "score": list(map(model.score, batch["text"]))}

    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                utf8(F.col(text_col)).alias("text")),
                    rows, "doc_id long, score double")
