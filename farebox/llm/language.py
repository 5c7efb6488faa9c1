"""Language identification with string kernels.

Two texts are compared by the character n-grams of several lengths that occur in both (the blended
spectrum, by presence). Nyström landmarks stand for all training texts, and kernel ridge
regression learns one scorer per language against the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import map_rows

SLOTS = 1 << 15
LONGEST = 4
MULTIPLIER = np.uint32(0x9E3779B1)
TEXTS_AT_ONCE, CHARS_AT_ONCE = 64, 1 << 20
UNKNOWN = "und"
#: Held-out texts needed to tell what is unlike them, and how much texts that are all alike may vary.
HELD_OUT, SLACK = 20, 0.1
#: Keeps letters of the ASCII range and turns its other characters into spaces.
LETTERS = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def presence(texts: list[str | None]) -> np.ndarray:
    """A row per text that marks the n-grams of 1 to ``LONGEST`` characters in it, by hash slot."""
    marks = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(marks, texts):
        text = (text or "").lower()
        for at in range(0, len(text), CHARS_AT_ONCE):
            part = text[at:at + CHARS_AT_ONCE + LONGEST - 1]
            chars = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
            chars = np.where(chars < 128, LETTERS[np.minimum(chars, 127)], chars)
            hashed = np.zeros(len(chars), np.uint32)
            for n in range(min(LONGEST, len(chars))):
                hashed = (hashed[:len(chars) - n] ^ chars[n:]) * MULTIPLIER
                hashed ^= hashed >> np.uint32(15)
                row[hashed & np.uint32(SLOTS - 1)] = 1
    return marks


def likeness(marks: np.ndarray, typical: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of each text's number of n-grams and of its mean kernel value with the training
    texts of the language it is most like."""
    size = np.maximum(marks.sum(axis=1), 1)
    return np.log(size), np.log(np.maximum((marks @ typical).max(axis=1) / np.sqrt(size), 1e-9))


@dataclass(frozen=True)
class Usual:
    """The likeness that texts in a known language have, which grows with their size."""
    slope: float = 0.0
    level: float = 0.0
    least: float = -np.inf

    def distance(self, size: np.ndarray, like: np.ndarray) -> np.ndarray:
        return like - self.slope * size - self.level


def usual_likeness(marks: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, Usual]:
    """The typical text of each language from half of its texts, and the likeness of the others.

    A text may fall short of what is usual for its size by twice as much as 99% of the others do.
    With fewer than ``HELD_OUT`` others there is no limit.
    """
    typical, others = [], []
    for name in np.unique(languages):
        own = np.flatnonzero(languages == name)
        part = marks[own[::2]].astype(np.float32)
        part /= np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1))
        typical.append(part.mean(axis=0))
        others.extend(own[1::2])
    typical = np.stack(typical, axis=1)
    if len(others) < HELD_OUT:
        return typical, Usual()
    size, like = np.concatenate([likeness(marks[others[i:i + TEXTS_AT_ONCE]].astype(np.float32), typical)
                                 for i in range(0, len(others), TEXTS_AT_ONCE)], axis=1)
    spread = size - size.mean()
    slope = float(spread @ like / max(spread @ spread, 1e-9))
    level = float(like.mean() - slope * size.mean())
    return typical, Usual(slope, level, 2 * min(float(np.quantile(like - slope * size - level, 0.01)),
                                                -SLACK))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the weight of every n-gram slot for each of them.

    The kernel with the landmarks and the regression on it are both linear in the marks of a
    normalised text, so their product is all that scoring needs. ``typical`` has the mean of the
    normalised training texts of each language, and ``usual`` tells how like them a text is.
    """
    languages: list[str]
    weights: np.ndarray
    typical: np.ndarray
    usual: Usual

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return self.judged(texts)[0]

    def judged(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The scores of each text, and whether it is like the training texts of some language."""
        marks = presence(texts)
        length = np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))
        return marks @ self.weights / length, self.usual.distance(*likeness(marks, self.typical)
                                                                  ) >= self.usual.least


def fit_languages(texts: list[str], languages: list[str], landmarks: int = 300,
                  ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on the Nyström features of the texts, one language against the rest.

    ``texts`` come in random order; every k-th one is a landmark.
    """
    names = sorted(set(languages))
    marks = np.concatenate([presence(texts[i:i + TEXTS_AT_ONCE]).astype(np.uint8)
                            for i in range(0, len(texts), TEXTS_AT_ONCE)])
    chosen = marks[::max(1, len(texts) // landmarks)].astype(np.float32)
    chosen /= np.sqrt(np.maximum(chosen.sum(axis=1, keepdims=True), 1))
    kernel = np.concatenate([
        (part := marks[i:i + TEXTS_AT_ONCE].astype(np.float32)) @ chosen.T
        / np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1))
        for i in range(0, len(texts), TEXTS_AT_ONCE)]).astype(float)
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ whiten
    goal = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    weight = 1 / (np.unique(languages, return_counts=True)[1])[np.searchsorted(names, languages)]
    weight = (weight / weight.mean())[:, None]
    solved = np.linalg.solve(features.T @ (features * weight)
                             + ridge * len(texts) * np.eye(features.shape[1]),
                             features.T @ (goal * weight))
    return LanguageModel(names, (chosen.T @ (whiten @ solved)).astype(np.float32),
                         *usual_likeness(marks, np.array(languages)))


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", sample_documents: int = 500) -> LanguageModel | None:
    """Learn from at most ``sample_documents`` texts of each language, drawn by a hash of their id.

    Rows without an id, a language or a letter are left out; None if no row remains.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                        F.col(text_col).alias("text"))
    # The ids come first, so only the drawn texts move; there is a bounded number for each language.
    ids = (named.where("id is not null and lang is not null").select("id", "lang")
           .withColumn("place", F.row_number().over(drawn))
           .where(F.col("place") <= sample_documents).select("id", "lang"))
    sample = (named.join(F.broadcast(ids), ["id", "lang"]).where(F.col("text").rlike(r"\p{L}"))
              .orderBy(F.xxhash64("id"), "id").select("text", "lang").collect())
    return fit_languages([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def find_languages(texts: list[str | None], model: LanguageModel | None
                   ) -> list[tuple[str, float, bool]]:
    """``(language, score, familiar)`` of each text; ``familiar`` if it is like the training texts."""
    found = [(UNKNOWN, 0.0, False)] * len(texts)
    places = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
    for at in range(0, len(places), TEXTS_AT_ONCE):
        part = places[at:at + TEXTS_AT_ONCE]
        scores, familiar = model.judged([texts[i] for i in part])
        for i, best, score, like in zip(part, scores.argmax(axis=1), scores.max(axis=1), familiar):
            found[i] = (model.languages[best], float(np.clip((score + 1) / 2, 0, 1)), bool(like))
    return found


def recognised(text: Column, model: LanguageModel | None, min_score: float = 0.3) -> Column:
    """Whether a text is in one of the languages learned.

    A text that every language's scorer puts among the rest scores well under one half; texts that
    mix languages score about one half. So do texts unlike all that was learned, which are told by
    their likeness to the training texts.
    """
    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        found = find_languages(texts.tolist(), model)
        return pd.Series([like and score >= min_score for _, score, like in found], dtype=bool)

    return known(text)


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row; the score lies between 0 and 1.

    Texts that are null or have no letter, and all texts if there is no model, are ``und`` with
    score 0.
    """
    def rows(batch):
        found = find_languages(batch["text"], model)
        return dict(zip(("doc_id", "lang_pred", "score"), (batch["doc_id"], *list(zip(*found))[:2])))

    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                F.col(text_col).alias("text")),
                    rows, "doc_id long, lang_pred string, score double")
