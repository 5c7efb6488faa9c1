"""Documents for questions, against a comparison of every question with every document."""

import re

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from farebox.plans import question_contexts as Q


def words(text):
    return [w for w in re.split(r"\W+", (text or "").lower(), flags=re.A) if w]


def expected_contexts(spark, questions, documents):
    """Scores from counts of hashed words, pair by pair."""
    distinct = {w for text in (*questions, *(t for _, t in documents)) for w in words(text)}
    single = spark.createDataFrame([([w],) for w in distinct], "word array<string>")
    place = {r.word[0]: int(r.at.indices[0]) for r in
             HashingTF(inputCol="word", outputCol="at", numFeatures=256).transform(single).collect()}

    def counts(text):
        return np.bincount([place[w] for w in words(text)], minlength=256).astype(float)

    docs = {i: v for i, t in documents if (v := counts(t)).any()}
    rows = []
    for question in {q for q in questions if q is not None}:
        asked = counts(question)
        if asked.any():
            scores = sorted((-round(float(v @ asked / np.sqrt(v @ v) / np.sqrt(asked @ asked)), 9), i)
                            for i, v in docs.items())
            rows += [(question, n, i, -s) for n, (s, i) in enumerate(scores[:3], 1)]
    return sorted(rows)


@pytest.mark.parametrize("at_once", [(8192, 512), (20, 7)])
def test_every_document_is_weighed_for_every_question(spark, small_dir, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(Q, "QUESTIONS_AT_ONCE", at_once[0])
    monkeypatch.setattr(Q, "DOCUMENTS_AT_ONCE", at_once[1])
    found = Q.question_contexts(spark, small_dir, work=str(tmp_path / "work"))
    talks = spark.read.parquet(f"{small_dir}/conversations.parquet").where("role = 'user'").collect()
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    expected = expected_contexts(spark, [r.text for r in talks], docs)
    got = sorted(map(tuple, found.collect()))
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected], abs=1.1e-9)
    texts, prompts = dict(docs), spark.read.parquet(str(tmp_path / "work" / "prompts")).collect()
    assert len(prompts) == len({r[0] for r in got})
    best = {r[0]: r[2] for r in got if r[1] == 1}
    for r in prompts:
        assert f"Document 1:\n{texts[best[r.question]]}\n\n" in r.prompt
        assert r.prompt.endswith(f"Question: {r.question}")


def test_ties_and_texts_without_words(spark, tmp_path):
    docs = spark.createDataFrame([(9, "red boat"), (4, "Red, boat!"), (7, None), (5, "..."), (6, "tree"),
                                  (3, "red red boat")], "doc_id bigint, text string")
    asked = spark.createDataFrame([("boat red",), ("?",), (None,), ("TREE",)], "question string")
    found = sorted(map(tuple, Q.contexts(asked, docs, str(tmp_path / "a")).collect()))
    assert [r[:3] for r in found] == [("TREE", 1, 6), ("TREE", 2, 3), ("TREE", 3, 4),
                                      ("boat red", 1, 4), ("boat red", 2, 9), ("boat red", 3, 3)]
    assert Q.contexts(asked.limit(0), docs, str(tmp_path / "b")).count() == 0
    assert Q.contexts(asked, docs.limit(0), str(tmp_path / "c")).count() == 0


@pytest.mark.parametrize("longest", [1, 100_000])
def test_few_documents_are_ranked_and_none_of_the_best_is_missed(longest):
    random = np.random.default_rng(5)
    docs = random.poisson(0.5, (6000, 256)).astype(np.float32)
    docs[::50] *= longest
    docs[100:4000:3] = docs[100]
    docs[7] = docs[8] = docs[9]
    asked = random.poisson(0.1, (40, 256)).astype(np.float32)
    asked[:2] = docs[[100, 9]]
    asked[2] *= longest
    ids = random.permutation(len(docs))
    lengths = np.sqrt((asked.astype(float) ** 2).sum(axis=1))
    best, ranked = Q.Best(len(asked), 3), []
    add = best.add
    best.add = lambda question, *rest: (ranked.append(len(question)), add(question, *rest))
    rows, row_ids = Q.without_copies(docs, ids, 3)
    assert len(rows) == len(np.unique(docs, axis=0)) + 4
    for at in range(0, len(rows), 500):
        part = rows[at:at + 500]
        Q.weigh(best, 0, asked.T, lengths, part, np.sqrt((part.astype(float) ** 2).sum(axis=1)),
                row_ids[at:at + 500])
    exact = docs.astype(float) @ asked.T.astype(float)
    exact = (exact / np.sqrt((docs.astype(float) ** 2).sum(axis=1))[:, None] / lengths).round(9)
    for n in range(len(asked)):
        first = np.lexsort((ids, -exact[:, n]))[:3]
        assert best.ids[:, n].tolist() == ids[first].tolist()
        assert best.scores[:, n] == pytest.approx(exact[first, n], abs=1.1e-9)
    assert sum(ranked) < len(rows) * len(asked) / 50
