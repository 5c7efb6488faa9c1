"""Scoring, retrieval and exports."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from farebox.plans import retrieval as RT
from farebox.plans import scoring as SC
from tests.compare import assert_same


def test_duration_scoring_matches_sql(spark, small_dir):
    assert_same(SC.duration_scoring(spark, small_dir), small_dir, SC.DURATION_SCORING_SQL)


def test_duration_scoring_is_independent_of_batching(spark, small_dir):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small_batches = SC.duration_scoring(spark, small_dir)
        assert_same(small_batches, small_dir, SC.DURATION_SCORING_SQL)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_vocabularies_have_the_expected_sizes_and_keep_unknowns(spark):
    sizes = {k: len(v) for k, v in SC.TIP_VOCABULARIES.items()}
    assert sizes == {"PULocationID": 260, "DOLocationID": 261, "payment_type": 5}
    rows = spark.createDataFrame([(1.0, 1.0, 5.0, 0.0, 2, 103, 9, 1.0),
                                  (1.0, 1.0, 5.0, 0.0, 1, 1, 1, 1.0)],
                                 "passenger_count double, trip_distance double, "
                                 "fare_amount double, tolls_amount double, PULocationID int, "
                                 "DOLocationID int, payment_type int, tip_amount double")
    from farebox.operators.scoring import index_with, vocabulary_indexers
    out = index_with(SC.tip_features(rows), vocabulary_indexers(SC.TIP_VOCABULARIES)).collect()
    assert (out[0].PULocationID_index, out[0].DOLocationID_index,
            out[0].payment_type_index) == (260.0, 261.0, 5.0)
    assert (out[1].PULocationID_index, out[1].payment_type_index) == (0.0, 0.0)


def test_vocabularies_of_an_existing_model_set_the_indices(spark, small_dir, tmp_path):
    for name, values in {"PULocationID": "132\n7\n", "DOLocationID": "264\n",
                         "payment_type": "2\n1\n"}.items():
        (tmp_path / name).write_text(values)
    out = SC.tip_feature_encoding(spark, small_dir, SC.read_vocabularies(spark, str(tmp_path)))
    got = {(r.PULocationID, r.PULocationID_index) for r in out.collect()}
    assert {(c, i) for c, i in got if c in ("132", "7")} == {("132", 0.0), ("7", 1.0)}
    assert {i for c, i in got if c not in ("132", "7")} == {2.0}


def test_tip_model_beats_the_mean_on_held_out_trips(spark, medium_dir):
    row = SC.tip_model(spark, medium_dir).first()
    assert row.n_train > 0 and row.n_test > 0
    assert row.mae <= 0.8 * row.baseline_mae


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_retrieval_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(RT.retrieve_context(spark, data_dir), data_dir, RT.RETRIEVE_CONTEXT_SQL)


def test_retrieval_by_brute_force_with_odd_vectors(spark):
    vecs = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (5, [1.0, 0.0]), (6, [2.0, 0.0]),
            (7, [0.0, 1.0]), (8, [1.0, None]), (9, [1.0, 0.0, 0.0]), (10, [-1.0, 0.0]),
            (11, [0.0, 0.0]), (12, [])]
    df = spark.createDataFrame(vecs, "vec_id bigint, embedding array<float>")
    got = [(r.question_id, r.rank, r.doc_id) for r in
           RT.retrieve(df, F.col("vec_id") < 5).orderBy("question_id", "rank").collect()]
    # question 0 ties docs 5 and 6 at 1.0 (smaller id first), then 7 at 0.0
    assert got == [(0, 1, 5), (0, 2, 6), (0, 3, 7)]


def test_embed_documents_with_a_caller_encoder(spark, small_dir):
    def lengths(texts: pd.Series) -> np.ndarray:
        return np.stack([texts.str.len().to_numpy(), texts.str.count(" ").to_numpy()], axis=1)

    out = RT.embed_documents(spark, small_dir, encoder=lengths)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert out.count() == docs.count()
    joined = out.join(docs, "doc_id").select("embedding", "text").collect()
    assert all(r.embedding[0] == float(len(r.text or "")) for r in joined)
    default = RT.embed_documents(spark, small_dir)
    norms = default.select(F.aggregate("embedding", F.lit(0.0),
                                       lambda a, x: a + x * x).alias("n")).collect()
    assert all(abs(r.n - 1.0) < 1e-4 or r.n == 0.0 for r in norms)
