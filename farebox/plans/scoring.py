"""Batch scoring: a stand-in duration model, and a tip regressor on fixed vocabularies.

The tip model's pickup, drop-off and payment codes are categories indexed against
fixed vocabularies (unseen codes share one extra index), one-hot encoded, and
combined with passenger count, distance, fare, tolls and a payment-by-fare term; a
linear regression is fitted with the normal equations in one pass over the data.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import in_period
from farebox.operators.scoring import (index_with, plain_indices, score_batches,
                                       vocabulary_indexers)
from farebox.plans.common import run_dir, table

DURATION_FEATURES = ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID",
                     "trip_distance"]


def distance_times_five(batch: pd.DataFrame) -> pd.Series:
    """Stand-in duration model: five minutes per mile."""
    return batch["trip_distance"] * 5.0


def duration_scoring(spark: SparkSession, data_dir: str, predict=distance_times_five
                     ) -> DataFrame:
    """Add ``predicted_duration`` to every green trip with a replaceable per-batch model."""
    trips = table(spark, data_dir, "green_trips").select(*DURATION_FEATURES)
    return score_batches(trips, predict, ["trip_distance"], "predicted_duration")


DURATION_SCORING_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
       trip_distance * 5 AS predicted_duration
FROM green_trips
"""

# Location ids the tip model's vocabularies leave out; both cover ids 1 to 265 otherwise.
PICKUP_VOCABULARY_GAPS = (2, 103, 104, 110, 199)
DROPOFF_VOCABULARY_GAPS = (103, 104, 110, 199)
LOCATION_IDS = range(1, 266)
# Payment codes of the tip model's vocabulary, in index order.
PAYMENT_VOCABULARY = ["1", "5", "3", "2", "4"]

TIP_VOCABULARIES = {
    "PULocationID": [str(i) for i in LOCATION_IDS if i not in PICKUP_VOCABULARY_GAPS],
    "DOLocationID": [str(i) for i in LOCATION_IDS if i not in DROPOFF_VOCABULARY_GAPS],
    "payment_type": PAYMENT_VOCABULARY,
}
NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CODES = list(TIP_VOCABULARIES)


def tip_features(trips: DataFrame) -> DataFrame:
    """Numeric features as they are and the three codes as text."""
    return trips.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC],
                        *[F.col(c).cast("string").alias(c) for c in CODES],
                        F.col("tip_amount").cast("double").alias("tip_amount"))


def read_vocabularies(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The vocabularies of an existing model: a text file per code, named as its column, with one
    value a line in index order."""
    return {c: spark.read.text(f"{folder}/{c}", wholetext=True).first()[0].split() for c in CODES}


def tip_feature_encoding(spark: SparkSession, data_dir: str,
                         vocabularies: dict[str, list[str]] = TIP_VOCABULARIES) -> DataFrame:
    """Yellow trips with their codes indexed against fixed vocabularies.

    Unknown codes (and missing ones) get the index one past the end: 260, 261 and 5 by default.
    To score with a model trained elsewhere, pass its vocabularies (see ``read_vocabularies``).
    """
    features = tip_features(table(spark, data_dir, "yellow_trips"))
    return index_with(features, vocabulary_indexers(vocabularies))


def tip_pipeline(vocabularies: dict[str, list[str]]) -> Pipeline:
    indexed = [f"{c}_index" for c in CODES]
    plain = [f"{c}_n" for c in indexed]
    vectors = [f"{c}_vec" for c in CODES]
    return Pipeline(stages=[
        *vocabulary_indexers(vocabularies),
        plain_indices(indexed),
        OneHotEncoder(inputCols=plain, outputCols=vectors, dropLast=False,
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["fare_amount"], outputCol="fare_vec"),
        Interaction(inputCols=["payment_type_vec", "fare_vec"], outputCol="payment_by_fare"),
        VectorAssembler(inputCols=NUMERIC + vectors + ["payment_by_fare"], outputCol="features"),
        LinearRegression(labelCol="tip_amount", featuresCol="features"),
    ])


def usable_tip_rows(yellow: DataFrame) -> DataFrame:
    needed = NUMERIC + CODES + ["tip_amount"]
    rows = yellow.filter(F.col("fare_amount") != 0)
    for c in needed:
        rows = rows.filter(F.col(c).isNotNull())
    return rows


def tip_model(spark: SparkSession, data_dir: str,
              vocabularies: dict[str, list[str]] = TIP_VOCABULARIES) -> DataFrame:
    """Fit on 2019 trips, save the model with its vocabularies, score 2020 trips.

    Returns the training and test row counts, the test mean absolute error and
    that of always predicting the training mean.
    """
    usable = usable_tip_rows(table(spark, data_dir, "yellow_trips"))
    pickup = "tpep_pickup_datetime"
    train = tip_features(usable.filter(in_period(pickup, "2019-01-01 00:00:00",
                                                 "2020-01-01 00:00:00")))
    test = tip_features(usable.filter(in_period(pickup, "2020-01-01 00:00:00",
                                                "2021-01-01 00:00:00")))
    path = f"{run_dir(spark, 'tip_model')}/model"
    tip_pipeline(vocabularies).fit(train).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(test)
    mean_tip = train.agg(F.avg("tip_amount")).first()[0]
    mean = F.lit(mean_tip if mean_tip is not None else 0.0)
    error = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("prediction") - F.col("tip_amount"))).alias("mae"),
        F.avg(F.abs(mean - F.col("tip_amount"))).alias("baseline_mae"))
    n_train = train.count()
    return error.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "mae",
                        "baseline_mae")
