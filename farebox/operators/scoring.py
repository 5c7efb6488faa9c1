"""Batch scoring with replaceable per-batch models, and fixed-vocabulary category indexing."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.ml.feature import SQLTransformer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_batches(df: DataFrame, predict: Callable[[pd.DataFrame], pd.Series],
                  features: list[str], output: str, return_type: str = "double") -> DataFrame:
    """Add ``output`` = ``predict(batch)`` computed on Arrow batches of the feature columns.

    Only the feature columns travel to Python, in batches of at most
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows, so memory per task is
    bounded. ``predict`` must be row-wise (each output row depends only on its
    input row), so the result does not depend on how rows are batched.
    """
    @F.pandas_udf(return_type)
    def _score(batch: pd.DataFrame) -> pd.Series:
        return predict(batch)

    return df.withColumn(output, _score(F.struct(*features)))


def vocabulary_indexers(vocabularies: dict[str, list[str]], suffix: str = "_index"
                        ) -> list[StringIndexerModel]:
    """Index string columns against fixed vocabularies; unseen values get the last index.

    Value ``v`` of column ``c`` maps to its position in ``vocabularies[c]``; any other
    value (and NULL) maps to ``len(vocabularies[c])``. One model per column, so each
    column's unknown index follows its own vocabulary.
    """
    return [StringIndexerModel.from_labels(labels, inputCol=c, outputCol=f"{c}{suffix}",
                                           handleInvalid="keep")
            for c, labels in vocabularies.items()]


def index_with(df: DataFrame, indexers: list[StringIndexerModel]) -> DataFrame:
    for model in indexers:
        df = model.transform(df)
    return df


def plain_indices(columns: list[str], suffix: str = "_n") -> SQLTransformer:
    """Copies of index columns without their label metadata, for encoders that size
    themselves from the data."""
    exprs = ", ".join(f"`{c}` + 0.0 AS `{c}{suffix}`" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def apply_scalar(df: DataFrame, fn: Callable, column: str, output: str,
                 return_type: str = "string") -> DataFrame:
    """Run a user's scalar Python function on one column, Arrow-batched.

    For anything a built-in expression can say, use the expression instead: this
    moves every value through a Python worker.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(output, udf(F.col(column)))
