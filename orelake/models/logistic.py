"""Logistic regression trained with MLlib and scored with a native column expression."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.sources.location import Location

_REGULARIZATION = 0.01
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one weight per feature column, stored as JSON for easy review."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit to the boolean `label_col`. With only one class, predict its smoothed base rate."""
        total, positives = df.agg(F.count("*"), F.count_if(label_col)).first()
        if positives in (0, total):
            return cls(math.log((positives + 1) / (total - positives + 1)), {})
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        assembled_df = assembler.transform(df)
        labelled_df = assembled_df.select(
            "features", F.col(label_col).cast("double").alias("label")
        )
        model = LogisticRegression(regParam=_REGULARIZATION, tol=_TOLERANCE).fit(
            labelled_df
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        return cls(**json.loads(Location(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2))

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
