"""Customer segmentation: k-means on standardized log recency, frequency and spend (RFM)."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.session import map_concurrently
from orelake.sources.location import Location

MEASURES = ("recency_days", "order_count", "spend")

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 60
_TOLERANCE = 0.01
_MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters for each measure, and segment centroids in ascending order of spend."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, customers: DataFrame, num_segments: int = 5) -> SegmentModel:
        """Fit on one row of MEASURES per customer. The input is scanned several times."""
        log_cols = [F.log1p(name) for name in MEASURES]
        count, means, stddevs = customers.agg(
            F.count("*"),
            F.array(*map(F.avg, log_cols)),
            F.array(*map(F.stddev_pop, log_cols)),
        ).first()
        origin = [0.0] * len(MEASURES)
        if count == 0:
            return cls(origin, origin, [origin])
        scaler = cls(means, stddevs, [origin])
        features_df = customers.select(
            array_to_vector(F.array(*scaler._point())).alias("features")
        )

        def fit_kmeans(seed: int) -> KMeansModel:
            kmeans = KMeans(
                k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
            )
            return kmeans.fit(features_df)

        models = map_concurrently(customers.sparkSession, fit_kmeans, _SEEDS)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centres = sorted(
            (centre.tolist() for centre in best_model.clusterCenters()),
            key=lambda c: c[-1],
        )
        return replace(scaler, centres=centres)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        return cls(**json.loads(Location(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2))

    def segment(self) -> Column:
        """Return the zero-based index of each customer's nearest centroid."""
        point = self._point()
        distances = F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            ]
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def _point(self) -> list[Column]:
        return [
            (F.log1p(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]
