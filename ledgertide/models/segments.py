"""Behavioural user segmentation using k-means on user indicators."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.evaluation import with_pushdown_barrier
from ledgertide.models.base import SavedModel, array_literal, squared_distance
from ledgertide.session import run_concurrently
from ledgertide.sources.folders import materialize


@dataclass(frozen=True)
class SegmentModel(SavedModel):
    """Assigns users to the nearest of `centers`. `means` holds each segment's mean training feature vector."""

    centers: list[list[float]]
    means: list[list[float]]

    @classmethod
    def fit(
        cls, users: DataFrame, num_segments: int = 5, num_runs: int = 3
    ) -> "SegmentModel":
        """Keep the lowest-cost of `num_runs` fits. There are fewer segments only if there are fewer distinct vectors."""
        vector_counts = materialize(
            users.groupBy("features")
            .count()
            .withColumn("features", array_to_vector("features"))
        )
        centers = [
            row.features.toArray() for row in vector_counts.take(num_segments + 1)
        ]
        if len(centers) > num_segments:
            estimators = (
                KMeans(k=num_segments, weightCol="count", maxIter=100, seed=seed)
                for seed in range(num_runs)
            )
            models = run_concurrently(
                users.sparkSession,
                *(partial(kmeans.fit, vector_counts) for kmeans in estimators)
            )
            centers = min(
                models, key=lambda model: model.summary.trainingCost
            ).clusterCenters()
        centers = [center.tolist() for center in centers]
        means_df = users.groupBy(_nearest_center(centers).alias("segment")).agg(
            Summarizer.mean(array_to_vector("features"))
        )
        mean_rows = sorted(means_df.collect(), key=lambda row: row.segment)
        return cls(
            [centers[segment] for segment, _ in mean_rows],
            [mean.toArray().tolist() for _, mean in mean_rows],
        )

    def assign(self, users: DataFrame) -> DataFrame:
        """Return each user's segment and squared distance from the segment mean."""
        assigned = users.select(
            "*", with_pushdown_barrier(_nearest_center(self.centers).alias("segment"))
        )
        distance = squared_distance(
            F.col("features"), F.get(array_literal(self.means), "segment")
        )
        return assigned.select("user_id", "segment", distance.alias("squared_distance"))


def _nearest_center(centers: list[list[float]]) -> Column:
    def build_distance_struct(center: Column, index: Column) -> Column:
        return F.struct(
            squared_distance(F.col("features"), center).alias("distance"),
            index.alias("index"),
        )

    return F.array_min(F.transform(array_literal(centers), build_distance_struct))[
        "index"
    ]
