"""User segmentation by click and purchase behaviour."""

import json
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.values import null_if_out_of_range
from clicktrail.models.fitting import bin_examples
from clicktrail.operators.events import (
    activity_aggregates,
    union_sources,
    deduplicate_events,
)
from clicktrail.session import parallel_map
from clicktrail.sources.files import Folder, scratch_dir, store

SEGMENT_FEATURES = ("clicks", "purchases", "spend")

_MODEL_FILE = "segments.json"
_BINS_PER_STDDEV = 50

# The mean and standard deviation of each log-transformed feature.
_Scaling = dict[str, list[float | None]]


def compute_user_features(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count each user's deduplicated clicks and purchases, and sum their in-range purchase values."""
    return (
        union_sources(deduplicate_events(clicks), deduplicate_events(purchases))
        .filter(F.col("user_id").isNotNull())
        .withColumn("value", null_if_out_of_range())
        .groupBy("user_id")
        .agg(*activity_aggregates())
        .withColumnRenamed("revenue", "spend")
    )


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and k-means centroids, stored in the directory ``path``."""

    path: str

    def fit(
        self, features: DataFrame, num_segments: int = 4, num_runs: int = 3
    ) -> None:
        """Run k-means on the standardised log features with several seeds, and save the lowest-cost model."""
        moments = [
            F.array(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name))).alias(name)
            for name in SEGMENT_FEATURES
        ]
        scaling = features.agg(*moments).first().asDict()
        binned = bin_examples(
            features.select(*_scale_features(scaling)).toDF(*SEGMENT_FEATURES),
            _BINS_PER_STDDEV,
        )
        with scratch_dir(features.sparkSession, "habit_cells") as tmp_dir:
            centroids = _fit_best_centroids(
                store(binned, tmp_dir), num_segments, num_runs
            )
        model = {"scaling": scaling, "centres": sorted(centroids, key=sum)}
        Folder(features.sparkSession, self.path).write_note(
            _MODEL_FILE, json.dumps(model)
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add each user's ``segment``, numbered from least to most active."""
        model = json.loads(
            Folder(features.sparkSession, self.path).read_note(_MODEL_FILE)
        )
        scaled = _scale_features(model["scaling"])

        def build_candidate(segment: int, centroid: list[float]) -> Column:
            distance = sum(
                (feature - coord) ** 2
                for feature, coord in zip(scaled, centroid, strict=True)
            )
            return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

        nearest = F.array_min(
            F.array(*[build_candidate(*item) for item in enumerate(model["centres"])])
        )
        return features.withColumn("segment", nearest["segment"])


def _scale_features(scaling: _Scaling) -> list[Column]:
    return [
        (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in scaling.items()
    ]


def _fit_best_centroids(binned: DataFrame, k: int, num_runs: int) -> list[list[float]]:
    if len(binned.take(2)) < 2:
        return [[0.0] * len(SEGMENT_FEATURES)]
    vectors = VectorAssembler(
        inputCols=SEGMENT_FEATURES, outputCol="features"
    ).transform(binned)
    estimators = [
        KMeans(k=k, weightCol="weight", maxIter=100, tol=2e-3, seed=seed)
        for seed in range(num_runs)
    ]
    models = parallel_map(
        binned.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    return [
        centroid.tolist()
        for centroid in min(
            models, key=lambda m: m.summary.trainingCost
        ).clusterCenters()
    ]
