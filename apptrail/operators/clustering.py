"""K-means clustering over the full dataset, using the best of several MLlib runs.

A single run often converges to a poor local optimum, so several seeds are tried and the model with
the lowest cost is kept. Duplicate points are fitted as one weighted point.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.workspace import checkpointed

RUNS = 12
CONCURRENT_RUNS = 4


def with_cluster(
    points: DataFrame, feature_cols: Sequence[str], k: int, n_runs: int = RUNS
) -> DataFrame:
    """Add ``cluster``, numbered from 0 along the first feature. Features must be standardised."""
    weighted_points = checkpointed(
        points.groupBy(*feature_cols).agg(F.count("*").alias("weight"))
    )
    centres = [
        list(point) for point in weighted_points.select(*feature_cols).take(k + 1)
    ]
    if len(centres) > k:
        centres = _fit_best_centres(weighted_points, feature_cols, k, n_runs)
    centres = sorted(centres) or [[0.0] * len(feature_cols)]
    distances = F.array(
        *(_squared_distance(feature_cols, centre) for centre in centres)
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return points.withColumn("cluster", nearest_index.cast("int"))


def _fit_best_centres(
    points: DataFrame, feature_cols: Sequence[str], k: int, n_runs: int
) -> list[list[float]]:
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(points)

    def fit(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=k, seed=seed, weightCol="weight", initSteps=3, tol=0.005).fit(
            vectors
        )
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    with ThreadPoolExecutor(CONCURRENT_RUNS) as pool:
        return min(pool.map(fit, range(n_runs)))[1]


def _squared_distance(feature_cols: Sequence[str], centre: Sequence[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(feature_cols, centre)
        )
    )
