"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillstream.analytics.customers import rfm_metrics
from tillstream.session import run_concurrently
from tillstream.storage.scratch import cached

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")
_SCALED_COLUMNS = tuple(f"{metric}_axis" for metric in _RFM_COLUMNS)


def _with_scaled_features(rfm_df: DataFrame) -> DataFrame:
    """Add each RFM metric log-transformed and standardized across customers, or 0 if constant."""
    log_features = [log1p(metric) for metric in _RFM_COLUMNS]
    moments = rfm_df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    scaled_features = (
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, moments, strict=True)
    )
    return rfm_df.withColumns(dict(zip(_SCALED_COLUMNS, scaled_features, strict=True)))


def _fit_centroids(
    scaled_df: DataFrame, num_segments: int, num_runs: int
) -> list[tuple[float, ...]]:
    distinct_points = (
        scaled_df.select(*_SCALED_COLUMNS).distinct().limit(num_segments + 1).collect()
    )
    if len(distinct_points) <= num_segments:
        return [tuple(point) for point in distinct_points]
    assembled_df = VectorAssembler(
        inputCols=list(_SCALED_COLUMNS), outputCol="features"
    ).transform(scaled_df)
    with cached(assembled_df.select("features")) as features:
        estimators = [
            KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            scaled_df.sparkSession,
            *(partial(kmeans.fit, features) for kmeans in estimators),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(map(float, centroid)) for centroid in best_model.clusterCenters()]


def segment_customers(
    lines: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return `rfm_metrics` with a `segment` column from the best of `num_runs` k-means fits.

    Segments are numbered from 0 in ascending order of spend. There are fewer than `num_segments`
    only if there are fewer distinct feature vectors.
    """
    scaled_df = _with_scaled_features(rfm_metrics(lines))
    centroids = sorted(
        _fit_centroids(scaled_df, num_segments, num_runs),
        key=lambda centroid: centroid[::-1],
    )
    distances = array(
        *(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(_SCALED_COLUMNS, centroid)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    nearest_index = array_position(distances, array_min(distances)) - 1
    return scaled_df.withColumn("segment", nearest_index.cast("int")).drop(
        *_SCALED_COLUMNS
    )
