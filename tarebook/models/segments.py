"""Customer segmentation by order frequency, order size and bulk share."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_non_empty
from tarebook.operators.sizing import checkpoint, measure
from tarebook.schema import BULK
from tarebook.sources.store import Store, Table

SEGMENT_CENTRES = Table("segment_centres")

_FEATURES = {
    "log_loads": "ln(loads)",
    "mean_qty": "mean_qty",
    "bulk_share": "bulk_share",
}
_MAX_INITIALIZATIONS = 6
_TARGET_UNEXPLAINED_VARIANCE_RATIO = 0.4


def customer_segments(
    shipments: DataFrame, store: Store, num_segments: int = 5
) -> DataFrame:
    """Assign each customer a `segment` by k-means, and store each segment's centroid and size."""
    order_stats_df = (
        shipments.where(all_non_empty("customer_no"))
        .where("planned_qty > 0")
        .groupBy("customer_no")
        .agg(
            *exprs(
                "count(*) AS loads",
                "double(sum(planned_qty)) / count(*) AS mean_qty",
                f"count_if(division = '{BULK}') / count(*) AS bulk_share",
            )
        )
    )
    moments = {
        name: F.expr(
            f"array(avg({sql}), if(min({sql}) < max({sql}), stddev_pop({sql}), 0))"
        )
        for name, sql in _FEATURES.items()
    }
    customers = measure(order_stats_df, **moments)
    scaled_features = [
        f"({_FEATURES[name]} - {mean}D) / {stddev}D"
        for name, (mean, stddev) in sorted(customers.facts.items())
        if stddev
    ]
    if scaled_features:
        features_df = customers.rows.withColumn(
            "features", array_to_vector(F.array(*exprs(*scaled_features)))
        )
        model = _fit_best_kmeans(
            features_df,
            num_segments,
            total_squares=customers.count * len(scaled_features),
        )
        segmented_df = checkpoint(model.transform(features_df).drop("features"))
    else:
        segmented_df = customers.rows.withColumn("segment", F.lit(0))

    centroids_df = segmented_df.groupBy("segment").agg(
        *exprs(
            "count(*) AS customers",
            *(f"avg({sql}) AS {name}" for name, sql in _FEATURES.items()),
        )
    )
    with store.commit() as commit:
        commit.replace(SEGMENT_CENTRES, centroids_df)
    return segmented_df


def _fit_best_kmeans(
    features_df: DataFrame, num_segments: int, total_squares: float
) -> KMeansModel:
    """Return the best k-means model across several seeds.

    Stops early once a model has no empty clusters and meets the unexplained variance target.
    """
    candidates = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=num_segments, seed=seed, tol=0.01, predictionCol="segment"
        ).fit(features_df)
        num_empty_clusters = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_ratio = model.summary.trainingCost / total_squares
        candidates.append((num_empty_clusters, unexplained_ratio, seed, model))
        if (
            not num_empty_clusters
            and unexplained_ratio <= _TARGET_UNEXPLAINED_VARIANCE_RATIO
        ):
            break
    return min(candidates)[-1]
