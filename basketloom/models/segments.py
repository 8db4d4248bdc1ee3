"""Customer segmentation by k-means clustering of each customer's purchase distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.plans.parallel import run_concurrently
from basketloom.plans.scratch import store, store_with_count

_RESTARTS = 3
_MAX_ITERATIONS = 100


def segment_customers(
    purchases: DataFrame, segment_count: int, row_threshold: int, seed: int = 0
) -> DataFrame:
    """Cluster the customers that have more than ``row_threshold`` purchase rows.

    ``purchases`` has ``customer_id`` and ``division``. A customer's profile is the share of their
    rows in each division, so ``division`` must have low cardinality, e.g. a two-character code.

    Returns ``(customer_id, row_count, segment, centre_distance)``.
    """
    counts = store(purchases.groupBy("customer_id", "division").count())
    divisions = sorted(
        row.division for row in counts.select("division").distinct().collect()
    )
    shares = F.transform(
        F.lit(divisions).cast("array<string>"),
        lambda division: F.zeroifnull(F.try_element_at("counts", division))
        / F.col("row_count"),
    )
    profiles, customer_count = store_with_count(
        counts.groupBy("customer_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.map_from_entries(F.collect_list(F.struct("division", "count"))).alias(
                "counts"
            ),
        )
        .where(F.col("row_count") > row_threshold)
        .select("customer_id", "row_count", shares.alias("profile"))
    )
    if not customer_count:
        return _with_centroid_distances(profiles.withColumn("segment", F.lit(0)))

    points = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(
            k=segment_count,
            seed=seed + n,
            maxIter=_MAX_ITERATIONS,
            predictionCol="segment",
        )
        for n in range(_RESTARTS)
    ]
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _with_centroid_distances(
        store(best_model.transform(points).drop("features"))
    )


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    centroids = (
        assignments.select("segment", F.posexplode("profile").alias("axis", "share"))
        .groupBy("segment", "axis")
        .agg(F.avg("share").alias("share"))
        .groupBy("segment")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "share")))["share"].alias(
                "centre"
            )
        )
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one row per segment.
    return assignments.join(F.broadcast(centroids), "segment").select(
        "customer_id", "row_count", "segment", distance.alias("centre_distance")
    )
