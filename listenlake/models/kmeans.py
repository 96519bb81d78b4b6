"""K-means for sparse points of any dimensionality, initialized from given cluster assignments.

Spark's KMeans supports only randomized initialization and keeps all centroids on every machine.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.operators.joins import lookup
from listenlake.sources.workspace import materialize_with_metrics


def k_means(
    points: DataFrame,
    initial_assignments: DataFrame,
    k: int,
    max_iterations: int = 40,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Assign each ``id`` a ``cluster_id`` below ``k``, never increasing the initial squared error.

    ``points`` is a materialized table of ``id``, non-null ``axis`` and ``value``; missing axes are
    0. Centroids are also stored by axis, so only the ``k`` cluster sizes and centroid norms are
    collected to the driver. Iteration stops once the relative decrease in squared error is within
    ``tolerance``. An empty cluster is reinitialized with the point farthest from its centroid.
    """
    sum_of_squares = points.agg(F.zeroifnull(F.sum(F.col("value") ** 2))).first()[0]
    coordinates = F.collect_list(F.struct("axis", "value")).alias("coordinates")
    assignments = points.groupBy("id").agg(coordinates).join(initial_assignments, "id")
    previous_error = float("inf")
    for _ in range(max_iterations):
        sums, sizes, norms = _cluster_sums(assignments, k)
        error = sum_of_squares - sum(size * norm for size, norm in zip(sizes, norms))
        dot_products = F.array(
            *[F.sum(F.col("value") * F.col("sums")[n]) for n in range(k)]
        )
        assignments = (
            lookup(points, sums, "axis", "inner")
            .groupBy("id")
            .agg(
                coordinates,
                F.sum(F.col("value") ** 2).alias("norm"),
                dot_products.alias("products"),
            )
            .transform(_assign_nearest_centroid, sizes, norms)
        )
        reseed_candidates = (
            assignments.filter("gap > 1e-6").orderBy(F.desc("gap"), "id").select("id")
        )
        if 0 in sizes and (farthest_point := reseed_candidates.first()):
            new_cluster_id = F.when(F.col("id") == farthest_point.id, sizes.index(0))
            assignments = assignments.withColumn(
                "cluster_id", F.coalesce(new_cluster_id, "cluster_id")
            )
        elif previous_error - error <= tolerance * abs(error):
            break
        previous_error = error
    return assignments.select("id", "cluster_id")


def _cluster_sums(
    assignments: DataFrame, k: int
) -> tuple[DataFrame, list[float], list[float]]:
    """Return the cluster ``sums`` per ``axis``, the cluster sizes and the squared centroid norms."""
    # Give every point a 1 on a sentinel null axis, so the sums on that axis are the cluster sizes.
    sentinel = F.struct(F.lit(None).alias("axis"), F.lit(1.0).alias("value"))
    augmented_coordinates = F.concat("coordinates", F.array(sentinel))
    cluster_values = [
        F.when(F.col("cluster_id") == n, F.col("value")).otherwise(0.0)
        for n in range(k)
    ]
    is_sentinel = F.col("axis").isNull()
    totals = [F.col("sums")[n] for n in range(k)]
    sums, metrics = materialize_with_metrics(
        assignments.select("cluster_id", F.inline(augmented_coordinates))
        .groupBy("axis")
        .agg(F.array(*map(F.sum, cluster_values)).alias("sums")),
        "cluster-sums",
        sizes=F.array(
            *[F.zeroifnull(F.sum(F.when(is_sentinel, total))) for total in totals]
        ),
        squares=F.array(
            *[F.zeroifnull(F.sum(F.when(~is_sentinel, total**2))) for total in totals]
        ),
    )
    norms = [
        sum_of_squares / max(size, 1) ** 2
        for size, sum_of_squares in zip(metrics["sizes"], metrics["squares"])
    ]
    return sums, metrics["sizes"], norms


def _assign_nearest_centroid(
    points: DataFrame, sizes: list[float], norms: list[float]
) -> DataFrame:
    """Add the nearest centroid's index as ``cluster_id`` and its squared distance as ``gap``."""
    # Pass each array as a single literal so the generated code is identical across iterations.
    size_array, norm_array = (
        F.from_json(F.lit(json.dumps(values)), "array<double>")
        for values in (sizes, norms)
    )

    def score_centroid(dot_product: Column, n: Column) -> Column:
        # Round so that ties do not depend on floating-point summation order.
        squared_distance = (
            F.rint(
                (F.col("norm") - 2 * dot_product / size_array[n] + norm_array[n]) * 1e12
            )
            / 1e12
        )
        return F.when(
            size_array[n] > 0,
            F.struct(squared_distance.alias("gap"), n.alias("cluster_id")),
        )

    nearest = F.array_min(F.transform("products", score_centroid))
    return points.select("id", "coordinates", F.inline(F.array(nearest)))
