"""K-means segmentation of stores by revenue, sell-through and inventory size.

Clusters are initialised from equal-sized sell-through buckets, the equivalent of fixed tiers. No
iteration increases the within-cluster variance, so the result is at least as good as those buckets,
and it is deterministic. The loop is implemented here because MLlib's ``KMeans`` does not accept
initial centroids. Each iteration is one aggregation that returns one row per segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stockloom.operators.ordered import with_preceding_sums
from stockloom.sources.scratch import materialize

Point = Sequence[float]

_FEATURES = ("revenue_feature", "stock_feature", "sell_through_feature")
# K-means has converged once at most this fraction of stores would change cluster.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_ITERATIONS = 300
# The last digits of floating-point sums depend on row order, so round for determinism.
_CENTROID_PLACES = 11


def _stable_asinh(column: str) -> Column:
    """Compute asinh by symmetry, as Spark's loses all precision for large negative values."""
    return F.signum(column) * F.asinh(F.abs(column))


def _standardise_features(stores: DataFrame) -> DataFrame:
    """Add z-scored features, applying asinh to revenue and inventory as a few stores are huge."""
    features = (
        _stable_asinh("total_revenue"),
        _stable_asinh("avg_inventory"),
        F.col("avg_sell_through"),
    )
    statistics = stores.agg(
        *(
            F.array(
                *(
                    F.round(agg_fn(x), _CENTROID_PLACES)
                    for agg_fn in (F.avg, F.stddev_pop)
                )
            )
            for x in features
        )
    ).first()
    scaled = (
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(features, statistics)
    )
    return stores.withColumns(dict(zip(_FEATURES, scaled)))


def _centroid() -> Column:
    return F.array(
        *(F.round(F.avg(name), _CENTROID_PLACES) for name in _FEATURES)
    ).alias("mean")


def _initialise_centroids(points: DataFrame, store_count: int, k: int) -> list[Point]:
    """Return centroids of ``k`` equal sell-through buckets; earlier buckets get the remainder."""
    ranked = with_preceding_sums(
        points, [], ["avg_sell_through", "store_id"], rank=F.lit(1)
    )
    bucket_size, remainder = divmod(store_count, k)
    starts = [bucket * bucket_size + min(bucket, remainder) for bucket in range(k)]
    bucket = sum((F.col("rank") >= start).cast("int") for start in starts).alias("run")
    return [
        row.mean for row in sorted(ranked.groupBy(bucket).agg(_centroid()).collect())
    ]


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``index``."""

    def build_distance_sql(index: int, centroid: Point) -> str:
        squares = (
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(_FEATURES, centroid)
        )
        return f"struct({' + '.join(squares)} AS distance, {index} AS index)"

    return F.array_min(
        F.array(*(F.expr(build_distance_sql(*entry)) for entry in enumerate(centroids)))
    )


def _run_kmeans(
    points: DataFrame, centroids: list[Point], k: int
) -> tuple[Column, list[Row]]:
    """Run Lloyd's algorithm and return the cluster index expression and per-cluster summaries."""
    point = F.array(*_FEATURES)
    nearest = F.col("nearest")
    aggregates = (
        _centroid(),
        F.count("*").alias("stores"),
        F.count_if(nearest["index"] != F.col("previous")).alias("moved"),
        (F.min(point) != F.max(point)).alias("divisible"),
        F.max(F.struct(nearest["distance"], point.alias("point"))).alias("farthest"),
    )
    assignment, clusters = F.lit(-1), []
    for _ in range(_MAX_ITERATIONS):
        nearest_expr = _nearest_centroid(centroids)
        assigned = points.withColumns({"nearest": nearest_expr, "previous": assignment})
        new_clusters = sorted(
            assigned.groupBy(nearest["index"].alias("label")).agg(*aggregates).collect()
        )
        reassigned_fraction = sum(c.moved for c in new_clusters) / sum(
            c.stores for c in new_clusters
        )
        if (
            len(centroids) == len(clusters)
            and reassigned_fraction <= _CONVERGENCE_TOLERANCE
        ):
            return assignment, clusters
        assignment, clusters = nearest_expr["index"], new_clusters
        centroids = [c.mean for c in clusters]
        outliers = [c.farthest for c in clusters if c.divisible]
        if len(clusters) < k and outliers:
            centroids.append(max(outliers).point)
    raise RuntimeError(
        f"store segments did not settle within {_MAX_ITERATIONS} iterations"
    )


def store_segments(scatter: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a ``segment`` to each complete ``store_scatter`` row; 1 has the highest sell-through.

    Fewer than ``num_segments`` segments are returned only if there are too few distinct points.
    """
    stores = materialize(scatter.dropna())
    store_count = stores.count()
    if store_count == 0:
        return stores.withColumn("segment", F.lit(1))
    points = _standardise_features(stores)
    initial_centroids = _initialise_centroids(points, store_count, num_segments)
    assignment, clusters = _run_kmeans(points, initial_centroids, num_segments)
    ranked_labels = [c.label for c in sorted(clusters, key=lambda c: -c.mean[-1])]
    segment = F.array_position(F.lit(ranked_labels), assignment).cast("int")
    return points.select(*stores.columns, segment.alias("segment"))
