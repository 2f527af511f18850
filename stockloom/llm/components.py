"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.operators.keyed import null_safe_join
from stockloom.sources.scratch import materialize


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(hash_a, hash_b).alias("draw"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min_by("leader", "draw").alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = null_safe_join(df, representatives.toDF(column, "next"), [column], "left")
    return joined.withColumn(column, F.coalesce("next", column)).drop("next")


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``raw_edges(a, b)`` with its ``component``, identified by one member.

    Each round merges every node into a neighbour, which roughly halves even a path graph.
    Representatives are chosen by aggregation, so no task collects a high-degree node's neighbours.
    """
    edges = _distinct_edges(raw_edges)
    rounds = []
    while not edges.isEmpty():
        representatives = _select_representatives(edges, seed=len(rounds))
        edges = _distinct_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", representatives), "b", representatives
            )
        )
        rounds.append(representatives)

    labels = rounds.pop() if rounds else edges
    for representatives in reversed(rounds):
        labels = _relabel_nodes(representatives, "leader", labels)
    return labels.toDF("node", "component")
