"""Find all 64-bit fingerprints within a given Hamming distance using per-segment popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping one
bit changes one coordinate by one, so Manhattan distance is a lower bound on Hamming distance.

The range join on points uses staggered grids. The 64 boundaries between adjacent coordinate values
are assigned round-robin to ``r + k`` families, and each combination of ``k`` families defines a
grid. A path of ``r`` unit steps crosses boundaries from at most ``r`` families, so two points
within Manhattan distance ``r`` share a cell in some grid, and adjacent cells need not be probed.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.expressions import balanced_sum
from stockloom.operators.keyed import null_safe_join
from stockloom.sources.scratch import materialize

BITS = 64
# Shuffling a row takes about as long as this many comparisons within a cell.
ROW_COST = 200


def popcount_point(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded popcount.

    Each bit of the resulting long indicates which side of a boundary the point is on, so the
    Manhattan distance between two points is the popcount of their XOR.
    """
    segment_mask = F.lit(2**segment_bits - 1).cast("long")
    coordinates = []
    for offset in range(0, BITS, segment_bits):
        popcount = F.bit_count(
            F.shiftrightunsigned(fingerprint, offset).bitwiseAND(segment_mask)
        )
        unary = F.call_function("shiftright", segment_mask, segment_bits - popcount)
        coordinates.append(F.shiftleft(unary, offset))
    return balanced_sum(coordinates)


def build_grid_masks(max_distance: int, families_per_grid: int) -> list[int]:
    """Return a signed bitmask of each grid's boundaries. Masking a point gives its cell key."""
    n_families = max_distance + families_per_grid
    masks = (
        sum(
            1 << boundary
            for boundary in range(BITS)
            if boundary % n_families in selected
        )
        for selected in combinations(range(n_families), families_per_grid)
    )
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def choose_families_per_grid(
    n_fingerprints: int, max_distance: int, segment_bits: int
) -> int:
    """Choose the families per grid that best trade off grid count against cell size.

    The cost estimate assumes uniformly distributed fingerprints.
    """
    p_collision = (comb(2 * segment_bits, segment_bits) / 4**segment_bits) ** (
        BITS // segment_bits
    )

    def estimate_cost(k: int) -> float:
        n_families = max_distance + k
        return comb(n_families, k) * (
            ROW_COST + n_fingerprints * p_collision ** (k / n_families)
        )

    # Real fingerprints cluster, so small inputs also get finer cells than the estimate suggests.
    return min(range(3, 13), key=estimate_cost)


def _split_into_tiles(cells: DataFrame, block_size: int) -> DataFrame:
    """Split oversized cells into blocks, with one tile per block pair. Other cells get one tile."""
    block_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    oversized_cells = materialize(block_counts.filter(F.col("blocks") > 1))
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_pairs = null_safe_join(cells, oversized_cells, ["cell"], "left").select(
        "cell",
        "fingerprint",
        F.pmod(F.xxhash64("fingerprint"), n_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"),
    )
    tile_id = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs.select(tile_id.alias("tile"), "fingerprint")


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each index pair in place, with full path compression."""
    while (roots[left] != roots[right]).any():
        root_pairs = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _build_spanning_forest(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the pairs within ``max_distance`` in each tile.

    ``rows`` must contain complete tiles, sorted by tile. The result has fewer edges than rows.
    """
    tiles, fingerprints, points = rows

    def filter_by_distance(
        values: np.ndarray, left: np.ndarray, offset: int
    ) -> np.ndarray:
        distance = np.bitwise_count(
            (values[left] ^ values[left + offset]).view(np.uint64)
        )
        return left[distance <= max_distance]

    roots = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - roots - 1
    active = roots.copy()
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        active = active[remaining_in_tile[active] >= offset]
        matched = filter_by_distance(
            fingerprints, filter_by_distance(points, active, offset), offset
        )
        _union_sets(roots, matched, matched + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(tiles)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    families_per_grid: int | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same components as all pairs within ``max_distance`` bits.

    ``fingerprint`` values are deduplicated. Each tile holds at most about two blocks and emits a
    spanning forest instead of all matching pairs. The last three arguments only affect performance.
    By default, grids get finer as the number of fingerprints grows, which keeps cells small.
    """
    point = popcount_point(F.col("fingerprint"), segment_bits).alias("point")
    points = materialize(
        fingerprints.select("fingerprint").distinct().select("fingerprint", point)
    )
    if families_per_grid is None:
        families_per_grid = choose_families_per_grid(
            points.count(), max_distance, segment_bits
        )
    cell_ids = [
        F.xxhash64(F.lit(grid_id), F.col("point").bitwiseAND(F.lit(mask).cast("long")))
        for grid_id, mask in enumerate(
            build_grid_masks(max_distance, families_per_grid)
        )
    ]
    cells = points.select("fingerprint", F.explode(F.array(*cell_ids)).alias("cell"))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_tile = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [partial_tile, [column.to_numpy() for column in batch.columns]]
            )
            last_tile_start = np.searchsorted(rows[0], rows[0, -1])
            yield _build_spanning_forest(rows[:, :last_tile_start], max_distance)
            partial_tile = rows[:, last_tile_start:]
        yield _build_spanning_forest(partial_tile, max_distance)

    tiles = (
        _split_into_tiles(cells, block_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.select("tile", "fingerprint", point).mapInArrow(
        build_edges, "a long, b long"
    )
