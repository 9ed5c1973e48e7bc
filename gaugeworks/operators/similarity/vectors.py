"""Euclidean similarity joins and nearest-neighbour search for dense vectors of a known dimension."""

import functools
import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import double_array
from gaugeworks.functions.vectors import squared_distance
from gaugeworks.operators.ordering import top_k
from gaugeworks.operators.similarity.buckets import (
    Sides,
    bundle_copies,
    expand_group_pairs,
    meet,
    meet_in_any_table,
    required_trials,
)
from gaugeworks.operators.statistics import vector_summary
from gaugeworks.plans.shaping import evaluate_once
from gaugeworks.plans.skew import find_skewed_keys, with_salt
from gaugeworks.plans.workspace import freeze, store

_GRID_AXES = 6
_CELL_IN_RADII = 3.0
# In one or two dimensions, cells must be wider to hold enough vectors for a block.
_FLAT_BLOCK_IN_RADII = 8.0
# Comparing a vector with this many others costs about as much as replicating it to one more cell.
_VECTORS_PER_CELL = 64
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class GridHashing:
    """Grid-based LSH that finds each pair closer than ``threshold`` with probability at least ``recall``.

    Each hash table is a grid with a random offset on every axis. The collision probability is lowest
    when the distance is spread evenly over the axes, so that worst case sets the number of tables.
    """

    width: int
    threshold: float
    recall: float = 0.95
    seed: int = 0

    def sign(self, vectors: DataFrame) -> DataFrame:
        """Group identical vectors and add their LSH ``keys``, one per hash table."""
        cell_size = self.threshold * max(2.0, 0.6 * math.sqrt(self.width))
        axes = range(self.width)
        n_tables = required_trials(
            (1 - self.threshold / (cell_size * math.sqrt(self.width))) ** self.width,
            self.recall,
        )
        offsets = np.random.default_rng(self.seed).random((self.width, n_tables))

        def hash_cell(table: Column) -> Column:
            cell = [
                F.rint(
                    F.col("value")[axis] / cell_size
                    + double_array(offsets[axis])[table]
                )
                for axis in axes
            ]
            return F.xxhash64(table, *cell)

        return bundle_copies(vectors).withColumn(
            "keys", F.transform(F.sequence(F.lit(0), F.lit(n_tables - 1)), hash_cell)
        )

    def close_pairs(self, groups: Sides) -> DataFrame:
        """Return pairs of vector groups that share an LSH key and whose ``distance`` is below the threshold."""
        distance = F.sqrt(squared_distance("value_a", "value_b", self.width))
        is_near = groups.each_pair_once() & (distance < self.threshold)
        return meet_in_any_table(
            groups, is_near, "ids_a", "ids_b", distance.alias("distance")
        )


def euclidean_lsh_join(
    left: DataFrame,
    right: DataFrame | None,
    width: int,
    threshold: float,
    recall: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Run an approximate Euclidean similarity join using :class:`GridHashing`."""
    lsh = GridHashing(width, threshold, recall, seed)
    groups = Sides(left, right).map(lambda vectors: store(lsh.sign(vectors), "signed"))
    return expand_group_pairs(lsh.close_pairs(groups), groups)


def _select_high_variance_axes(vectors: DataFrame, radius: float) -> list[int]:
    top_axes = (
        vector_summary(vectors, "value")
        .orderBy(F.desc("variance"), "slot")
        .take(_GRID_AXES)
    )
    return [row.slot for row in top_axes if row.variance > radius * radius / 4] or [0]


def _grid_coordinates(
    axes: Sequence[int], radius: float, side: float = _CELL_IN_RADII
) -> list[Column]:
    """Scale a vector's coordinates to grid cells ``side`` radii wide; rounding them gives the cell index."""
    return [F.col("value")[axis] / (side * radius) for axis in axes]


def _assign_grid_bucket(vectors: DataFrame, coords: Sequence[Column]) -> DataFrame:
    return vectors.withColumn("bucket", F.xxhash64(*map(F.rint, coords)))


def _choose_cell_size(groups: Sides, axes: Sequence[int], radius: float) -> float:
    """Choose the cell size in radii, using wider cells for low-density data to reduce replication.

    Merging ``m`` cells increases the average vector's cell occupancy by at most a factor of ``m``,
    regardless of the distribution. One count on the finest grid therefore shows how far it can be widened.
    """
    # Groups that share an id pair only across cells, so wider cells would lose some of their pairs.
    if (
        groups.right is None
        and groups.left.groupBy("id").count().filter("count > 1").count()
    ):
        return _CELL_IN_RADII
    cell_counts = (
        _assign_grid_bucket(groups.together("value"), _grid_coordinates(axes, radius))
        .groupBy("bucket")
        .count()
    )
    avg_occupancy = (
        cell_counts.agg(F.sum(F.pow("count", 2)) / F.sum("count")).first()[0] or 1.0
    )
    return _CELL_IN_RADII * max(1.0, _VECTORS_PER_CELL / avg_occupancy) ** (
        1 / len(axes)
    )


def _replicate_to_neighbour_cells(
    vectors: DataFrame,
    coords: Sequence[Column],
    upward_only: bool,
    side: float = _CELL_IN_RADII,
) -> DataFrame:
    """Replicate each vector to its own cell and every neighbouring cell within the search radius."""
    centre_offsets = {
        f"_off{bit}": coord - F.rint(coord) for bit, coord in enumerate(coords)
    }
    # Bit i of _moves is set if the replica crosses the nearer cell boundary on axis i.
    move_masks = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(coords) - 1)))
    crossing_bits = {
        name: F.getbit("_moves", F.lit(bit)) for bit, name in enumerate(centre_offsets)
    }
    steps = [crossing * F.signum(name) for name, crossing in crossing_bits.items()]
    boundary_distances = [
        crossing * (0.5 - F.abs(name)) for name, crossing in crossing_bits.items()
    ]
    should_replicate = (
        sum(dist * dist for dist in boundary_distances) <= side**-2 + _ROUNDING_MARGIN
    )
    if upward_only:
        should_replicate &= sum(step * 2**bit for bit, step in enumerate(steps)) >= 0
    target_cell = [F.rint(coord) + step for coord, step in zip(coords, steps)]
    return (
        vectors.withColumns(centre_offsets)
        .withColumn("_moves", move_masks)
        .filter(should_replicate)
        .select(*vectors.columns, "_moves", F.xxhash64(*target_cell).alias("bucket"))
    )


def _axis_distance_prefilter(axes: Sequence[int], radius: float) -> Column:
    """Build a cheap predicate that keeps all pairs within the radius and rejects most others after an axis or two."""
    axis_distances = [
        F.abs(F.get("value_a", axis) - F.get("value_b", axis)) for axis in axes
    ]
    return functools.reduce(operator.and_, [dist <= radius for dist in axis_distances])


def radius_join(
    left: DataFrame, right: DataFrame | None, width: int, radius: float
) -> DataFrame:
    """Return all pairs of vectors at most ``radius`` apart. The result is exact.

    The highest-variance axes are partitioned into grid cells. One side is bucketed by cell, and the
    other is replicated to every cell within the radius. A self-join replicates only from the lower
    of two cells to the higher, so each pair is compared once. This outperforms LSH as long as a few
    axes are enough to separate most vectors.
    """
    groups = Sides(left, right).map(bundle_copies).map(freeze)
    axes = _select_high_variance_axes(groups.left, radius)
    cell_size = _choose_cell_size(groups, axes, radius)
    coords = _grid_coordinates(axes, radius, cell_size)
    replicated = _replicate_to_neighbour_cells(
        groups.left, coords, upward_only=right is None, side=cell_size
    )
    bucketed = _assign_grid_bucket(
        groups.left if right is None else groups.right, coords
    )
    distance = F.sqrt(squared_distance("value_a", "value_b", width))
    is_unique_pair = (F.col("_moves_a") > 0) | groups.each_pair_once()
    # Filter on distance after the join: in the join condition, it makes the generated code too long for the JVM to optimise.
    candidates = meet(
        Sides(replicated, bucketed),
        is_unique_pair & _axis_distance_prefilter(axes, radius),
    )
    return expand_group_pairs(
        evaluate_once(candidates, "distance", distance).filter(
            F.col("distance") <= radius
        ),
        groups,
    )


def build_block_graph(points: DataFrame, radius: float) -> tuple[DataFrame, DataFrame]:
    """Group rows with distinct vectors into blocks; return the blocks and the ``(src, dst)`` edges between their ids.

    A block holds the ``members`` of one grid cell, or of one salted part of a skewed cell. The blocks of any
    two vectors at most ``radius`` apart are connected in both directions, and every block has a self-loop.
    """
    axes = _select_high_variance_axes(points, radius)
    cell_size = _FLAT_BLOCK_IN_RADII if len(axes) <= 2 else _CELL_IN_RADII
    coords = _grid_coordinates(axes, radius, cell_size)
    bucketed = _assign_grid_bucket(points, coords)
    if (skewed_keys := find_skewed_keys(bucketed, "bucket")) is None:
        salted = bucketed.withColumn("_part", F.lit(0))
    else:
        salted = with_salt(bucketed, "bucket", skewed_keys, "value", "_part")
    members = F.sort_array(F.collect_list(F.struct(*points.columns))).alias("members")
    blocks = store(
        salted.groupBy("bucket", F.xxhash64("bucket", "_part").alias("id")).agg(
            members
        ),
        "blocks",
    )
    cell_edges = _replicate_to_neighbour_cells(
        bucketed.selectExpr("value", "bucket AS home"), coords, False, cell_size
    ).select("home", "bucket")
    out_edges = cell_edges.distinct().join(
        blocks.selectExpr("bucket AS home", "id AS src"), "home"
    )
    return blocks.drop("bucket"), out_edges.join(
        blocks.selectExpr("bucket", "id AS dst"), "bucket"
    ).select("src", "dst")


def affinity_radius(min_affinity: float) -> float:
    """Return a distance beyond which the Gaussian affinity is guaranteed to be below ``min_affinity``."""
    return math.sqrt(-2 * math.log(min_affinity)) + _ROUNDING_MARGIN


def pairwise_affinity(
    points: DataFrame, width: int, min_affinity: float = 0.001
) -> DataFrame:
    """Return all vector pairs whose Gaussian ``affinity``, ``exp(-distance**2 / 2)``, is at least ``min_affinity``."""
    radius = affinity_radius(min_affinity)
    pairs = evaluate_once(
        radius_join(points, None, width, radius),
        "affinity",
        F.exp(-F.pow("distance", 2) / 2),
    )
    return pairs.filter(F.col("affinity") >= min_affinity).drop("distance")


def euclidean_neighbors(
    points: DataFrame, query: Sequence[float], k: int = 2
) -> DataFrame:
    """Return the ``k`` nearest neighbours of ``query``. For a single query, an exact scan is cheaper than LSH."""
    distance = F.sqrt(squared_distance("value", "_probe", len(query)))
    distances = points.withColumn("_probe", double_array(query)).select(
        "id", distance.alias("distance")
    )
    return top_k(distances, ["distance", "id"], k)
