"""Near-duplicate embedding detection using an exact range join on normalized vectors.

On the unit sphere, a cosine similarity of at least ``t`` means a distance of at most ``r = sqrt(2 - 2t)``.
Each vector is assigned to the Voronoi cell of its nearest pivot. If it has a neighbour in another cell, the
triangle inequality puts that cell's pivot at most ``2r`` farther away than its own, so it is replicated only
to such cells. The cells are then joined independently, and every link is found exactly once.

The vectors within ``r / 2`` of a pivot form its *core*. By the same inequality they are all linked to
each other, so they are counted rather than compared, and only vectors within ``3r / 2`` of the pivot
probe them. A large cluster of near-duplicates is likely to get a pivot, making its cost linear in its size.

The replication factor depends on the data. It is low for clustered vectors, and up to half the number of
pivots for uniformly distributed high-dimensional vectors, where no exact method can prune much.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import is_finite
from gaugeworks.llm.support.blocks import ROW_OVERHEAD_BYTES, Batches, rebatch_by_size
from gaugeworks.llm.support.linking import (
    TILE,
    UnionFind,
    assign_component_ids,
    split_into_tiles,
)
from gaugeworks.plans.shaping import partitions_for_rows, shuffle_partitions
from gaugeworks.plans.skew import broadcast_if_small, allow_skew_split
from gaugeworks.plans.workspace import store

CELL_SIZE = 4096
MAX_PIVOTS = 1024

_CANDIDATES_PER_PIVOT = 4
_ROWS_PER_BATCH = 256
# Allows for rounding error in distances. It can increase replication but never drops a link.
_TOLERANCE = 1e-6
_TILE_RESULT_SCHEMA = "node bigint, copies bigint, n_links bigint, root bigint"


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling rows by powers of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * left @ right.T).clip(0))


def _group_by_dimension(batch: pa.RecordBatch) -> dict[int, pa.RecordBatch]:
    dims = pc.list_value_length(batch["vector"]).to_numpy()
    return {dim: batch.filter(dims == dim) for dim in np.unique(dims).tolist()}


def _choose_pivots(nodes: DataFrame, n_pivots: int) -> dict[int, np.ndarray]:
    """Select pivots for each vector length by farthest-first traversal of a fixed-size sample."""
    sample = (
        nodes.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(_CANDIDATES_PER_PIVOT * n_pivots)
        .toArrow()
    )
    pivots = {}
    for batch in sample.combine_chunks().to_batches():
        for dim, rows in _group_by_dimension(batch).items():
            candidates = _to_unit_vectors(rows["vector"])
            selected = []
            min_dists = np.full(len(rows), np.inf)
            while (
                len(selected) * _CANDIDATES_PER_PIVOT < len(rows)
                and min_dists.max() > _TOLERANCE
            ):
                selected.append(min_dists.argmax())
                min_dists = np.minimum(
                    min_dists,
                    _pairwise_distances(candidates, candidates[selected[-1:]])[:, 0],
                )
            pivots[dim] = candidates[selected]
    return pivots


def find_cells_to_probe(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home bucket index and a mask of the buckets to probe (all cells, then all cores).

    The triangle inequality bound ``2r`` is scaled by the ratio of the distance between the two pivots
    to the sum of their distances to the vector, which leaves the vectors within ``r`` of the cell
    boundary. Each pair of cells is probed in one direction only, alternating by parity to balance the load.
    """
    dists = _pairwise_distances(unit_vectors, pivots)
    cell = dists.argmin(axis=1)
    min_dist = dists.min(axis=1, keepdims=True)
    scale = (_pairwise_distances(pivots[cell], pivots) + _TOLERANCE) / np.maximum(
        dists + min_dist - _TOLERANCE, _TOLERANCE
    )
    near_boundary = (
        dists - min_dist
        <= 2 * (radius + _TOLERANCE) * np.minimum(scale, 1) + _TOLERANCE
    )
    cell_offset = np.arange(len(pivots)) - cell[:, None]
    in_core = min_dist <= radius / 2 - _TOLERANCE
    cell_mask = (
        ~in_core & near_boundary & ((cell_offset >= 0) == (cell_offset % 2 == 0))
    )
    core_mask = (dists <= 1.5 * radius + _TOLERANCE) & (~in_core | (cell_offset > 0))
    return cell + len(pivots) * in_core[:, 0], np.hstack([cell_mask, core_mask])


def _replicate_to_buckets(
    nodes: DataFrame, pivots: dict[int, np.ndarray], radius: float
) -> DataFrame:
    """Emit each vector as a build row in its home bucket and a probe row in nearby ones. Core buckets are negative."""

    def make_batch(
        rows: pa.RecordBatch, buckets: np.ndarray, is_build: bool, at_home: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "bucket": buckets,
            "resident": np.full(len(rows), is_build),
            "at_home": at_home,
        }
        return pa.record_batch(
            {**columns, **{name: rows[name] for name in rows.schema.names}}
        )

    def replicate(batches: Batches) -> Batches:
        for batch in rebatch_by_size(
            batches, _ROWS_PER_BATCH * ROW_OVERHEAD_BYTES, text=None
        ):
            for dim, rows in _group_by_dimension(batch).items():
                dim_pivots = pivots.get(dim, np.eye(1, dim))
                cells = dim << 32 | np.arange(len(dim_pivots))
                buckets = np.append(cells, ~cells)
                home_idx, probe_mask = find_cells_to_probe(
                    _to_unit_vectors(rows["vector"]), dim_pivots, radius
                )
                yield make_batch(
                    rows, buckets[home_idx], True, np.full(len(rows), True)
                )
                probes = np.argwhere(probe_mask)
                for row_idx, bucket_idx in (
                    chunk.T
                    for chunk in np.array_split(probes, 1 + len(probes) // CELL_SIZE)
                ):
                    yield make_batch(
                        rows.take(row_idx),
                        buckets[bucket_idx],
                        False,
                        bucket_idx == home_idx[row_idx],
                    )

    vectors = nodes.select("node", "copies", "vector").repartition(
        partitions_for_rows(nodes, CELL_SIZE), "node"
    )
    return vectors.mapInArrow(
        replicate,
        f"bucket bigint, resident boolean, at_home boolean, {vectors.schema.toDDL()}",
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Join a tile's probe and build rows, returning each matched entry's linked row count and union-find root.

    Each member of a core is also emitted once, with the core's bucket as its root.
    """
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    nodes, copies, at_home = (
        tile[name].to_numpy() for name in ("node", "copies", "at_home")
    )
    is_build = tile["resident"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    build_idx = np.flatnonzero(is_build)
    probe_idx = np.flatnonzero(~is_build)
    union_find = UnionFind(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    build_vectors = vectors[build_idx].T
    for probe_batch in np.array_split(probe_idx, 1 + len(probe_idx) // _ROWS_PER_BATCH):
        cosines = vectors[probe_batch] @ build_vectors
        cosines /= np.outer(norms[probe_batch], norms[build_idx])
        left, right = np.divmod(
            np.flatnonzero(cosines >= threshold), max(len(build_idx), 1)
        )
        left, right = probe_batch[left], build_idx[right]
        dedup_mask = ~at_home[left] | (nodes[left] < nodes[right])
        left, right = left[dedup_mask], right[dedup_mask]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_find.link(left, right)
    linked = np.flatnonzero(n_links)
    bucket = tile["bucket"][0].as_py()
    core = (
        build_idx
        if bucket < 0 and tile["tile_column"][0].as_py() == 0
        else build_idx[:0]
    )
    output_idx = np.append(linked, core)
    roots = np.append(nodes[union_find.roots[linked]], np.full(len(core), bucket))
    counts = np.pad(n_links[linked], (0, len(core)))
    return pa.table(
        {
            "node": nodes[output_idx],
            "copies": copies[output_idx],
            "n_links": counts,
            "root": roots,
        }
    )


def _count_external_links(matches: DataFrame) -> DataFrame:
    """Count each ``node``'s links to other nodes' rows as ``outside``: tile matches plus the rest of its core."""
    cores = (
        matches.filter("root < 0").groupBy("root").agg(F.sum("copies").alias("in_core"))
    )
    n_links = F.coalesce(F.col("in_core") - F.col("copies"), F.col("n_links"))
    return (
        matches.join(broadcast_if_small(cores), "root", "left")
        .groupBy("node")
        .agg(F.sum(n_links).alias("outside"))
    )


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector: str = "embedding",
    cell_size: int = CELL_SIZE,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns each row's id, ``n_links`` to other rows, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether the row has that id). One pivot is chosen per ``cell_size``
    distinct vectors, up to ``max_pivots``, from a sample of four candidates per pivot; neither
    parameter affects the result. Identical vectors are deduplicated before comparison, oversized cells
    are split into tiles, and tasks return counts and a spanning forest rather than pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different lengths never match. Duplicate rows are linked like any identical vectors, and
    ``component_id`` is null only if all the component's ids are null. Other columns are ignored, and
    empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {threshold}")
    is_valid = F.forall(vector, lambda value: is_finite(value)) & F.exists(
        vector, lambda value: value != 0
    )
    df = embeddings.select(
        F.col(id_column).alias("id"), F.when(is_valid, F.col(vector)).alias("vector")
    )
    deduped = (
        df.dropna(subset=["vector"]).groupBy("vector").agg(F.count("*"), F.min("id"))
    )
    indexed = deduped.toDF("vector", "copies", "first_id").withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes = store(indexed, "distinct-vectors")
    pivots = _choose_pivots(nodes, min(1 + nodes.count() // cell_size, max_pivots))
    tiles = split_into_tiles(
        _replicate_to_buckets(nodes, pivots, math.sqrt(2 - 2 * threshold)), cell_size
    )
    # Fix the partition count: cost depends on the number of pairs, which size-based coalescing ignores.
    grouped = tiles.repartition(shuffle_partitions(nodes.sparkSession), *TILE).groupBy(
        *TILE
    )
    matches = store(
        grouped.applyInArrow(
            lambda tile: _join_tile(tile, threshold), _TILE_RESULT_SCHEMA
        ),
        "vector-links",
    )
    components = assign_component_ids(
        nodes, matches.filter("node != root").select("node", "root").toDF("src", "dst")
    )
    node_stats = nodes.join(_count_external_links(matches), "node", "left").join(
        components, "node", "left"
    )
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
        "outside", F.lit(0)
    )
    component_id = F.coalesce("component_id", "first_id", "id")
    joined = df.join(allow_skew_split(node_stats), "vector", "left")
    result = joined.select(
        "id", n_links, component_id, component_id.eqNullSafe(F.col("id"))
    )
    return result.toDF(id_column, "n_links", "component_id", "kept")
