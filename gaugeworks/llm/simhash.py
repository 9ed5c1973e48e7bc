"""Near-duplicate detection with SimHash and an exact Hamming search based on the generalised pigeonhole principle.

Split the 64 bits into ``m`` bit partitions and give each a threshold of at least -1, such that the
thresholds sum to ``d - m + 1``. Two fingerprints within Hamming distance ``d`` are then within the
threshold in at least one partition (Qin et al., 2018). Any such allocation finds all matches, so
each fingerprint uses the one with the fewest estimated candidates: it skips partitions where its
value is common and uses a larger radius where it is rare. Correlated bits are grouped into the same
partition, which keeps the other partitions selective.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.support.arrays import (
    factorize,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from gaugeworks.llm.support.blocks import Batches, limit_arrow_batches, rebatch_by_size
from gaugeworks.llm.support.linking import (
    TILE,
    UnionFind,
    assign_component_ids,
    split_into_tiles,
)
from gaugeworks.llm.support.rows import text_or_empty, wrap_rows
from gaugeworks.plans.shaping import partitions_for_rows
from gaugeworks.plans.skew import broadcast_if_small, allow_skew_split
from gaugeworks.plans.workspace import store

SEED = 42
TILE_SIDE = 1024

_BITS = 64
_HISTOGRAM_BITS = 16
# A probe is a shuffled row, which costs about as much as verifying this many candidates.
_PROBE_COST = 50
_PAIRS_AT_ONCE = 1 << 19
_FINGERPRINTS_PER_TASK = 20_000


def fingerprint(text: bytes, shingle: int) -> int:
    """Return the SimHash of a text: the bits set in over half of its XXH64 shingle hashes, or 0 if it has no words."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[n:] for n in range(min(shingle, len(words)))])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big")


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    bit_combinations = (
        itertools.combinations(range(width), distance) for distance in range(radius + 1)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in itertools.chain(*bit_combinations)],
        np.int64,
    )


def _number_of_parts(n_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest number of bit partitions, assuming uniform fingerprints. This affects performance only."""

    def estimate_cost(n_parts: int) -> float:
        width = _BITS // n_parts
        n_probes = sum(
            _hamming_ball_size(width, (max_distance - part) // n_parts)
            for part in range(n_parts)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def group_correlated_bits(agreement: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily group correlated bits into equal-sized partitions, seeding each with the most correlated bit left.

    ``agreement[i, j]`` is how much more often bits ``i`` and ``j`` are equal than different.
    """
    correlation = np.abs(agreement)
    unassigned = list(range(_BITS))
    parts = []
    for remaining_parts in range(n_parts, 0, -1):
        part = []
        for _ in range(len(unassigned) // remaining_parts):
            part.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost pigeonhole thresholds for each row of ``costs[row, part, threshold + 1]``.

    Each partition uses ``threshold + 1`` units of a budget, and the allocations must sum to the last
    index of the final axis of ``costs``. Dynamic programming tracks the minimum cost of every total,
    adding one partition at a time.
    """
    n_rows, n_parts, n_budgets = costs.shape
    min_costs, choices = costs[:, 0], []
    for part in range(1, n_parts):
        options = [
            costs[:, part, : total + 1] + min_costs[:, total::-1]
            for total in range(n_budgets)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    allocations = []
    remaining = np.full(n_rows, n_budgets - 1)
    for choice in reversed(choices):
        allocations.append(choice[np.arange(n_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def _extract_bits(bits: list[int]) -> Column:
    """Extract the given bits of the fingerprint column ``node`` and pack them into one integer."""
    return F.expr(
        " | ".join(
            f"shiftleft(shiftrightunsigned(node, {bit}) & 1, {n})"
            for n, bit in enumerate(bits)
        )
    )


@dataclass(frozen=True)
class _BitPartition:
    """A subset of the fingerprint bits, with a normalised histogram of values for each 16-bit slice."""

    bits: list[int]
    histograms: list[np.ndarray]

    def rings(self, max_distance: int) -> list[np.ndarray]:
        """Return, per histogram, the fraction of fingerprints at each Hamming distance, as ``[distance, value]``."""
        tables = []
        for histogram in self.histograms:
            table = np.zeros((max_distance + 1, len(histogram)), np.float32)
            table[0] = histogram
            for bit in range(len(histogram).bit_length() - 1):
                halves = table.reshape(max_distance + 1, -1, 2, 1 << bit)
                halves[1:] += halves[:-1, :, ::-1].copy()
            tables.append(table)
        return tables


def _estimate_selectivity(tables: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    """Estimate the fraction of fingerprints matched per ``[threshold, value]``, assuming independent histograms."""
    slices = [
        table[:, (values >> _HISTOGRAM_BITS * n) % table.shape[1]]
        for n, table in enumerate(tables)
    ]
    pmf = slices[0]
    for slice_pmf in slices[1:]:
        pmf = np.array(
            [
                (pmf[: total + 1] * slice_pmf[total::-1]).sum(axis=0)
                for total in range(len(pmf))
            ]
        )
    return pmf.cumsum(axis=0)


def _fit_bit_partitions(
    nodes: DataFrame, max_distance: int
) -> tuple[list[_BitPartition], int]:
    """Return the bit partitions and the fingerprint count, using fixed-size statistics over all fingerprints."""

    def compute_bit_agreement(batches: Batches) -> Batches:
        sums = np.zeros((_BITS, _BITS))
        for batch in batches:
            bits = np.unpackbits(
                batch["node"].to_numpy().view(np.uint8), bitorder="little"
            )
            signs = 2.0 * bits.reshape(-1, _BITS) - 1
            sums += signs.T @ signs
        yield pa.record_batch({"cell": np.arange(sums.size), "agreement": sums.ravel()})

    cells = nodes.select("node").mapInArrow(
        compute_bit_agreement, "cell bigint, agreement double"
    )
    cell_sums = cells.groupBy("cell").agg(F.sum("agreement")).toArrow()
    agreement = np.zeros((_BITS, _BITS))
    agreement.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    total = int(agreement[0, 0])
    groups = group_correlated_bits(agreement, _number_of_parts(total, max_distance))
    slices = [
        [bits[n : n + _HISTOGRAM_BITS] for n in range(0, len(bits), _HISTOGRAM_BITS)]
        for bits in groups
    ]
    values = [_extract_bits(bits) for bits in itertools.chain(*slices)]
    counts = (
        nodes.select(F.posexplode(F.array(*values)))
        .groupBy("pos", "col")
        .count()
        .toArrow()
    )
    histograms = np.zeros((len(values), 1 << _HISTOGRAM_BITS), np.float32)
    histograms[counts[0].to_numpy(), counts[1].to_numpy()] = counts[2].to_numpy() / max(
        total, 1
    )
    rows = iter(histograms)
    return [
        _BitPartition(bits, [next(rows)[: 1 << len(chunk)] for chunk in chunks])
        for bits, chunks in zip(groups, slices)
    ], total


def _build_bucket_entries(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Expand each fingerprint into one index entry (``resident``) per bit partition and one probe per searched bucket."""
    parts, total = _fit_bit_partitions(nodes, max_distance)

    def emit_entries(
        part_index: int,
        fingerprints: np.ndarray,
        values: np.ndarray,
        radius: int,
        resident: bool,
    ) -> Batches:
        masks = _bit_flip_masks(len(parts[part_index].bits), radius)
        step = max(_PAIRS_AT_ONCE // len(masks), 1)
        for start in range(0, len(fingerprints), step):
            buckets = (values[start : start + step, None] ^ masks).ravel() * len(
                parts
            ) + part_index
            node = np.repeat(fingerprints[start : start + step], len(masks))
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "resident": np.full(len(node), resident),
                    "node": node,
                }
            )

    def assign_buckets(batches: Batches) -> Batches:
        distance_tables = [part.rings(max_distance) for part in parts]
        for batch in batches:
            fingerprints, *values = (column.to_numpy() for column in batch.columns)
            costs = np.zeros((len(fingerprints), len(parts), max_distance + 2))
            for n, part in enumerate(parts):
                n_probes = np.array(
                    [
                        _hamming_ball_size(len(part.bits), radius)
                        for radius in range(max_distance + 1)
                    ]
                )
                costs[:, n, 1:] = (
                    total * _estimate_selectivity(distance_tables[n], values[n]).T
                    + _PROBE_COST * n_probes
                )
            for n, thresholds in enumerate(allocate_thresholds(costs).T):
                yield from emit_entries(n, fingerprints, values[n], 0, resident=True)
                for radius in np.unique(thresholds[thresholds >= 0]).tolist():
                    selected = thresholds == radius
                    yield from emit_entries(
                        n,
                        fingerprints[selected],
                        values[n][selected],
                        radius,
                        resident=False,
                    )

    # Repartition first: each fingerprint expands into many probes, so an input split would overload a task.
    repartitioned = nodes.repartition(
        partitions_for_rows(nodes, _FINGERPRINTS_PER_TASK), "node"
    )
    with_parts = repartitioned.select(
        "node",
        *[_extract_bits(part.bits).alias(f"part_{n}") for n, part in enumerate(parts)],
    )
    return with_parts.mapInArrow(
        assign_buckets, "bucket bigint, resident boolean, node bigint"
    )


def _iter_candidate_pairs(
    entries: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the (probe, index entry) pairs that share a tile, in chunks of bounded size."""
    tiles = entries["tile"].to_numpy()
    is_indexed = entries["resident"].to_numpy(zero_copy_only=False)
    probe_rows = np.flatnonzero(~is_indexed)
    index_rows = np.flatnonzero(is_indexed)
    match_starts = np.searchsorted(tiles[index_rows], tiles[probe_rows])
    sizes = (
        np.searchsorted(tiles[index_rows], tiles[probe_rows], side="right")
        - match_starts
    )
    for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // _PAIRS_AT_ONCE)):
        chunk = slice(start, start + length)
        yield np.repeat(probe_rows[chunk], sizes[chunk]), index_rows[
            concat_ranges(match_starts[chunk], sizes[chunk])
        ]


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges ``(src, dst)`` spanning the graph that links distinct 64-bit ``node`` values within the distance."""

    def verify_candidates(batches: Batches) -> Batches:
        for entries in rebatch_by_size(batches, 8 << 20, text=None, key="tile"):
            values = entries["node"].to_numpy()
            distinct, indices = factorize(values)
            forest = UnionFind(len(distinct))
            for left, right in _iter_candidate_pairs(entries):
                is_match = (
                    np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                    <= max_distance
                )
                forest.link(indices[left[is_match]], indices[right[is_match]])
            has_parent = forest.roots != np.arange(len(distinct))
            yield pa.record_batch(
                {"src": distinct[has_parent], "dst": distinct[forest.roots[has_parent]]}
            )

    tiles = split_into_tiles(
        _build_bucket_entries(nodes, max_distance), tile_side
    ).select(F.xxhash64(*TILE).alias("tile"), "resident", "node")
    edges = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_candidates, "src bigint, dst bigint")
    )
    return store(edges, "simhash-links")


def _assign_components(
    docs: DataFrame, key: Column, text: str, shingle: int, max_distance: int
) -> DataFrame:
    if shingle < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            f"shingle must be positive and max_distance between 0 and {_BITS - 1}"
        )

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            values = np.fromiter(
                (fingerprint(text.as_py(), shingle) for text in batch["text"]),
                np.uint64,
            )
            yield pa.record_batch({"id": batch["id"], "node": values.view(np.int64)})

    limit_arrow_batches(docs.sparkSession)
    rows = docs.select(
        key.alias("id"), text_or_empty(text).cast("binary").alias("text")
    )
    schema = rows.select("id", F.lit(None).cast("bigint").alias("node")).schema
    fingerprints = store(rows.mapInArrow(compute_fingerprints, schema), "fingerprints")
    nodes = store(
        fingerprints.groupBy("node").agg(F.min("id").alias("first_id")),
        "distinct-fingerprints",
    )
    labelled = nodes.join(
        assign_component_ids(nodes, find_hamming_edges(nodes, max_distance)),
        "node",
        "left",
    )
    labels = labelled.select(
        "node", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return fingerprints.join(allow_skew_split(labels), "node").select(
        "id", F.col("node").alias("fingerprint"), "component_id"
    )


def group_by_simhash(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are split on ASCII whitespace and A to Z are lowercased; a text with fewer than ``shingle``
    words forms one shingle. Fingerprints are connected if they differ in at most ``max_distance`` bits.
    They are deduplicated first, so many exact duplicates cost no more to search than one document.

    Null and blank texts get fingerprint 0, which matches like any other, and long texts are not
    truncated. Each input row produces one output row, even with duplicate ids. ``component_id`` is
    null only if all ids in the component are null. Other columns are ignored, and empty input
    produces empty output.
    """
    return _assign_components(
        docs, F.col(id_column), text, shingle, max_distance
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`group_by_simhash`.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    The texts are shuffled only if there are too many rows to drop to broadcast their keys.
    """
    key = F.struct(
        F.isnull(id_column).alias("no_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("content"),
    )
    groups = _assign_components(docs, key, text, shingle, max_distance).selectExpr(
        "id AS key", "id = component_id AS is_first"
    )
    duplicate_keys = broadcast_if_small(
        groups.groupBy("key", "is_first").count().filter("count > 1 OR NOT is_first")
    )
    rows = wrap_rows(docs, key=key)
    tied_keys = duplicate_keys.filter("is_first")
    deduplicated = rows.join(duplicate_keys, "key", "left_anti")
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.union(
            rows.join(tied_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
