"""Compute corpus-wide counts for the keys in each block of text.

This is a group-by followed by a join back, for keys as numerous as the words in the text. One row
per key would shuffle many times the size of the corpus, so each block sends its distinct keys in
sorted, delta-encoded packets, one per key range, and receives only the totals, in the same order.

Keys are hashes and occur once per block, so the ranges are not skewed. No task aggregates packets
from more than about ``fan_in`` senders: beyond that, a tree aggregation combines groups of blocks
first, and each group acts as a single sender. Packet and task sizes thus stay bounded at any scale.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.llm.support.arrays import (
    factorize,
    lengths_to_offsets,
    pack,
    runs,
    unpack,
)
from gaugeworks.llm.support.blocks import Batches, unpack_block

FAN_IN = 4096

KeyCounts = tuple[np.ndarray, np.ndarray]

_PACKET_SCHEMA = "kind bigint, part bigint, sender bigint, packet binary"
_RESPONSE_SCHEMA = f"{_PACKET_SCHEMA}, n_keys bigint, n_occurrences bigint"


def count_keys(keys: np.ndarray, weights: np.ndarray | None = None) -> KeyCounts:
    """Return the sorted distinct unsigned 64-bit keys and the count or total weight of each."""
    distinct, indices = factorize(keys)
    return distinct, np.bincount(indices, weights).astype(np.int64)


def _build_packets(
    kind: int, sender: int, key_counts: KeyCounts, n_parts: int
) -> pa.Table:
    keys, counts = key_counts
    parts = ((keys >> 32) * n_parts >> 32).astype(np.int64)
    starts, lengths = runs(parts)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    packets = [
        pack(deltas[start:end], counts[start:end])
        for start, end in zip(starts, starts + lengths)
    ]
    columns = {
        "kind": np.full(len(starts), kind),
        "part": parts[starts],
        "sender": np.full(len(starts), sender),
    }
    return pa.table({**columns, "packet": pa.array(packets, pa.binary())})


class _PacketAggregator:
    """Sums the counts per key across the packets of one key range."""

    def __init__(self, packets: pa.Table):
        decoded = [unpack(packet) for packet in packets["packet"].to_pylist()]
        self._addresses = packets.select(["kind", "part", "sender"])
        self._offsets = lengths_to_offsets([len(deltas) for deltas, _ in decoded])
        self.keys, self._indices = factorize(
            np.concatenate([np.cumsum(deltas) for deltas, _ in decoded])
        )
        self.counts = np.bincount(
            self._indices, np.concatenate([counts for _, counts in decoded])
        ).astype(np.int64)

    def answer(self, totals: np.ndarray, n_keys: int, n_occurrences: int) -> pa.Table:
        """Build one response per sender with the totals of its keys. Only the first carries the range's statistics."""
        packets = [
            pack(sender_totals)
            for sender_totals in np.split(totals[self._indices], self._offsets[1:-1])
        ]
        is_first = np.arange(len(packets)) == 0
        responses = self._addresses.append_column(
            "packet", pa.array(packets, pa.binary())
        )
        responses = responses.append_column("n_keys", pa.array(is_first * int(n_keys)))
        return responses.append_column(
            "n_occurrences", pa.array(is_first * int(n_occurrences))
        )


def _unpack_totals(answers: pa.Table, kind: int) -> np.ndarray:
    packets = (
        answers.filter(answers["kind"].to_numpy() == kind)
        .sort_by("part")["packet"]
        .to_pylist()
    )
    return np.concatenate(
        [np.zeros(0, np.uint64), *[unpack(packet)[0] for packet in packets]]
    ).astype(np.int64)


def _aggregate_packets(
    packets: DataFrame, n_parts: int, n_groups: int, arity: int
) -> DataFrame:
    def aggregate_final(requests: pa.Table) -> pa.Table:
        aggregator = _PacketAggregator(requests)
        return aggregator.answer(
            aggregator.counts,
            np.count_nonzero(aggregator.counts),
            aggregator.counts.sum(),
        )

    def aggregate_partial(requests: pa.Table) -> pa.Table:
        aggregator = _PacketAggregator(requests)
        kind = requests["kind"][0].as_py()
        group = requests["group"][0].as_py()
        return _build_packets(
            kind, group, (aggregator.keys, aggregator.counts), n_parts * arity
        )

    def propagate_totals(requests: pa.Table, answers: pa.Table) -> pa.Table:
        stats = [answers[name].to_numpy().sum() for name in ("n_keys", "n_occurrences")]
        return _PacketAggregator(requests).answer(
            _unpack_totals(answers, requests["kind"][0].as_py()), *stats
        )

    groups = packets.withColumn(
        "group", F.pmod(F.xxhash64("sender"), F.lit(n_groups))
    ).groupBy("kind", "part", "group")
    if n_groups == 1:
        return groups.applyInArrow(aggregate_final, _RESPONSE_SCHEMA)
    parent_responses = _aggregate_packets(
        groups.applyInArrow(aggregate_partial, _PACKET_SCHEMA),
        n_parts * arity,
        n_groups // arity,
        arity,
    )
    by_sender = parent_responses.withColumn(
        "whole", F.expr(f"part div {arity}")
    ).groupBy("kind", "whole", "sender")
    return groups.cogroup(by_sender).applyInArrow(propagate_totals, _RESPONSE_SCHEMA)


def compute_corpus_totals(
    blocks: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterable[KeyCounts]],
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return response packets holding the corpus-wide totals of every block's keys.

    ``count_fn`` maps a block's rows to one :func:`count_keys` result per ``kind`` of key. Summed per
    kind, ``n_keys`` is the number of keys with a positive total and ``n_occurrences`` is the sum of
    the totals.
    """
    n_blocks = max(blocks.count(), 2)
    depth = math.ceil(math.log(n_blocks, fan_in))
    arity = math.ceil(n_blocks ** (1 / depth))

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                for kind, key_counts in enumerate(count_fn(unpack_block(rows))):
                    yield from _build_packets(
                        kind, block, key_counts, arity
                    ).to_batches()

    return _aggregate_packets(
        blocks.mapInArrow(build_requests, _PACKET_SCHEMA),
        arity,
        arity ** (depth - 1),
        arity,
    )


def map_with_totals(
    blocks: DataFrame,
    answers: DataFrame,
    use: Callable[[int, pa.RecordBatch, Callable[[int], np.ndarray]], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``use(block, rows, totals)`` to each block; ``totals(kind)`` aligns with its sorted keys of that kind."""

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return use(
            block["block"][0].as_py(),
            unpack_block(block["rows"][0]),
            lambda kind: _unpack_totals(responses, kind),
        )

    return (
        blocks.toDF(*blocks.columns)
        .groupBy("block")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(process_block, schema)
    )
