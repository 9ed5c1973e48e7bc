"""Count sketches of the positive pointwise mutual information (PPMI) between words and their context words.

To avoid one row per token or word pair, text is processed in blocks. Each block's distinct words are
looked up once to get a compact code that also encodes the word's frequency and sketch slot. Code pairs
are pre-aggregated per block, then sorted, compressed and shuffled to reducer groups that sum the counts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.learning.batches import (
    iter_group_indices,
    rebatch_by_item_count,
    pack_int_columns,
    find_run_starts,
    unpack_int_columns,
)
from gaugeworks.plans.shaping import partitions_to_avoid_spill
from gaugeworks.plans.workspace import freeze, store
from gaugeworks.sources.files import from_rows

SKETCH_WIDTH = 256
TERMS_PER_BLOCK = 750_000

_BLOCKS_PER_TASK = 8
# Code layout, from most to least significant bit: slot, sign, serial number. A pair packs two codes.
_SERIAL_BITS = 22
_SERIAL_MASK = (1 << _SERIAL_BITS) - 1
_SLOT_SHIFT = _SERIAL_BITS + 1
_CODE_BITS = 32
_CODE_MASK = (1 << _CODE_BITS) - 1


def _encode_vocabulary(vocabulary: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return a table of each word's ``code`` and an array of frequencies indexed by serial number.

    Only distinct frequencies are collected to the driver; ``N`` tokens produce at most ``sqrt(2 * N)`` of them.
    """
    word_hash = F.xxhash64("word")
    bucketed = vocabulary.withColumn(
        "lane", F.pmod(word_hash, F.lit(SKETCH_WIDTH)) * 2 + (word_hash < 0).cast("int")
    )
    max_bucket_sizes = (
        bucketed.groupBy("n", "lane").count().groupBy("n").agg(F.max("count"))
    )
    frequencies, range_sizes = np.array(
        sorted(max_bucket_sizes.collect(), reverse=True)
    ).T
    if range_sizes.sum() > _SERIAL_MASK:
        raise ValueError(
            "the vocabulary has more words than 31 bits can number; raise min_count"
        )
    offsets = zip(frequencies.tolist(), (np.cumsum(range_sizes) - range_sizes).tolist())
    with_offsets = bucketed.join(
        F.broadcast(
            from_rows(vocabulary.sparkSession, offsets, "n bigint, first bigint")
        ),
        "n",
    )
    serial = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("n", "lane").orderBy("word"))
        - 1
    )
    word_codes = with_offsets.select(
        "word", (F.shiftleft("lane", _SERIAL_BITS) + serial).cast("int").alias("code")
    )
    return store(word_codes, "codes"), np.repeat(frequencies, range_sizes)


def _build_blocks(hashed_docs: DataFrame, size: int) -> DataFrame:
    """Dictionary-encode documents into blocks of distinct ``keys``, ``terms`` (key indices) and document ``lengths``."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_item_count(batches, "keys", size):
            if len(terms := block["keys"].flatten().dictionary_encode()):
                packed = {
                    "terms": [pack_int_columns(terms.indices.to_numpy())],
                    "lengths": [pack_int_columns(np.diff(block["keys"].offsets))],
                }
                yield pa.record_batch({"keys": [terms.dictionary.to_numpy()], **packed})

    blocks = hashed_docs.select("keys").mapInArrow(
        encode_blocks, "keys array<bigint>, terms binary, lengths binary"
    )
    return freeze(blocks.withColumn("block", F.monotonically_increasing_id()))


def _count_pairs(
    block: dict, code_lookup: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted pairs and counts of in-vocabulary words within ``window`` tokens in a document, in both orders."""
    (terms,), (lengths,) = unpack_int_columns(block["terms"], 1), unpack_int_columns(
        block["lengths"], 1
    )
    code_by_position = np.full(terms.max() + 1, -1, np.int64)
    code_by_position[code_lookup["position"].to_numpy()] = code_lookup[
        "code"
    ].to_numpy()
    codes = code_by_position[terms]
    doc_ids = np.repeat(np.arange(len(lengths)), lengths)
    pairs = []
    for offset in range(1, window + 1):
        is_valid = (
            (codes[:-offset] >= 0)
            & (codes[offset:] >= 0)
            & (doc_ids[:-offset] == doc_ids[offset:])
        )
        left = codes[:-offset][is_valid]
        right = codes[offset:][is_valid]
        pairs += [left << _CODE_BITS | right, right << _CODE_BITS | left]
    return np.unique(np.concatenate(pairs), return_counts=True)


def _pack_pairs(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    return pack_int_columns(pairs - np.append(0, pairs[:-1] & ~_SERIAL_MASK), counts)


def _unpack_pairs(packed: bytes) -> np.ndarray:
    columns = unpack_int_columns(packed, 2)
    columns[0] = np.cumsum(columns[0] & ~_SERIAL_MASK) | columns[0] & _SERIAL_MASK
    return columns


def _merge_pair_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    pairs, counts = np.hstack(
        [_unpack_pairs(packed) for packed in partial_counts["pairs"].to_pylist()]
    )
    order = np.argsort(pairs, kind="stable")
    starts = find_run_starts(pairs[order])
    return pairs[order[starts]], np.add.reduceat(counts[order], starts)


def _build_sketch_table(pairs: np.ndarray, pmi: np.ndarray) -> pa.Table:
    """Aggregate sorted pairs into sketch ``slots`` and ``values``, keyed by the first word's ``code``."""
    slot_starts = find_run_starts(pairs >> _SLOT_SHIFT)
    values = np.add.reduceat(
        np.where(pairs >> _SERIAL_BITS & 1, -pmi, pmi), slot_starts
    )
    codes = pairs[slot_starts] >> _CODE_BITS
    slots = (pairs[slot_starts] & _CODE_MASK) >> _SLOT_SHIFT
    offsets = np.append(find_run_starts(codes), len(codes)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, array)
        for array in (slots.astype(np.int32), values)
    ]
    return pa.table(
        [codes[offsets[:-1]].astype(np.int32), *list_arrays],
        ["code", "slots", "values"],
    )


def compute_word_sketches(
    hashed_docs: DataFrame, vocabulary: DataFrame, window: int
) -> DataFrame:
    """Compute the sketch ``slots`` and ``values`` for each ``word`` from documents given as arrays of ``keys``.

    A key is the ``xxhash64`` of a term. Words with no positive-PMI pairs get an empty sketch.
    """
    word_codes, frequencies = _encode_vocabulary(vocabulary)
    block_size = TERMS_PER_BLOCK
    n_tokens = vocabulary.agg(F.sum("n")).first()[0]
    n_partitions = partitions_to_avoid_spill(
        hashed_docs.sparkSession, n_tokens, block_size * _BLOCKS_PER_TASK
    )
    n_groups = max(n_partitions, math.ceil(n_tokens / block_size))

    def count_block_pairs(block: pa.Table, code_lookup: pa.Table) -> pa.Table:
        pairs, counts = _count_pairs(block.to_pylist()[0], code_lookup, window)
        # Salt frequent words by slot to avoid skew, so no single group aggregates all of a word's pairs.
        n_salts = np.ceil(frequencies * 8 / block_size).astype(np.uint32)[
            pairs >> _CODE_BITS & _SERIAL_MASK
        ]
        salt = (pairs.astype(np.uint32) >> _SLOT_SHIFT) % n_salts
        code_hash = (
            (pairs >> _CODE_BITS).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> 33
        ).astype(np.uint32)
        payloads = {
            group: _pack_pairs(pairs[indices], counts[indices])
            for group, indices in iter_group_indices((code_hash + salt) % n_groups)
        }
        return pa.table(
            {
                "group": pa.array(list(payloads), pa.int32()),
                "pairs": pa.array(payloads.values(), pa.binary()),
            }
        )

    def build_partial_sketches(partial_counts: pa.Table) -> pa.Table:
        pairs, counts = _merge_pair_counts(partial_counts)
        # Self-pairs are counted twice because both orders encode to the same pair.
        multiplicity = 1 + (pairs >> _CODE_BITS == pairs & _CODE_MASK)
        word_freq, context_freq = (
            frequencies[codes & _SERIAL_MASK].astype(float)
            for codes in (pairs >> _CODE_BITS, pairs)
        )
        pmi = (
            np.log(
                counts
                / multiplicity
                * n_tokens
                / (word_freq * context_freq * 2 * window)
            )
            * multiplicity
        )
        return _build_sketch_table(pairs[pmi > 0], pmi[pmi > 0])

    blocks = _build_blocks(hashed_docs, block_size)
    block_keys = blocks.select(
        F.col("block").alias("asker"), F.posexplode("keys").alias("position", "key")
    )
    codes_by_key = word_codes.select(
        F.xxhash64("word").alias("key"), "code"
    ).repartition(n_partitions, "key")
    block_codes = (
        block_keys.repartition(n_partitions, "key")
        .join(codes_by_key.hint("shuffle_hash"), "key")
        .drop("key")
    )
    grouped_blocks = (
        blocks.drop("keys").repartition(n_partitions, "block").groupBy("block")
    )
    cogrouped = grouped_blocks.cogroup(
        block_codes.repartition(n_partitions, "asker").groupBy("asker")
    )
    pair_counts = cogrouped.applyInArrow(
        count_block_pairs, "group int, pairs binary"
    ).repartition(n_partitions, "group")
    partial_sketches = pair_counts.groupBy("group").applyInArrow(
        build_partial_sketches, "code int, slots array<int>, values array<double>"
    )
    sketches = partial_sketches.groupBy("code").agg(
        F.collect_list(F.struct("slots", "values")).alias("pieces")
    )
    sketch_cols = [
        F.coalesce(F.flatten(f"pieces.{name}"), F.array()).alias(name)
        for name in ("slots", "values")
    ]
    return store(
        word_codes.join(sketches, "code", "left").select("word", *sketch_cols),
        "sketches",
    )
