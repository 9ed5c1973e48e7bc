"""Exact substring deduplication across a corpus, using suffix arrays over a prefix-free parse.

A *window* is a substring of the minimum length. Equal windows contain the same phrases, so they
share the same *anchor*: the phrase with the lowest corpus frequency. The suffix array of the corpus
can therefore be built one anchor at a time.

1. Parse the texts and count each dictionary phrase across the whole corpus.
2. Skip windows whose anchor occurs once, as they are unique. Shuffle the rest to their anchor's
   bucket in spans of consecutive windows.
3. Buckets contain highly repetitive text. Each task combines the suffix arrays of its dictionary
   and parse, then compares adjacent suffixes byte by byte.
4. Frequent anchors are salted across many buckets, as are windows with no complete phrase. These
   ``scattered`` buckets also emit a 128-bit digest of each distinct window to find repeats across buckets.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from gaugeworks.llm.prefix_free import (
    TRIGGER_BYTES,
    argsort_suffixes,
    parse_phrases,
    prefixes_match,
)
from gaugeworks.llm.support.arrays import (
    to_binary_array,
    factorize,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    owner,
    concat_ranges,
    runs,
    splitmix64_hash,
)
from gaugeworks.llm.support.blocks import (
    Batches,
    pack_blocks,
    unpack_block,
    rebatch_by_size,
)
from gaugeworks.llm.support.counting import (
    KeyCounts,
    compute_corpus_totals,
    map_with_totals,
    count_keys,
)
from gaugeworks.llm.support.rows import unwrap_rows, wrap_rows
from gaugeworks.plans.workspace import store

BLOCK_BYTES = 4 << 20
SPANS_PER_BUCKET = 1024

_SORT_BATCH_BYTES = 1 << 20
_SPAN_SCHEMA = (
    "bucket bigint, scattered boolean, block bigint, start bigint, text binary"
)
_REPEAT_SCHEMA = "block bigint, start bigint, n_windows bigint, digest binary"
_REMOVAL_SCHEMA = "text binary, n_bytes bigint, removed_spans array<struct<start: bigint, length: bigint>>"


def _count_phrases(rows: pa.RecordBatch) -> list[KeyCounts]:
    phrases = parse_phrases(*flatten_bytes(rows["text"]))
    return [count_keys(phrases.keys[phrases.closed])]


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, totals: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count, anchor key and anchor frequency (both 0 if none) of each same-anchor run."""
    phrases = parse_phrases(data, offsets)
    starts = phrases.starts[phrases.closed]
    ends = phrases.ends[phrases.closed]
    keys, key_indices = factorize(phrases.keys[phrases.closed])
    frequency_order = np.argsort(totals, kind="stable")
    no_anchor, no_window = len(keys), len(keys) + 1
    ranks = np.append(np.argsort(frequency_order)[key_indices], no_anchor)
    # The phrases inside a window change only where one enters or leaves, or a text begins or ends.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.concatenate([ends - length, starts + 1, offsets, offsets - length + 1]).clip(
            0
        )
    ] = True
    bounds = np.flatnonzero(is_boundary)
    pos = bounds[:-1]
    first = np.searchsorted(starts, pos)
    end = np.searchsorted(ends, pos + length, side="right")
    min_rank = np.where(
        first < end,
        np.minimum.reduceat(ranks, np.column_stack([first, end]).ravel())[::2],
        no_anchor,
    )
    min_rank[pos + length > offsets[owner(offsets, pos) + 1]] = no_window
    run_starts, sizes = runs(min_rank)
    has_window = min_rank[run_starts] != no_window
    run_starts = run_starts[has_window]
    sizes = sizes[has_window]
    anchor = np.append(frequency_order, no_anchor)[min_rank[run_starts]]
    return (
        pos[run_starts],
        bounds[run_starts + sizes] - pos[run_starts],
        np.pad(keys, (0, 1))[anchor],
        np.pad(totals, (0, 1))[anchor],
    )


def _extract_candidate_spans(
    block: int,
    rows: pa.RecordBatch,
    totals: np.ndarray,
    length: int,
    spans_per_bucket: int,
) -> pa.Table:
    """Return the text and bucket of all potentially repeated windows, in spans of at most ``length`` windows."""
    data, offsets = flatten_bytes(rows["text"])
    run_starts, sizes, keys, counts = _find_anchored_runs(data, offsets, totals, length)
    n_spans = np.where(counts == 1, 0, -(-sizes // length))
    run = np.repeat(np.arange(len(run_starts)), n_spans)
    starts = run_starts[run] + length * concat_ranges(0, n_spans)
    ends = np.minimum(starts + length, (run_starts + sizes)[run]) + length - 1
    n_buckets = -(-counts[run] // spans_per_bucket)
    block_hash = splitmix64_hash(np.full(len(run), block))
    anchored_salt = splitmix64_hash(
        block_hash + starts.astype(np.uint64)
    ) % n_buckets.clip(1).astype(np.uint64)
    unanchored_salt = block_hash + (
        np.cumsum(n_buckets == 0) // spans_per_bucket
    ).astype(np.uint64)
    buckets = keys[run] + np.where(n_buckets == 0, unanchored_salt, anchored_salt)
    content = data.tobytes()
    texts = pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
    columns = {
        "bucket": buckets.view(np.int64),
        "scattered": n_buckets != 1,
        "block": np.full(len(run), block),
    }
    return pa.table({**columns, "start": starts, "text": texts})


def _find_repeats_in_buckets(spans: pa.RecordBatch, length: int) -> Batches:
    """Yield the runs of repeated windows in a batch of complete buckets, then the window digests of salted buckets."""
    data, offsets = flatten_bytes(spans["text"])
    n_windows = np.diff(offsets) - length + 1
    positions = concat_ranges(offsets[:-1], n_windows)
    order = argsort_suffixes(data, offsets, positions)
    predecessor = np.empty_like(order)
    predecessor[order] = np.roll(order, 1)
    matches_previous = prefixes_match(data, positions, positions[predecessor], length)
    matches_previous[order[0]] = False
    is_repeated = matches_previous.copy()
    is_repeated[predecessor[matches_previous]] = True

    def build_batch(
        starts: np.ndarray, sizes: np.ndarray, digests: pa.Array
    ) -> pa.RecordBatch:
        span_indices = owner(offsets, starts)
        block_offsets = (
            spans["start"].to_numpy()[span_indices] + starts - offsets[span_indices]
        )
        columns = {
            "block": spans["block"].take(span_indices),
            "start": block_offsets,
            "n_windows": sizes.astype(np.int64),
        }
        return pa.record_batch({**columns, "digest": digests})

    repeats = positions[is_repeated]
    run_starts, sizes = runs(repeats - np.arange(len(repeats)))
    yield build_batch(
        repeats[run_starts], sizes, pa.nulls(len(run_starts), pa.binary())
    )
    needs_digest = (
        np.repeat(spans["scattered"].to_numpy(zero_copy_only=False), n_windows)
        & ~matches_previous
    )
    content = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(content[start : start + length])
        for start in positions[needs_digest].tolist()
    ]
    yield build_batch(
        positions[needs_digest],
        ~is_repeated[needs_digest],
        pa.array(digests, pa.binary()),
    )


def _find_repeated_windows(
    blocks: DataFrame, length: int, spans_per_bucket: int
) -> DataFrame:
    """Return runs of ``n_windows`` repeated windows, at offset ``start`` in the concatenated texts of each ``block``."""

    def extract_spans(
        block: int, rows: pa.RecordBatch, get_totals: Callable[[int], np.ndarray]
    ) -> pa.Table:
        return _extract_candidate_spans(
            block, rows, get_totals(0), length, spans_per_bucket
        )

    def find_repeats(batches: Batches) -> Batches:
        for buckets in rebatch_by_size(batches, _SORT_BATCH_BYTES, key="bucket"):
            yield from _find_repeats_in_buckets(buckets, length)

    spans = map_with_totals(
        blocks,
        compute_corpus_totals(blocks, _count_phrases),
        extract_spans,
        _SPAN_SCHEMA,
    )
    candidates = (
        spans.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_repeats, _REPEAT_SCHEMA)
    )
    # A digest appears at most once per bucket. Rows with a null digest are partitioned by position to avoid skew.
    digest_window = Window.partitionBy(
        "digest", F.when(F.isnull("digest"), F.xxhash64("block", "start"))
    )
    with_counts = candidates.withColumn("n_reports", F.count("*").over(digest_window))
    return with_counts.filter(
        "n_windows > 0 AND (digest IS NULL OR n_reports > 1)"
    ).select("block", "start", "n_windows")


def _remove_repeated_windows(
    rows: pa.RecordBatch, repeats: pa.Table, length: int, align_to_utf8: bool
) -> pa.Table:
    """Return a block's rows with the bytes of the repeated windows removed."""
    data, offsets = flatten_bytes(rows["text"])
    repeats = repeats.sort_by("start")
    starts = repeats["start"].to_numpy()
    ends = starts + repeats["n_windows"].to_numpy() + length - 1
    row_indices = owner(offsets, starts)
    if align_to_utf8:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    running_max_end = np.maximum.accumulate(ends)
    run_starts, sizes = runs(
        row_indices, np.cumsum(starts > np.roll(running_max_end, 1))
    )
    starts = starts[run_starts]
    ends = running_max_end[run_starts + sizes - 1]
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    retained_bytes = data[
        np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    ]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices[run_starts]], ends - starts], ["start", "length"]
    )
    span_offsets = np.searchsorted(starts, offsets)
    texts = to_binary_array(
        retained_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    columns = {"row": rows["row"], "text": texts, "n_bytes": np.diff(offsets)}
    return pa.table({**columns, "removed_spans": to_list_array(spans, span_offsets)})


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 400,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    stretches_per_bucket: int = SPANS_PER_BUCKET,
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text; matches
    never cross text boundaries. Binary columns are cut at exact byte offsets, while removals from
    string columns extend to whole characters. ``n_bytes`` is the original size and ``removed_spans``
    lists the maximal removed spans as ``(start, length)``; both overwrite columns of the same name.

    Null texts are treated as empty and stay null. No id column is required: duplicate rows match each
    other, and every row is returned. A task holds one block of text in memory, or one text if that is larger.
    """
    if min_length < TRIGGER_BYTES:
        raise ValueError(f"min_length must be at least {TRIGGER_BYTES}")
    text_type = docs.select(text).schema[0].dataType
    row_without_text = F.col("row").withField(text, F.substring("text", 1, 0))
    rows = wrap_rows(docs, text=F.col(text).cast("binary")).withColumn(
        "row", row_without_text
    )
    blocks = store(pack_blocks(rows, block_bytes), "text-blocks")

    def remove_repeats(block: pa.Table, repeats: pa.Table) -> pa.Table:
        return _remove_repeated_windows(
            unpack_block(block["rows"][0]),
            repeats,
            min_length,
            text_type != BinaryType(),
        )

    repeats = _find_repeated_windows(blocks, min_length, stretches_per_bucket).groupBy(
        "block"
    )
    schema = StructType([rows.schema["row"], *StructType.fromDDL(_REMOVAL_SCHEMA)])
    cleaned = (
        blocks.toDF(*blocks.columns)
        .groupBy("block")
        .cogroup(repeats)
        .applyInArrow(remove_repeats, schema)
    )
    cleaned_text = F.when(F.col("row")[text].isNotNull(), F.col("text").cast(text_type))
    return unwrap_rows(
        cleaned,
        {text: cleaned_text, "n_bytes": "n_bytes", "removed_spans": "removed_spans"},
    )
