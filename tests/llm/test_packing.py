"""Tests for sequence packing, checked against the tokenizer and an exhaustive search for optimal splits."""

import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeworks.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from gaugeworks.llm.queries import (
    WORD_TOKENIZER,
    packed_sequences,
    resolve_vocabulary_path,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents, generate_text

SMALL_CAPACITY_RULES = PackingConfig(
    capacity=256, sentence_penalty=8, mid_sentence_penalty=64, long_sentence=64
)


def expected_token_ids(texts, tokenizer_name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = []
    for _, sequence_pieces in itertools.groupby(
        pieces, lambda piece: piece.sequence_id
    ):
        lengths.append(0)
        for piece in sequence_pieces:
            assert piece.offset == lengths[-1] and piece.length > 0
            lengths[-1] += piece.length
    return lengths


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9),
    st.booleans(),
)
def test_splits_minimize_cost(segments, has_more):
    positions = [0, *itertools.accumulate(length for length, _ in segments)]
    penalties = dict(zip(positions, [0, *[penalty for _, penalty in segments]]))

    def compute_cost(splits):
        padding = [10 - (b - a) for a, b in itertools.pairwise(splits)]
        return (
            sum(padding[: -1 if has_more else None]) + sum(map(penalties.get, splits))
            if min(padding) >= 0
            else np.inf
        )

    candidates = (
        inner
        for n in range(len(segments))
        for inner in itertools.combinations(positions[1:-1], n)
    )
    actual = find_optimal_splits(positions, list(penalties.values()), 10, has_more)
    assert (
        compute_cost(actual)
        == min(compute_cost([0, *inner, positions[-1]]) for inner in candidates)
        and actual[-1] == positions[-1]
    )


def test_query_packs_every_token_once_with_low_padding(spark, sample_dir, sample):
    rows = sample("documents")
    expected = dict(
        zip((row[0] for row in rows), expected_token_ids(row[1] for row in rows))
    )
    pieces = collect_sorted_pieces(packed_sequences(spark, sample_dir))
    packed_counts = dict.fromkeys(expected, 0)
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    lengths = sequence_lengths(pieces)
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert [piece.doc_id for piece in pieces] == sorted(
        piece.doc_id for piece in pieces
    )
    assert max(lengths) <= 4096 and sum(lengths) > 0.985 * 4096 * len(lengths)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_cases_round_trip_across_shards_regardless_of_order_and_partitioning(
    cluttered, name
):
    rows = edge_case_documents() + documents(
        [generate_text(n, 10 + 7 * n) for n in range(60)]
    )

    def pack_and_collect(df):
        return collect_sorted_pieces(
            pack_documents(
                df,
                resolve_vocabulary_path(name),
                2,
                SMALL_CAPACITY_RULES,
                shard_bytes=40_000,
                portion_bytes=3000,
            )
        )

    pieces = pack_and_collect(cluttered(rows))
    reassembled = []
    for piece in pieces:
        reassembled += [(piece.doc_id, [])] * (piece.start == 0)
        reassembled[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert_rows_equal(
        reassembled,
        zip(
            (row[0] for row in rows), expected_token_ids((row[1] for row in rows), name)
        ),
    )
    assert (
        max(sequence_lengths(pieces)) <= 256
        and len({piece.sequence_id >> 32 for piece in pieces}) > 1
    )
    assert pieces == pack_and_collect(cluttered(rows[::-1]).repartition(5))


def test_splits_prefer_document_then_sentence_then_word_boundaries(cluttered):
    sentence = "the cat sat on the mat and the dog. "
    rows = documents([sentence * 25, "the cat. " + sentence * 30])
    pieces_df = pack_documents(
        cluttered(rows),
        resolve_vocabulary_path(WORD_TOKENIZER),
        2,
        SMALL_CAPACITY_RULES,
    )
    first, second, third = collect_sorted_pieces(pieces_df)
    assert (first.length, second.offset, second.length % 10, third.offset) == (
        251,
        0,
        3,
        0,
    )


def test_pads_sequences_unless_length_is_power_of_two(frame):
    pieces = [(0, 2, 1, b"cccc"), (0, 0, 2, b"aaaabbbb"), (1, 0, 2, b"ddddeeee")]
    pieces_df = frame("sequence_id long, offset long, length long, ids binary", *pieces)
    sequences_df = assemble_sequences(
        pieces_df, capacity=5, pad_id=int.from_bytes(b"....")
    )
    assert_rows_equal(
        sequences_df, [(0, 3, b"aaaabbbbcccc........"), (1, 2, b"ddddeeee")]
    )


def test_empty_input_yields_no_pieces_and_blank_documents_yield_only_eos(spark, stored):
    assert packed_sequences(spark, stored([])).count() == 0
    assert_rows_equal(
        packed_sequences(spark, stored(documents([None, ""]))).select(
            "length", "offset"
        ),
        [(1, 0), (1, 1)],
    )
