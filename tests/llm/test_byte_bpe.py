"""Tests for byte-level BPE, using tiktoken as the reference."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException

from gaugeworks.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode,
    encode,
    merge_piece,
    read_ranks,
)
from gaugeworks.llm.queries import BYTE_RANKS, byte_pair_tokens, resolve_vocabulary_path
from tests.comparison import assert_rows_equal, physical_plan
from tests.llm.corpus import documents, edge_case_documents


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path(BYTE_RANKS))


def expected_packed_ids(ranks, texts, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()
        for text in texts
    ]


def random_strings(alphabet, count, max_length):
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_query_matches_tiktoken(spark, stored, sample, ranks):
    rows = sample("documents") + edge_case_documents()
    expected = [
        (
            row[0],
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256((row[1] or "").encode()).hexdigest(),
        )
        for row, ids in zip(rows, expected_packed_ids(ranks, [row[1] for row in rows]))
    ]
    assert_rows_equal(byte_pair_tokens(spark, stored(rows)), expected)
    assert byte_pair_tokens(spark, stored([])).count() == 0


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, r"\p{L}+ ?|\p{N}{1,3}|[^\p{L}\p{N}]+"]
)
def test_random_edge_case_strings_match_tiktoken_and_round_trip(
    cluttered, ranks, pattern
):
    texts = random_strings([*"   \n\t\x1c\x85  'sstllaé1٣.-\x00\x7f漢😀́"], 1500, 30)
    encoded_df = encode(cluttered(documents(texts)), ranks, pattern)
    assert_rows_equal(encoded_df, enumerate(expected_packed_ids(ranks, texts, pattern)))
    assert_rows_equal(
        decode(encoded_df, ranks), enumerate(text.encode() for text in texts)
    )


def test_ties_merge_leftmost_pair_in_single_and_batched_pieces(frame):
    # Synthetic vocabulary in which a later merge can outrank an earlier one and "bbb" is unreachable by merging.
    tokens = [
        *[bytes([byte]) for byte in range(256)],
        b"aab",
        b"aa",
        b"ba",
        b"aaaa",
        b"ab",
        b"abab",
        b"bbb",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = random_strings("aab", 2000, 70)
    encoded_df = encode(
        frame("doc_id bigint, text string", *enumerate(texts)).coalesce(1), ranks
    )
    assert_rows_equal(encoded_df, enumerate(expected_packed_ids(ranks, texts)))
    assert merge_piece(b"aaa", ranks) == [
        ranks[b"aa"],
        ranks[b"a"],
    ] and "Exchange" not in physical_plan(encoded_df)


def test_merges_long_piece_without_splitting(ranks):
    (piece,) = [
        text for text in random_strings("theandé", 3, 60_000) if len(text) > 50_000
    ][:1]
    assert (
        np.array(merge_piece(piece.encode(), ranks), "<u4").tobytes()
        == expected_packed_ids(ranks, [piece])[0]
    )


def test_decode_returns_empty_bytes_for_null_and_rejects_malformed_ids(frame, ranks):
    assert_rows_equal(
        decode(frame("doc_id int, ids binary", (None, None)), ranks), [(None, b"")]
    )
    with pytest.raises(PythonException, match="four bytes"):
        decode(frame("doc_id int, ids binary", (1, b"abc")), ranks).collect()
