"""Tests for prefix-free parsing and substring deduplication against naive suffix sorting and window counting."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gaugeworks.llm.prefix_free import argsort_suffixes, parse_phrases
from gaugeworks.llm.queries import repeated_string_removal
from gaugeworks.llm.suffix_dedup import remove_duplicate_substrings
from gaugeworks.llm.support.arrays import flatten_bytes
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, edited, edge_case_documents, generate_text


def expected_removal(texts, length):
    """Yield the retained bytes and the removed ``(start, length)`` spans for each text."""
    windows = [
        [text[n : n + length] for n in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(itertools.chain(*windows))
    for text, text_windows in zip(texts, windows):
        duplicate_mask = np.zeros(len(text), bool)
        for start, window in enumerate(text_windows):
            if counts[window] > 1:
                duplicate_mask[start : start + length] = True
        span_bounds = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(), [
            (start, end - start) for start, end in span_bounds
        ]


def repetitive_texts(seed):
    """Generate texts from slices of a few sources, including single-byte runs where every window or none is a trigger."""
    rng = random.Random(seed)
    sources = [
        rng.randbytes(900),
        bytes(rng.choices(b"ab", k=900)),
        b"\0" * 900,
        b"xyz" * 300,
    ]
    runs = (bytes([byte]) * 900 for byte in range(256))
    sources.append(
        max(
            runs,
            key=lambda run: len(parse_phrases(*flatten_bytes(pa.array([run]))).starts),
        )
    )

    def sample_fragment():
        start = rng.randrange(400)
        return rng.choice(sources)[start : start + rng.randrange(500)] + rng.randbytes(
            rng.choice([0, 1, 60])
        )

    return [
        b"".join(sample_fragment() for _ in range(rng.randrange(4))) for _ in range(25)
    ]


@pytest.mark.parametrize("seed", range(4))
def test_argsort_suffixes_matches_naive_sort(seed):
    texts = repetitive_texts(seed)
    suffixes = [text[n:] for text in texts for n in range(len(text))]
    order = argsort_suffixes(*flatten_bytes(pa.array(texts)), np.arange(len(suffixes)))
    assert [suffixes[n] for n in order] == sorted(suffixes)


@pytest.mark.parametrize(
    "length, per_bucket", [(8, 1000), (45, 2), (130, 1000), (300, 3)]
)
def test_removes_duplicate_substrings_across_blocks_and_buckets(
    cluttered, length, per_bucket
):
    texts = repetitive_texts(length) + repetitive_texts(length + 1)
    df = cluttered(list(enumerate(texts)), "n int, text binary")
    deduped_df = remove_duplicate_substrings(
        df, length, block_bytes=2000, stretches_per_bucket=per_bucket
    )
    expected = [
        (n, *removal) for n, removal in enumerate(expected_removal(texts, length))
    ]
    assert_rows_equal(deduped_df.select("n", "text", "removed_spans"), expected)


def test_query_handles_duplicates_length_threshold_and_edge_cases(
    spark, stored, sample
):
    exact_text, short_text, split_text = (
        random.Random(n).randbytes(200).hex() for n in range(3)
    )
    injected_texts = [
        f"<{exact_text}>",
        f"[{exact_text}]",
        f"<{short_text[1:]}>",
        f"[{short_text[1:]}]",
        split_text[:200],
        split_text[200:],
        split_text,
    ]
    injected_texts += [
        f"{generate_text(n, 30)} {generate_text('passage', 90)} {generate_text(-n, 30)}"
        for n in range(1, 40)
    ]
    injected_texts += [edited(generate_text("near", 500), n, 3) for n in range(5)] + [
        generate_text("own", 80) * 2
    ]
    rows = (
        sample("documents")[:150]
        + edge_case_documents()
        + documents(injected_texts, 10**6)
    )
    texts = [(row[1] or "").encode() for row in rows]
    expected = [
        (
            row[0],
            len(text),
            len(text) - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for row, text, (deduped_text, spans) in zip(
            rows, texts, expected_removal(texts, 400)
        )
    ]
    assert [row[2] for row in expected[-len(injected_texts) :][:7]] == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
    ]
    assert_rows_equal(repeated_string_removal(spark, stored(rows)), expected)


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(cluttered):
    shared = "0123456789"
    df = cluttered(documents([f"aä{shared}éb", f"cĤ{shared}èd", None, ""]))
    deduped_df = remove_duplicate_substrings(df, 10)
    assert_rows_equal(
        deduped_df.select("text", "n_bytes"),
        [("ab", 16), ("cd", 16), (None, 0), ("", 0)],
    )
    assert_rows_equal(
        deduped_df.drop("text", "n_bytes", "removed_spans"), df.drop("text")
    )


def test_query_handles_empty_table_and_null_text(spark, stored):
    assert repeated_string_removal(spark, stored([])).count() == 0
    assert_rows_equal(
        repeated_string_removal(spark, stored(documents([None]))),
        [(0, 0, 0, 0, hashlib.sha256().hexdigest())],
    )
