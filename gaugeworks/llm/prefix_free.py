"""Suffix sorting of repetitive text by prefix-free parsing (Boucher et al., 2019).

A rolling hash marks some windows of the text as triggers, and a phrase runs from the start of one
trigger to the end of the next. No phrase suffix longer than a trigger is a prefix of another, so
text suffixes are ordered by their phrase suffixes, with ties broken by the phrases that follow.
Sorting the dictionary of distinct phrases and the parse (the short sequence of phrase ranks) is
therefore enough to order all suffixes, regardless of how much of the text is duplicated.

The functions operate on batches of texts, passed as concatenated bytes and boundary offsets.
"""

from dataclasses import dataclass

import numpy as np

from gaugeworks.llm.support.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    owner,
    concat_ranges,
    runs,
    splitmix64_hash,
)

TRIGGER_BYTES = 8
MEAN_PHRASE_BYTES = 32

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOWEST_TRIGGER = np.uint64(2**64 - 2**64 // MEAN_PHRASE_BYTES)


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each position as a uint64, giving a base-256 Karp-Rabin hash with no arithmetic."""
    return np.ndarray(
        len(data),
        "<u8",
        np.append(data, np.zeros(TRIGGER_BYTES, np.uint8)),
        strides=(1,),
    )


@dataclass(frozen=True)
class PrefixFreeParse:
    """Phrases in text order. Identical phrases that are ``closed`` (a trigger at both ends) have equal ``keys``."""

    starts: np.ndarray
    ends: np.ndarray
    ends_text: np.ndarray
    closed: np.ndarray
    keys: np.ndarray


def parse_phrases(data: np.ndarray, offsets: np.ndarray) -> PrefixFreeParse:
    """Split each text into phrases that overlap by one trigger."""
    hashes = _rolling_hashes(data) * _HASH_FACTOR
    is_trigger = hashes >= _LOWEST_TRIGGER
    tail_lengths = np.minimum(np.diff(offsets), TRIGGER_BYTES - 1)
    is_trigger[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[offsets] = True
    bounds = np.flatnonzero(starts_text | np.append(is_trigger, False))
    starts = bounds[:-1]
    ends_text = starts_text[bounds[1:]]
    hash_halves = hashes.view(np.uint32)
    hash_halves[::2] ^= hash_halves[1::2]
    keys = splitmix64_hash(np.add.reduceat(hashes, starts))
    return PrefixFreeParse(
        starts,
        bounds[1:] + TRIGGER_BYTES * ~ends_text,
        ends_text,
        is_trigger[starts] & ~ends_text,
        keys,
    )


def compute_suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each suffix's rank in the suffix array by prefix doubling. Equal suffixes share a rank."""
    size = len(symbols)
    unresolved = np.arange(size)
    ranks = np.zeros(size, np.int64)
    lengths = (np.repeat(offsets[1:], np.diff(offsets)) - unresolved).astype(np.int32)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = 63 // symbol_bits
    padded = np.append(symbols.astype(np.int32) + 1, np.zeros(prefix_len, np.int32))
    keys = np.zeros(size, np.int64)
    for i in range(prefix_len):
        keys <<= symbol_bits
        keys |= padded[i : i + size] * (lengths > i)
    while len(unresolved):
        order = np.argsort(keys)
        unresolved, (run_starts, run_lengths) = unresolved[order], runs(keys[order])
        prev_ranks = ranks[unresolved]
        ranks[unresolved] = (
            prev_ranks
            + np.repeat(run_starts, run_lengths)
            - np.repeat(*runs(prev_ranks))
        )
        unresolved = unresolved[
            np.repeat(run_lengths > 1, run_lengths)
            & (lengths[unresolved] >= prefix_len)
        ]
        tail_ranks = (ranks.take(unresolved + prefix_len, mode="clip") + 1) * (
            lengths[unresolved] > prefix_len
        )
        keys = ranks[unresolved] * (size + 1) + tail_ranks
        prefix_len = 2 * prefix_len
    return ranks


def argsort_suffixes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the permutation that sorts the suffixes at ``positions``. Each suffix stops at the end of its text."""
    phrases = parse_phrases(data, offsets)
    lengths = phrases.ends - phrases.starts
    encoded = to_binary_array(
        data[concat_ranges(phrases.starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    dict_bytes, dict_offsets = flatten_bytes(encoded.dictionary)
    dict_starts = dict_offsets[encoded.indices.to_numpy()]
    dict_ranks = compute_suffix_ranks(dict_bytes, dict_offsets)
    parse_ranks = compute_suffix_ranks(
        dict_ranks[dict_starts], np.append(0, np.flatnonzero(phrases.ends_text) + 1)
    )
    next_ranks = np.argsort(
        np.argsort(
            np.where(phrases.ends_text, -1, np.roll(parse_ranks, -1)), kind="stable"
        )
    )
    phrase_indices = owner(phrases.starts, positions)
    return np.argsort(
        dict_ranks[positions + (dict_starts - phrases.starts)[phrase_indices]]
        * len(dict_starts)
        + next_ranks[phrase_indices]
    )


def _spans_equal(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Check pairs of spans for equality, eight bytes at a time. Spans must be at least eight bytes long."""
    matching = np.arange(len(left))
    for offset in range(0, lengths.max(initial=0), TRIGGER_BYTES):
        clamped_offsets = np.minimum(offset, lengths[matching] - TRIGGER_BYTES)
        matching = matching[
            hashes[left[matching] + clamped_offsets]
            == hashes[right[matching] + clamped_offsets]
        ]
    return np.bincount(matching, minlength=len(left)) > 0


def prefixes_match(
    data: np.ndarray, positions: np.ndarray, other_positions: np.ndarray, length: int
) -> np.ndarray:
    """Check pairwise whether the ``length`` bytes at ascending ``positions`` equal those at ``other_positions``.

    Within a repeated substring, suffix array neighbours advance together, so one comparison verifies a whole run.
    """
    hashes = _rolling_hashes(data)
    last_offset = length - TRIGGER_BYTES
    candidates = np.flatnonzero(
        hashes[positions + last_offset] == hashes[other_positions + last_offset]
    )
    left = positions[candidates]
    right = other_positions[candidates]
    indices = np.arange(len(candidates))
    run_starts, run_lengths = runs(left - indices, right - indices)
    confirmed = np.repeat(
        _spans_equal(
            hashes, left[run_starts], right[run_starts], run_lengths + length - 1
        ),
        run_lengths,
    )
    unconfirmed = np.flatnonzero(~confirmed)
    confirmed[unconfirmed] = _spans_equal(
        hashes, left[unconfirmed], right[unconfirmed], np.full(len(unconfirmed), length)
    )
    is_match = np.zeros(len(positions), bool)
    is_match[candidates[confirmed]] = True
    return is_match
