"""Column functions for splitting and tokenizing text. Whitespace always means ASCII whitespace."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName, as_column

WHITESPACE = " \t\n\x0b\f\r"


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF, CR or CRLF, keeping any trailing empty line."""
    return F.split(text, r"\r\n?|\n")


def _split_drop_trailing_empty(text: Column, separators: str, pattern: str) -> Column:
    trimmed = F.rtrim(text, F.lit(separators))
    only_separators = (trimmed == "") & (text != "")
    return F.when(only_separators, F.array()).otherwise(F.split(trimmed, pattern))


def split_words(line: ColumnOrName) -> Column:
    """Split a line on single spaces, preserving case and punctuation.

    Leading and consecutive spaces produce empty tokens, but trailing spaces do not. An empty
    line produces one empty token.
    """
    return _split_drop_trailing_empty(as_column(line), " ", " ")


def tokenize(text: ColumnOrName) -> Column:
    """Lowercase text and split on each whitespace character, handling empty tokens like :func:`split_words`."""
    return _split_drop_trailing_empty(F.lower(text), WHITESPACE, r"\s")


def regex_tokenize(text: ColumnOrName, pattern: str, gaps: bool = True) -> Column:
    """Return non-empty lowercase tokens. ``pattern`` matches delimiters, or tokens if ``gaps=False``."""
    lowercased = F.lower(text)
    tokens = (
        F.split(lowercased, pattern)
        if gaps
        else F.regexp_extract_all(lowercased, F.lit(pattern), 0)
    )
    return F.array_remove(tokens, "")


def split_on_whitespace(text: ColumnOrName) -> Column:
    """Split text on whitespace, preserving case and dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s"), "")


def terms(text: ColumnOrName) -> Column:
    """Split text on whitespace into non-empty lowercase terms, preserving punctuation."""
    return split_on_whitespace(F.lower(text))


def remove_stop_words(tokens: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Remove stop words from already lowercased tokens, preserving order and duplicates."""
    normalized_stop_words = sorted({word.lower() for word in stop_words})
    return F.filter(tokens, lambda token: ~token.isin(normalized_stop_words))


def ngrams(tokens: ColumnOrName, n: int = 2) -> Column:
    """Return space-joined n-grams, or an empty array if there are fewer than ``n`` tokens."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    ngram_count = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    grams = F.slice(tokens, 1, ngram_count)
    for start in range(2, n + 1):
        grams = F.zip_with(
            grams,
            F.slice(tokens, start, ngram_count),
            lambda a, b: F.concat_ws(" ", a, b),
        )
    return grams


def matches_text(text: ColumnOrName, pattern: str, mode: str = "contains") -> Column:
    """Build a case-sensitive predicate. ``mode`` is ``contains``, ``starts_with`` or ``like`` (SQL wildcards)."""
    text = as_column(text)
    matchers = {
        "contains": text.contains,
        "starts_with": text.startswith,
        "like": text.like,
    }
    if mode not in matchers:
        raise ValueError(f"mode must be one of {sorted(matchers)}, not {mode!r}")
    return matchers[mode](pattern)
