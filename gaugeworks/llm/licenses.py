"""License text detection by diagonal voting, using only DataFrame operations.

Every word n-gram in a document is hashed and joined to its occurrences in the templates. A hit at
word ``i`` of the document and word ``j`` of a template votes for the diagonal ``i - j``, the
position where the template would start. Insertions and deletions shift later votes to a
neighbouring diagonal, so nearby diagonals are merged. Each span with enough votes is then verified
by its word-level edit distance from the template.
"""

import json
import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.arrays import bind
from gaugeworks.llm.license_templates import TEMPLATES, LicenseTemplate
from gaugeworks.llm.support.rows import text_or_empty
from gaugeworks.plans.shaping import evaluate_once
from gaugeworks.plans.skew import broadcast_if_small
from gaugeworks.sources.files import from_rows

# Matches ASCII letters and digits and all non-ASCII characters. Excluded characters are listed individually
# because Java checks those with a lookup table, but evaluates ranges through a much slower chain of calls.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# For word-level edit distance, each distinct template word is encoded as one character and any other word as a space.
_FIRST_WORD_CHARACTER = 0x10000
_TEMPLATE_METADATA_SCHEMA = "array<struct<label: string, max_edits: int, alphabet: map<string, string>, spelling: string>>"
_MATCH_SCHEMA = (
    "struct<start: bigint, length: bigint, template: int, label: string, score: double>"
)
_TEMPLATE_NGRAM_SCHEMA = "template int, size int, max_edits int, min_votes int, offset int, run array<string>"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> tuple[Column, DataFrame, set]:
    """Return a constant array of template metadata, a DataFrame of hashed ``k``-grams, and the set of n-gram sizes.

    A template shorter than ``k`` words forms a single n-gram.
    """
    metadata, ngrams = [], []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.translate(_ASCII_LOWER))
        size, max_edits = min(k, len(words)), math.floor(
            round(len(words) * (1 - template.min_score), 9)
        )
        # An edit affects at most ``size`` n-grams, so a match retains at least this many.
        min_votes = len(words) - size + 1 - size * max_edits
        if not words or min_votes < 1:
            raise ValueError(f"runs of {k} words cannot find every match of {template}")
        alphabet = {
            word: chr(_FIRST_WORD_CHARACTER + n)
            for n, word in enumerate(dict.fromkeys(words))
        }
        encoded = "".join(map(alphabet.get, words))
        metadata.append(
            {
                "label": template.label,
                "max_edits": max_edits,
                "alphabet": alphabet,
                "spelling": encoded,
            }
        )
        shared_fields = (template_id, len(words), max_edits, min_votes)
        ngrams += [
            (*shared_fields, offset, words[offset : offset + size])
            for offset in range(len(words) - size + 1)
        ]
    hashed = (
        from_rows(spark, ngrams, _TEMPLATE_NGRAM_SCHEMA)
        .withColumn("gram", F.xxhash64(F.size("run"), "run"))
        .drop("run")
    )
    return (
        F.from_json(F.lit(json.dumps(metadata)), _TEMPLATE_METADATA_SCHEMA),
        hashed,
        {len(ngram[-1]) for ngram in ngrams},
    )


def _hash_ngrams(texts: DataFrame, sizes: set[int]) -> DataFrame:
    """Return one row per ``position`` and n-gram size, with the n-gram's hash in ``gram``."""
    tokenized = texts.select("key", _words(_ascii_lower(F.col("text"))).alias("words"))
    shifted = [
        F.slice("words", n + 1, F.size("words")).alias(f"word_{n}")
        for n in range(max(sizes))
    ]
    exploded = tokenized.select(
        "key", F.posexplode(F.arrays_zip(*shifted)).alias("position", "run")
    )
    hashes = [
        F.xxhash64(F.lit(size), *[f"run.word_{n}" for n in range(size)])
        for size in sorted(sizes)
    ]
    return exploded.select("key", "position", F.explode(F.array(*hashes)).alias("gram"))


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` word offsets for each diagonal that is the peak of a band with enough votes."""
    with_diagonal = hits.withColumn("diagonal", F.col("position") - F.col("offset"))
    # Duplicate texts share a key, so count distinct template offsets as votes.
    diagonals = with_diagonal.groupBy(
        "key", "template", "size", "max_edits", "min_votes", "diagonal"
    ).agg(
        F.size(F.collect_set("offset")).alias("votes"),
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
    )
    shift = F.explode(F.sequence(-F.col("max_edits"), "max_edits"))
    bands = diagonals.withColumn("shift", shift).withColumn(
        "centre", F.col("diagonal") + F.col("shift")
    )
    distance = F.abs("shift")
    merged = bands.groupBy("key", "template", "size", "min_votes", "centre").agg(
        F.sum("votes").alias("votes"),
        F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("peak"),
        F.min_by("diagonal", F.struct("first", distance, "diagonal")).alias("start"),
        F.min_by("diagonal", F.struct(-F.col("last"), distance, "diagonal")).alias(
            "final"
        ),
    )
    peaks = merged.filter("centre = peak AND votes >= min_votes")
    return peaks.select(
        "key",
        "template",
        F.expr("greatest(start, 0) AS start"),
        F.expr("final + size AS end"),
    )


def _verify_candidate(span: Column, template: Column) -> Column:
    """Return a candidate span as a match with a ``score``, or null if its edit distance exceeds ``max_edits``."""
    words = F.col("words")
    size = F.length(template["spelling"])
    end = F.least(span["end"], F.size(words))

    def encode_word(position: Column) -> Column:
        return F.coalesce(
            F.try_element_at(
                template["alphabet"], _ascii_lower(F.get(words, position))
            ),
            F.lit(" "),
        )

    encoded = F.array_join(
        F.transform(F.sequence(span["start"], end - 1), encode_word), ""
    )
    edits = F.levenshtein(encoded, template["spelling"])
    fields = [span["start"], end - span["start"], span["template"], template["label"]]
    return bind(
        edits,
        lambda n: F.when(
            n <= template["max_edits"],
            F.struct(*fields, 1 - n / size).cast(_MATCH_SCHEMA),
        ),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words`` and license ``matches``, sorted by start position.

    A match has a zero-based ``start`` and a ``length``, both in words, the ``template`` index, the
    ``label``, and a ``score`` of 1 minus the edits per template word. Words are sequences of ASCII
    letters, digits and non-ASCII characters, and matching ignores ASCII case. Matches may overlap.
    Only the hits are shuffled, plus the texts if the candidates are too large to broadcast.

    Null or empty text has no words or matches, and texts are never truncated. Each input row produces
    one output row, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    metadata, template_ngrams, sizes = _build_template_tables(
        docs.sparkSession, templates, k
    )
    df = docs.select(F.col(id_column).alias("id"), text_or_empty(text).alias("text"))
    texts = df.withColumn(
        "key",
        F.struct(
            F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size")
        ),
    )
    hits = _hash_ngrams(texts, sizes).join(broadcast_if_small(template_ngrams), "gram")
    spans = F.collect_set(F.struct("start", "end", "template")).alias("spans")
    candidates = broadcast_if_small(
        _find_candidate_spans(hits).groupBy("key").agg(spans)
    )
    joined = evaluate_once(
        texts.join(candidates, "key", "left"), "words", _words(F.col("text"))
    )
    verified = F.transform(
        "spans", lambda span: _verify_candidate(span, metadata[span["template"]])
    )
    matches = F.coalesce(F.sort_array(F.array_compact(verified)), F.array())
    return joined.select("id", F.size("words").cast("bigint"), matches).toDF(
        id_column, "n_words", "matches"
    )
