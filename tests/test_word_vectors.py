"""Check blockwise and sharded word vector computations against an in-memory co-occurrence reference."""

import math
import random
from collections import Counter

import numpy as np

from gaugeworks.learning import cooccurrence, word_vectors
from gaugeworks.learning.word_vectors import (
    SKETCH_WIDTH,
    WordVectors,
    count_words,
    learn_word_vectors,
)
from tests.comparison import assert_rows_equal, physical_plan


def test_blockwise_vectors_match_reference_cosine_similarities(frame, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TERMS_PER_BLOCK", 200)
    words = [f"w{n}" for n in range(300)]
    weights = [1 / n for n in range(1, 301)]
    rng = random.Random(0)
    docs = [rng.choices(words, weights, k=n % 40) for n in range(200)] + [
        ["echo"] * 9,
        *[["lone"]] * 5,
    ]
    df = frame("id int, text string", *enumerate(map(" ".join, docs)), (-1, None))
    vocab_df = count_words(df)
    vocab = {
        row.word: row
        for row in vocab_df.selectExpr("*", "xxhash64(word) AS key").collect()
    }
    pair_counts = Counter(
        tuple(sorted(pair))
        for doc in docs
        for offset in (1, 2)
        for pair in zip(doc, doc[offset:])
    )
    n_tokens = sum(row.n for row in vocab.values())
    sketches = {word: np.zeros(SKETCH_WIDTH) for word in vocab}
    for (a, b), count in pair_counts.items():
        if a in vocab and b in vocab:
            ppmi = max(0, math.log(count * n_tokens / (vocab[a].n * vocab[b].n * 4)))
            for word, context in ((a, b), (b, a)):
                sketches[word][vocab[context].key % SKETCH_WIDTH] += math.copysign(
                    ppmi, vocab[context].key
                )
    actual = dict(learn_word_vectors(df, vocab_df, size=SKETCH_WIDTH).words.collect())
    vectors, expected = (
        np.array([embeddings[word] for word in vocab])
        for embeddings in (actual, sketches)
    )
    expected /= np.linalg.norm(expected, axis=1, keepdims=True).clip(1e-9)
    np.testing.assert_allclose(vectors @ vectors.T, expected @ expected.T, atol=1e-9)


def test_averages_word_vectors_without_exploding_tokens(frame, monkeypatch):
    model = WordVectors(
        frame(
            "word string, vector array<double>",
            *[(f"w{n}", [n + 0.5, -1.0]) for n in range(40)],
        )
    )
    docs_df = frame(
        "id string, text string",
        ("a", "w1 W1 w7 new"),
        ("b", ""),
        ("c", None),
        (None, "w3"),
        (None, " "),
    )
    assert "Generate" not in physical_plan(model.text_means(docs_df))
    monkeypatch.setattr(word_vectors, "SHARD_BYTES", 50)
    expected = [
        ("a", [2.625, -0.75]),
        ("b", [0.0, 0.0]),
        ("c", [0.0, 0.0]),
        (None, [1.75, -0.5]),
    ]
    assert_rows_equal(model.text_means(docs_df.coalesce(1)), expected)
