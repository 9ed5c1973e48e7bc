"""Small test corpora. All texts are synthetic."""

import random

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "an be ci do eu fa gé hi jo kü la mo ñe or pi qua re s".split()

# Covers null and blank texts, every kind of whitespace, non-ASCII casing and repetition.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  words\n\n",
    "ÉCOLE École école İstanbul KELVIN K ΟΔΟΣ straße",
    "no break wide\x1cseparator\x85next line nul\x00byte",
    "it's they'll I'M 12345 3.14 é ́x 漢字かな。次の文 😀😀 <|endoftext|> end.",
    "same line\nsame line\r\nsame line\n \n \nother",
    "a " * 700,
    "z" * 3000,
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0] for word in words
    ).strip()


def edited(text: str, seed: object, n_edits: int = 1) -> str:
    """Return the text after ``n_edits`` random word substitutions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    texts: list[str | None],
    first_id: int = 0,
    lang: str | None = "en",
    source: str | None = "a",
) -> list:
    """Build ``DOCUMENT_SCHEMA`` rows with sequential IDs."""
    return [
        (doc_id, text, lang, source, text and len(text) or 0)
        for doc_id, text in enumerate(texts, first_id)
    ]


def edge_case_documents() -> list[tuple]:
    """Build rows with the edge-case texts, a very long text, nulls in every column, and a duplicate row and ID."""
    duplicate_row = (-5, generate_text("twice", 90), "en", "a", 0)
    return [
        *documents([*EDGE_CASE_TEXTS, generate_text("long", 40_000)], first_id=2**40),
        duplicate_row,
        duplicate_row,
        (-5, generate_text("same id", 80), None, "a", None),
        (None, generate_text("no id", 70), "en", None, 0),
        (None, None, None, None, None),
    ]
