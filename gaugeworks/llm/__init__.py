"""Training data preparation for language models: filtering, deduplication, scoring, tokenisation and archiving.

Each module defines one DataFrame operator, and ``queries`` applies them to the tables. Nothing
else in the library depends on this package.
"""
