"""Similarity joins for vectors and sets that avoid an all-pairs comparison.

Inputs have a unique ``id`` and a ``value``. A self-join returns each pair once, with ``id_a < id_b``.
With two inputs, ``id_a`` comes from the left and ``id_b`` from the right. The ``distance``
of a pair is always exact.
"""

from gaugeworks.operators.similarity.index import SignatureIndex
from gaugeworks.operators.similarity.sets import (
    MinHashing,
    jaccard_neighbors,
    minhash_join,
)
from gaugeworks.operators.similarity.vectors import (
    GridHashing,
    euclidean_lsh_join,
    euclidean_neighbors,
    pairwise_affinity,
    radius_join,
)

__all__ = [
    "GridHashing",
    "MinHashing",
    "SignatureIndex",
    "euclidean_lsh_join",
    "euclidean_neighbors",
    "jaccard_neighbors",
    "minhash_join",
    "pairwise_affinity",
    "radius_join",
]
