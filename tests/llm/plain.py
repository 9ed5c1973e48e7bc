"""Pure-Python reference implementations shared by several tests."""

import re
from collections.abc import Iterable


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def min_id_per_component(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component. Edges are pairs of row indices."""
    components = [{i} for i in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for member in components[right]:
                components[member] = components[left]
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
