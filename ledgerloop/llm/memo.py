"""Work on distinct pieces of text once per Python worker instead of once per occurrence.

A few hundred thousand distinct words make up almost all of a corpus, so a per-word result kept in
a bounded table replaces most of the calls of a slow function. The table only saves time: a piece
that isn't in it is computed, and results are the same for any limit.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import Any


class Memo:
    """Maps pieces to ``compute(pieces, fresh)``, never None; starts anew when more than ``limit`` are known."""

    def __init__(self, compute: Callable[[list[str], bool], Sequence[Any]], limit: int = 400_000):
        self.compute, self.limit, self.known = compute, limit, {}

    def __call__(self, pieces: list[str]) -> list[Any]:
        known = self.known
        found = list(map(known.get, pieces))
        holes = [i for i, value in enumerate(found) if value is None]
        if holes:
            missing = {pieces[i] for i in holes}
            fresh = not known or len(known) + len(missing) > self.limit
            if fresh:
                known.clear()
                missing, holes = set(pieces), range(len(pieces))
            order = list(missing)
            known.update(zip(order, self.compute(order, fresh), strict=True))
            for i in holes:
                found[i] = known[pieces[i]]
        return found

    def each(self, groups: list[list[str]]) -> Iterator[list[Any]]:
        """The values of each group of pieces; those unknown in any are computed together."""
        found, at = self([p for group in groups for p in group]), 0
        for group in groups:
            yield found[at : (at := at + len(group))]


_held: tuple[Hashable, Any] | None = None


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object that ``make`` makes for this key. A Python worker keeps one at a time: the tables of an earlier job make room."""
    global _held
    if _held is None or _held[0] != key:
        _held = None
        _held = key, make()
    return _held[1]


def slices(texts: Sequence[str], chars: int = 400_000) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts with about so many characters each (a long text stays whole)."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
