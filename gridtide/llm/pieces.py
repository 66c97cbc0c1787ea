"""Cut texts where no token can reach across, and number the distinct pieces.

Both kinds of tokenizers used here start a new token at a space that follows another character. What a
piece between two such places turns into doesn't depend on its surroundings. A worker therefore looks at
each distinct piece once, and a text becomes a row of piece numbers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np

KEPT_PIECES = 400_000
_ODD_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r"(?<=\S)(?= )")


def cut(text: str) -> list[str]:
    """What stands before the first cut, then every later piece without the space it begins with."""
    if not _ODD_SPACE.search(text):
        return text.split(" ")
    first, *rest = _CUT.split(text)
    return [first, *(piece[1:] for piece in rest)]


def can_be_joined(piece: str) -> bool:
    """Whether a piece stays apart from its neighbours when pieces are strung together with spaces."""
    return bool(piece) and not piece[0].isspace() and not piece[-1].isspace()


class PieceNumbers:
    """Numbers for pieces in the order in which they were first seen."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.places: defaultdict[str, int] = defaultdict(count().__next__)
        self.known = 0

    def number(self, pieces: Sequence[str]) -> np.ndarray:
        return np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))

    def new(self) -> list[str]:
        """The pieces numbered since the last call."""
        found = list(islice(self.places, self.known, None))
        self.known = len(self.places)
        return found


def gather(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows ``chosen`` of a ragged table, strung together, and the size of each.

    Row ``k`` of the table is ``values[starts[k]:starts[k + 1]]``.
    """
    begin = starts[chosen]
    sizes = starts[chosen + 1] - begin
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(begin - ends + sizes, sizes)], sizes


def bundles(pieces: list[str], most: int = 1 << 16) -> Iterator[list[str]]:
    """Consecutive pieces of about ``most`` characters together."""
    bundle, size = [], 0
    for piece in pieces:
        bundle.append(piece)
        size += len(piece) + 1
        if size >= most:
            yield bundle
            bundle, size = [], 0
    if bundle:
        yield bundle
