"""Pre-tokens of byte-level vocabularies, found once per distinct stretch of text."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import regex

#: The split pattern of the byte-level vocabularies; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_pretokens = regex.compile(PATTERN)
_stretches = re.compile(r"(?<=[^\s\x1c-\x1f])(?= [^\s\x1c-\x1f])")
_wide = re.compile(r"[\s\x1c-\x1f]{2}")


def stretches(text: str) -> list[str]:
    """Cut a text before every single space between two visible characters.

    A match of the pattern never crosses such a place, so the pieces can be split
    separately, and a piece that occurs often only once.
    """
    if _wide.search(text):
        return _stretches.split(text)
    first, *rest = text.split(" ")
    pieces = [" " + x for x in rest]
    if first:
        pieces.insert(0, first)
    return pieces


def split_pretokens(text: str) -> list[str]:
    return _pretokens.findall(text)


def factorize(items: Iterable[str]) -> tuple[np.ndarray, list[str]]:
    """The number of each item, and the distinct items in order of their numbers."""
    index: dict[str, int] = {}
    numbers = np.fromiter((index.setdefault(x, len(index)) for x in items), np.int64)
    return numbers, list(index)


def take_ragged(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the slices ``values[offsets[r]:offsets[r + 1]]`` of these rows; also their new offsets."""
    lengths = (offsets[1:] - offsets[:-1])[rows]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(ends[-1]) + np.repeat(offsets[rows] - ends[:-1], lengths)], ends
