"""Words of many texts at once, as numpy arrays of hashes.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``.
Every word and every window of words gets a 64-bit hash, computed for a whole
Arrow batch with a few array operations.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; bounds the working memory of a task.
SLICE_BYTES = 2 << 20
PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
#: A factor for each place in a word; grows with the longest word met.
_places = np.ones(0, np.uint64)

#: Part of the GNU C library; elsewhere freed memory is left to the allocator.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Return freed memory to the system; Python workers live on and serve later stages."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


@dataclass
class Words:
    """Words of several texts, in order; text ``i`` has words ``bounds[i]:bounds[i+1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[s:e]`` for each span; equal sequences get equal hashes.

    A polynomial in an odd base, so one running sum serves every span: the
    difference of two sums is divided by the power at which the span begins.
    Meant for runs of a few hundred word hashes at most: longer sequences of only two
    values can be arranged so that different ones agree.
    """
    n = len(values)
    if len(_powers["up"]) <= n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(n + 1, PIECE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers["up"][:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers["down"][starts])


def _word_hashes(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of each word, given the values of all words' bytes in a row.

    Each place in a word has an unrelated factor of its own, so no arrangement of the
    bytes makes different words agree.
    """
    global _places
    if len(_places) < lengths.max():
        _places = mix(np.arange(1, 2 * int(lengths.max()) + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    return mix(np.add.reduceat(letters * _places[place], begins))


def runs(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every unbroken run of marked bytes that lies within one text."""
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    first[heads], last[tails] = solid[heads], solid[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of every text; ``fold_case`` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    solid = ~SPACE[data]
    starts, ends = runs(solid, offsets)

    table, hashes, done = _FOLDED if fold_case else _BYTES, [], 0
    while done < len(starts):  # pieces of about PIECE_BYTES, cut between words
        stop = max(done + 1, int(np.searchsorted(ends, starts[done] + PIECE_BYTES, "right")))
        piece = slice(starts[done], ends[stop - 1])
        hashes.append(_word_hashes(table[data[piece][solid[piece]]], ends[done:stop] - starts[done:stop]))
        done = stop
    joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return Words(joined, starts, ends, np.searchsorted(starts, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` words that lies within one text."""
    at = np.arange(len(words.hashes))
    starts = at[at + size <= np.repeat(words.bounds[1:], words.counts)]
    return starts, span_hashes(words.hashes, starts, starts + size)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        sums, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = sums[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sums, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        release_memory()
