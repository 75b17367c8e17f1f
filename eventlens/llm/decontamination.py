"""Benchmark passages in training texts, found even where single words were replaced.

Fixed masks lay over ten words at a time and ignore some of the positions. A training
window and a benchmark window with equal words at the other positions hash alike. Each
hit puts the passage and the text side by side, and the words that agree are counted
along the whole overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import Words, mix, split_words, text_slices

#: 1 marks a position that counts. A replaced word, and most pairs of them, leave some mask whole.
MASKS = ("1111100000", "0000011111", "1100110010", "0011001101", "1010101011")
SPAN = len(MASKS[0])
#: From this many words on, the masks find a passage with a fifth of its words replaced.
#: Shorter ones get a mask for each set of words that may differ.
SHORT = 12
#: Benchmark text handled in one pass over the documents; a larger benchmark takes more passes.
BLOCK_BYTES = 8 << 20
_FACTORS = np.random.default_rng(8).integers(1, 2**62, SHORT, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def seeds(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each window under a mask."""
    at = np.arange(len(words.hashes))
    starts = at[at + len(mask) <= np.repeat(words.bounds[1:], words.counts)]
    sums = np.full(len(starts), np.uint64(int(mask, 2)))
    for i, bit in enumerate(mask):
        if bit == "1":
            sums += words.hashes[starts + i] * _FACTORS[i]
    return starts, mix(sums)


class Benchmark:
    """A block of benchmark passages with the sorted hashes of its seeds."""

    def __init__(self, ids: list[int], texts: list[str | None], percent: int) -> None:
        self.ids = np.array(ids, np.int64)
        self.words = split_words(pa.array(texts, pa.string()), fold_case=True)
        shorter = sorted({int(n) for n in self.words.counts if 0 < n < SHORT})
        replaced = [(n, gone) for n in shorter for gone in combinations(range(n), n * (100 - percent) // 100)]
        whole_masks = ["".join("01"[i not in gone] for i in range(n)) for n, gone in replaced]
        self.tables = []
        for k, mask in enumerate((*MASKS, *whole_masks)):
            starts, hashes = seeds(self.words, mask)
            if k >= len(MASKS):
                whole = self.words.counts[np.searchsorted(self.words.bounds, starts, "right") - 1] == len(mask)
                starts, hashes = starts[whole], hashes[whole]
            order = np.argsort(hashes, kind="stable")
            self.tables.append((mask, hashes[order], starts[order]))

    def hits(self, words: Words) -> np.ndarray:
        """Distinct (text, passage, shift) of all seeds in common."""
        found = [np.zeros((0, 3), np.int64)]
        for mask, table, places in self.tables:
            starts, hashes = seeds(words, mask)
            low = np.searchsorted(table, hashes, "left")
            some = np.flatnonzero((low < len(table)) & (table[np.minimum(low, len(table) - 1)] == hashes)) if len(table) else low[:0]
            counts = np.searchsorted(table, hashes[some], "right") - low[some]
            at = np.repeat(starts[some], counts)
            place = places[np.arange(counts.sum()) + np.repeat(low[some] - np.cumsum(counts) + counts, counts)]
            text = np.searchsorted(words.bounds, at, "right") - 1
            item = np.searchsorted(self.words.bounds, place, "right") - 1
            found.append(np.stack([text, item, (at - words.bounds[text]) - (place - self.words.bounds[item])], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, words: Words, window: int, percent: int) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, passage, first word, agreeing words, passage words) of each verified overlap."""
        for text, item, shift in self.hits(words).tolist():
            passage = self.words.hashes[self.words.bounds[item] : self.words.bounds[item + 1]]
            own = words.hashes[words.bounds[text] : words.bounds[text + 1]]
            first, last = max(0, -shift), min(len(passage), len(own) - shift)
            equal = np.concatenate([[0], np.cumsum(passage[first:last] == own[first + shift : last + shift])])
            need = min(window, len(passage))
            if last - first >= need and (equal[need:] - equal[:-need]).max() * 100 >= need * percent:
                yield text, item, first + shift, int(equal[-1]), len(passage)


def find_benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 80, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark passage or a stretch of one.

    A stretch counts if, in some ``window`` consecutive words of the passage (all, if it
    has fewer), at least ``percent`` of the words stand at the same places in the
    document; case (A-Z) is ignored. Returns one row per document and passage:
    ``doc_id, item_id, first_word, matched_words, item_words`` for the place with the
    most agreeing words. Null and empty texts on either side match nothing, and rows of
    either table that repeat an id count as one.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).where("text is not null and item_id is not null")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))

    def matches(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        own = documents.sparkSession.sparkContext.broadcast(Benchmark([x.item_id for x in rows], [x.text for x in rows], percent))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                ids = batch.column("doc_id").to_pylist()
                found = [(ids[t], int(own.value.ids[i]), *rest) for t, i, *rest in own.value.overlaps(split_words(batch.column("text"), fold_case=True), window, percent)]
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(5)], names=["doc_id", "item_id", "first_word", "matched_words", "item_words"])

        return documents.mapInArrow(find, "doc_id long, item_id long, first_word long, matched_words long, item_words long")

    found = reduce(DataFrame.union, map(matches, range(blocks)))
    best = F.max(F.struct("matched_words", (-F.col("first_word")).alias("nearest"), "item_words"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", (-F.col("best.nearest")).alias("first_word"), "best.matched_words", "best.item_words")
