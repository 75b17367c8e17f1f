"""Removal of passages that the corpus holds more than once.

A passage is a window of ``size`` consecutive words of one document. Hashing and
matching every window would move the whole corpus, so windows first meet through
anchors: shorter runs of words, taken only at positions whose remainder lies in a
difference cover. For any two positions some common shift brings both onto the
cover, so two equal windows always share an anchor at the same place in each. Only
windows around a repeated anchor are then compared in full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.exchange import meet, pack, range_of, ranges_for, send, sent_schema, text_size, unpack
from eventlens.llm.words import SPACE, Words, mix, span_hashes, split_words, text_bytes, text_slices, windows
from eventlens.session import materialize

#: Residues modulo 21 whose differences give every residue.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
BYTES_PER_WORD = 5


def cover_for(size: int) -> tuple[int, tuple[int, ...]]:
    """Period and cover for windows of ``size`` words; short windows anchor everywhere."""
    return (PERIOD, COVER) if size >= PERIOD + 4 else (1, (0,))


def _positions(words: Words) -> np.ndarray:
    return np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], words.counts)


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    period, cover = cover_for(size)
    starts, hashes = windows(words, size - period + 1)
    on_cover = np.isin(_positions(words)[starts] % period, cover)
    return starts[on_cover], hashes[on_cover]


def _candidates(words: Words, anchors: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that contain a repeated anchor as one of their first ``period`` runs."""
    period, _ = cover_for(size)
    document = np.searchsorted(words.bounds, anchors, "right") - 1
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, np.maximum(anchors - period + 1, words.bounds[document]), 1)
    np.add.at(change, anchors + 1, -1)
    at = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    owner = np.searchsorted(words.bounds, at, "right") - 1
    at = at[at + size <= words.bounds[owner + 1]]
    return at, span_hashes(words.hashes, at, at + size)


def _known(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Word indexes named by the ``found`` column, which holds packed positions for each text."""
    found = batch.column("found").to_pylist()
    parts = [np.frombuffer(x, np.int32) + words.bounds[i] for i, x in enumerate(found) if x]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.int64)


def _repeated(documents: DataFrame, find, ranges: int, purpose: str) -> DataFrame:
    """Per document, the positions of those runs that ``find`` names and that occur twice.

    Positions return through blocks of documents, as packed as they came.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            starts, hashes = find(batch, words)
            document = np.searchsorted(words.bounds, starts, "right") - 1
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield from send(hashes, ranges, documents=ids[document], positions=(starts - words.bounds[document]).astype(np.int32))

    rows = documents.mapInArrow(sent, sent_schema("documents", "positions"))
    types = {"keys": np.uint64, "documents": np.int64, "positions": np.int32}

    def by_block(entries: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pack(range_of(mix(entries["documents"].astype(np.uint64)), ranges), "block", {k: entries[k] for k in ("documents", "positions")})

    def by_document(block: pa.Table) -> pa.Table:
        found = pack(unpack(block.column("documents"), np.int64), "doc_id", {"found": unpack(block.column("positions"), np.int32)})
        return pa.Table.from_batches([found])

    found = meet(rows, types, by_block, "block int, documents binary, positions binary")
    return materialize(found.groupBy("block").applyInArrow(by_document, "doc_id long, found binary"), purpose)


def _strip(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    words = split_words(batch.column("text"))
    data, _ = text_bytes(batch.column("text"))
    repeated = _known(batch, words)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    change[repeated] += 1
    np.add.at(change, repeated + size, -1)
    kept = np.cumsum(change[:-1]) == 0

    # The kept words and one space after each, except after a text's last one.
    totals = np.concatenate([[0], np.cumsum(kept)])
    follows = totals[np.repeat(words.bounds[1:], words.counts)] > totals[1:]
    marks = np.zeros(len(data) + 1, np.int8)
    marks[words.starts[kept]] += 1
    marks[words.ends[kept]] -= 1
    taken = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    taken[words.ends[kept & follows]] = True
    text = np.where(SPACE[data], np.uint8(0x20), data)[taken]
    lengths = np.concatenate([[0], np.cumsum(taken)])
    _, offsets = text_bytes(batch.column("text"))
    texts = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(lengths[offsets]), pa.py_buffer(text)])
    removed = words.counts - np.diff(totals[words.bounds])
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts), pa.array(removed), texts.cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(documents: DataFrame, size: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every word that a repeated window of ``size`` words covers.

    A window is repeated if its words also start anywhere else, in another document
    or the same one; all its occurrences go. Windows are judged on the texts as
    given. Returns ``doc_id, n_words, n_removed, kept_text``, one row per input row;
    kept words are joined by one space. A null text counts as empty, and a text of
    fewer than ``size`` words keeps them all. ``doc_id`` must be unique;
    rows without one are left out. Other columns are ignored.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    period, cover = cover_for(size)
    words = text_size(documents, "text") / BYTES_PER_WORD
    anchors = _repeated(documents, lambda batch, words: _anchors(words, size), ranges_for(words * len(cover) / period), "anchors")
    near = documents.join(anchors, "doc_id")
    found = _repeated(near, lambda batch, words: _candidates(words, _known(batch, words), size), ranges_for(words / 4), "passages")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield _strip(batch, size)

    marked = documents.join(found, "doc_id", "left")
    return marked.mapInArrow(strip, "doc_id long, n_words long, n_removed long, kept_text string")
