"""Exact duplicates of whole texts, found through recipes of their chunks.

A text is cut where its own bytes say so, and the ordered list of its chunks' digests is
its recipe. Equal texts have equal recipes, so grouping the short recipes finds all
groups of copies; long texts don't move for that. Only texts that share a recipe give
their chunks to a check that no digest stands for two different contents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.llm.exchange import id_list
from eventlens.llm.words import text_bytes, text_slices
from eventlens.session import materialize

#: A chunk ends where the hash of its last WINDOW bytes has BOUNDARY_BITS zero bits: about 2 KB apart.
WINDOW, BOUNDARY_BITS = 16, 11
#: Longest chunk, for texts whose bytes give no boundary.
LONGEST = 1 << 16
_TABLE = np.random.default_rng(4).integers(1, 2**32, 256, dtype=np.uint32)


def chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunk boundaries over all texts, and the first chunk of each text.

    Boundaries depend on the text alone, not on its neighbours in the batch.
    """
    rolled, factor, step = _TABLE[data], 0x9E3779B1, 1
    while step < WINDOW:
        longer = rolled.copy()
        longer[step:] += rolled[:-step] * np.uint32(factor)
        rolled, factor, step = longer, factor * factor % 2**32, step * 2
    cuts = np.flatnonzero(rolled >> np.uint32(32 - BOUNDARY_BITS) == 0) + 1
    begins = offsets[np.searchsorted(offsets, cuts, "left") - 1]
    cuts = np.union1d(cuts[cuts - begins >= WINDOW], offsets)
    long = np.flatnonzero(np.diff(cuts) > LONGEST)
    more = [np.arange(cuts[i] + LONGEST, cuts[i + 1], LONGEST) for i in long]
    cuts = np.union1d(cuts, np.concatenate(more)) if more else cuts
    return cuts, np.searchsorted(cuts, offsets)


def _chunks(batch: pa.RecordBatch, salt: bytes) -> Iterator[tuple[object, list[tuple[bytes, bytes]]]]:
    """The id of each text, and the digest and content of its chunks in order."""
    data, offsets = text_bytes(batch.column("text"))
    cuts, firsts = chunk_offsets(data, offsets)
    raw = memoryview(data)
    for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
        parts = [bytes(raw[a:b]) for a, b in zip(cuts[firsts[i] : firsts[i + 1]], cuts[firsts[i] + 1 : firsts[i + 1] + 1], strict=True)]
        yield doc_id, [(hashlib.blake2b(x, digest_size=16, salt=salt).digest(), x) for x in parts]


def _recipes(documents: DataFrame, salt: bytes) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            recipes = [b"".join(digest for digest, _ in chunks) for _, chunks in _chunks(batch, salt)]
            others = [batch.column(name) for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*others, pa.array(recipes, pa.binary())], names=[*(x for x in batch.schema.names if x != "text"), "recipe"])

    return documents.mapInArrow(read, StructType([*documents.drop("text").schema.fields]).add("recipe", "binary"))


def _ambiguous(documents: DataFrame, salt: bytes) -> bool:
    """Whether some digest stands for two contents among these texts' chunks."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = list({x for _, chunks in _chunks(batch, salt) for x in chunks})
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)], names=["digest", "content"])

    contents = documents.select("doc_id", "text").mapInArrow(read, "digest binary, content binary").distinct()
    return not contents.groupBy("digest").count().where("count > 1").isEmpty()


def find_exact_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Group identical texts; of each group the row with the largest ``doc_id`` stays.

    Returns ``doc_id, keep_id, group_size, kept`` for every input row, and the columns
    named in ``carry`` as they came. A null text equals an empty one. Rows that repeat
    both text and ``doc_id`` count as several, and all of them stay if one does.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), *carry, F.coalesce(F.col(text), F.lit("")).alias("text"))
    attempt = 0
    while True:
        salt = attempt.to_bytes(8, "little")
        recipes = materialize(_recipes(documents, salt), "recipes")
        groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        groups = materialize(groups.where("group_size > 1"), "copies")
        copies = id_list(recipes.join(groups, "recipe", "left_semi").select("doc_id"))
        if not _ambiguous(documents.join(copies, "doc_id", "left_semi"), salt):
            break
        attempt += 1  # other digests for all
    found = recipes.join(groups, "recipe", "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), F.coalesce(F.col("doc_id") == keep, F.lit(True)).alias("kept"), *carry)
