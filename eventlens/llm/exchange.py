"""Meeting of equal 64-bit keys from the whole corpus, at a few bytes a key.

A corpus has far more word windows than documents, so keys don't travel as one
row each. A task sorts the keys of a batch into ranges and sends one row per
range, with the keys and what belongs to them packed as binary columns; the task
that receives a range sorts its keys once. The number of ranges follows the size
of the corpus, so that a range stays bounded. A key that is frequent within a
batch is sent once for that batch, so a hot key costs a row's worth per batch,
not per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.words import release_memory
from eventlens.session import materialize, remove_own_path, scratch_path

#: Keys that one range should hold, about.
RANGE_KEYS = 500_000
#: Document ids (8 bytes each) that a join may broadcast.
BROADCAST_IDS = 2_000_000
#: Spark setting: delete a query's shuffle files when it ends, not some time after nothing refers to them.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """Tables between the steps of one run, which removes them once they are used."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.paths = spark, {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        self.paths[name] = scratch_path(self.spark, name)
        before = self.spark.conf.get(CLEAN_SHUFFLES, "false")
        self.spark.conf.set(CLEAN_SHUFFLES, "true")
        try:
            rows.write.mode("error").option("compression", "zstd").parquet(self.paths[name])
        finally:
            self.spark.conf.set(CLEAN_SHUFFLES, before)
        return self.spark.read.parquet(self.paths[name])

    def remove(self, *names: str) -> None:
        for name in names:
            remove_own_path(self.spark, self.paths.pop(name))


def text_size(documents: DataFrame, text: str) -> int:
    """Bytes of text in the whole table."""
    return documents.agg(F.sum(F.octet_length(text))).first()[0] or 0


def ranges_for(keys: float) -> int:
    return max(1, math.ceil(keys / RANGE_KEYS))


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)


def pack(groups: np.ndarray, name: str, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per distinct group, with its entries of each column as binary."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    cuts = np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]]) if len(groups) else np.zeros(1, np.int64)
    arrays = [pa.array(groups[cuts[:-1]])]
    for values in columns.values():
        offsets = pa.py_buffer((cuts * values.dtype.itemsize).astype(np.int32))
        arrays.append(pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values[order]))]))
    return pa.RecordBatch.from_arrays(arrays, names=[name, *columns])


def unpack(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """All entries of a packed column, in row order."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = [np.frombuffer(b"".join(chunk.to_pylist()), dtype) for chunk in chunks]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and which keys in that order occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[1:] |= same
    twice[:-1] |= same
    return order, twice


def send(keys: np.ndarray, ranges: int, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for :func:`meet`: keys that repeat within the batch are settled here.

    Of such keys one entry travels on to tell other batches; the rest only pass
    through, in ranges below zero that need no sorting.
    """
    order, twice = repeats(keys)
    first = np.ones(len(keys), bool)
    first[1:] = keys[order][1:] != keys[order][:-1]
    columns = {"keys": keys[order], "twice": twice} | {k: v[order] for k, v in columns.items()}
    where = range_of(columns["keys"], ranges)
    yield pack(np.where(first, where, -1 - where), "range", columns)


def meet(sent: DataFrame, types: dict[str, type], answer: Callable[[dict[str, np.ndarray]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``answer`` gets, for each range, the entries whose key occurs twice or more in the corpus."""

    def settle(table: pa.Table) -> pa.Table:
        release_memory()
        entries = {name: unpack(table.column(name), dtype) for name, dtype in types.items()}
        live = unpack(table.column("twice"), bool)
        if table.column("range")[0].as_py() >= 0:
            order, twice = repeats(entries["keys"])
            live = live.copy()
            live[order[twice]] = True
        return pa.Table.from_batches(answer({name: values[live] for name, values in entries.items()}))

    return sent.groupBy("range").applyInArrow(settle, schema)


def sent_schema(*columns: str) -> str:
    return "range int, keys binary, twice binary" + "".join(f", {name} binary" for name in columns)


def id_list(ids: DataFrame) -> DataFrame:
    """Distinct ids to join with, staged, and broadcast if their measured number is small.

    Beyond ``BROADCAST_IDS`` Spark joins by a shuffle, which gives the same rows.
    """
    ids = materialize(ids.distinct(), "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't listed; one without an id stays."""
    return documents.join(id_list(ids.select("doc_id")), "doc_id", "left_anti").select(documents.columns)
