"""Byte-level BPE encoding and decoding of whole texts.

The distinct pre-tokens of a batch are encoded together. Those of similar length form
a padded matrix with one row each. In every round each row merges its leftmost pair of
lowest rank; ranks come from a hash table of pairs, and the row closes up behind the
merge. Rows without a pair left leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.llm.pretokens import factorize, split_pretokens, stretches, take_ragged
from eventlens.llm.words import mix, text_slices

#: Widths of the matrices; a longer pre-token is merged alone with a heap.
WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128)
#: Bytes of text encoded at a time.
TEXT_BYTES = 1 << 20
NO_PAIR = np.int32(2**31 - 1)
_TABLE_BITS = 21
_EMPTY = np.uint64(2**64 - 1)


class Vocabulary:
    """Tokens by rank, with a hash table of the pairs that merge."""

    def __init__(self, ranks_file: bytes) -> None:
        lines = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        pieces = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            pieces[rank] = token
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_offsets = np.concatenate([[0], np.cumsum([len(x) for x in pieces])])
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self._build_pairs()

    def _build_pairs(self) -> None:
        get, lefts, rights, merged = self.ranks.get, [], [], []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = get(token[:cut]), get(token[cut:])
                if left is not None and right is not None:
                    lefts.append(left), rights.append(right), merged.append(rank)
        keys = (np.array(lefts, np.uint64) << np.uint64(32)) | np.array(rights, np.uint64)
        self.keys = np.full(1 << _TABLE_BITS, _EMPTY)
        self.values = np.full(1 << _TABLE_BITS, NO_PAIR)
        slots, values = self._slots(keys), np.array(merged, np.int32)
        while len(keys):  # of the keys that want a free slot, one gets it; the others try the next
            free = np.flatnonzero(self.keys[slots] == _EMPTY)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) % len(self.keys)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes, or NO_PAIR; negative ids are padding."""
        found = np.full(left.shape, NO_PAIR)
        at = np.flatnonzero((left >= 0) & (right >= 0))
        keys = (left.ravel()[at].astype(np.uint64) << np.uint64(32)) | right.ravel()[at].astype(np.uint64)
        slots = self._slots(keys)
        while len(at):
            there = self.keys[slots]
            hit = there == keys
            found.ravel()[at[hit]] = self.values[slots[hit]]
            rest = ~hit & (there != _EMPTY)
            at, keys, slots = at[rest], keys[rest], (slots[rest] + 1) % len(self.keys)
        return found

    def merge_matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Merge every row as far as it goes; rows are padded with -1 at the end."""
        done = np.full(tokens.shape, np.int32(-1))
        rows, columns = np.arange(len(tokens)), np.arange(tokens.shape[1])
        ranks = np.full(tokens.shape, NO_PAIR)
        ranks[:, :-1] = self.pair_ranks(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), best]
            merging = lowest != NO_PAIR
            if not merging.all():
                done[rows[~merging]] = tokens[~merging]
                rows, tokens, ranks, best, lowest = rows[merging], tokens[merging], ranks[merging], best[merging], lowest[merging]
            if not len(rows):
                break
            each = np.arange(len(rows))
            source = np.minimum(columns + (columns > best[:, None]), len(columns) - 1)
            tokens, ranks = np.take_along_axis(tokens, source, 1), np.take_along_axis(ranks, source, 1)
            tokens[:, -1], ranks[:, -1] = -1, NO_PAIR
            tokens[each, best] = lowest
            after = np.minimum(best + 1, len(columns) - 1)
            ranks[each, best] = self.pair_ranks(tokens[each, best], np.where(after > best, tokens[each, after], -1))
            inner = each[best > 0]
            before = best[inner] - 1
            ranks[inner, before] = self.pair_ranks(tokens[inner, before], tokens[inner, best[inner]])
        return done

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long pre-token, lowest pair first from a heap."""
        tokens = self.single[np.frombuffer(piece, np.uint8)]
        ranks = self.pair_ranks(tokens[:-1], tokens[1:])
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != NO_PAIR)]
        heapq.heapify(heap)
        token, after, before = tokens.tolist(), [*range(1, len(tokens)), -1], list(range(-1, len(tokens) - 1))
        rank_at = ranks.tolist() + [int(NO_PAIR)]
        bounds = list(range(len(tokens))) + [len(tokens)]
        while heap:
            rank, i = heapq.heappop(heap)
            if rank_at[i] != rank:
                continue
            gone = after[i]
            token[i], after[i], rank_at[gone] = rank, after[gone], int(NO_PAIR)
            token[gone] = -1
            if after[i] >= 0:
                before[after[i]] = i
            for at in (i, before[i]):
                if at >= 0:
                    beyond = after[at]
                    stop = (after[beyond] if after[beyond] >= 0 else bounds[-1]) if beyond >= 0 else -1
                    rank_at[at] = self.ranks.get(piece[at:stop], int(NO_PAIR)) if beyond >= 0 else int(NO_PAIR)
                    if rank_at[at] != NO_PAIR:
                        heapq.heappush(heap, (rank_at[at], at))
        return np.array([x for x in token if x >= 0], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pre-tokens in a row, and the offsets between them."""
        known = [self.ranks.get(x, -1) for x in pieces]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        parts: list[np.ndarray] = [np.array([x for x in known if x >= 0], np.int32)]
        owners = [np.flatnonzero(np.array(known, np.int64) >= 0)]
        rest = np.flatnonzero(np.array(known, np.int64) < 0)
        low = 0
        for width in WIDTHS:
            rows = rest[(lengths[rest] > low) & (lengths[rest] <= width)]
            low = width
            if len(rows):
                raw = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(-1, width)
                tokens = np.where(np.arange(width) < lengths[rows][:, None], self.single[raw], np.int32(-1))
                merged = self.merge_matrix(tokens)
                real = merged >= 0
                parts.append(merged[real])
                owners.append(np.repeat(rows, real.sum(axis=1)))
        for i in rest[lengths[rest] > low]:
            parts.append(self.merge_long(pieces[i]))
            owners.append(np.full(len(parts[-1]), i))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(parts)[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(pieces)))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offsets between them."""
        cut = [stretches(x) for x in texts]
        numbers, distinct = factorize(x for pieces in cut for x in pieces)
        split = [split_pretokens(x) for x in distinct]
        inner, pretokens = factorize(x for pieces in split for x in pieces)
        ids, offsets = self.encode_pieces([x.encode() for x in pretokens])
        for rows, groups in ((inner, split), (numbers, cut)):
            ids, ends = take_ragged(ids, offsets, rows)
            offsets = ends[np.concatenate([[0], np.cumsum([len(x) for x in groups], dtype=np.int64)])]
        return ids, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all token lists in a row, and the offsets between them."""
        raw, ends = take_ragged(self.piece_bytes, self.piece_offsets, ids)
        return raw, ends[offsets]

    def decode_to_arrow(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The same as one binary value for each token list."""
        raw, ends = self.decode(ids, offsets)
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(raw)]).cast(pa.binary())


@lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes) -> Vocabulary:
    """Built once in each Python worker."""
    return Vocabulary(ranks_file)


def read_file(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file, from a local path of the driver or from any store Spark reads."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """``doc_id, tokens``: the token ids of every whole text, one row per input row.

    ``ranks_path`` names a rank file (base64 token and rank on each line). Special
    tokens are not recognised; a null text counts as empty and gives an empty list.
    ``doc_id`` may be of any type, null or repeated. With ``decoded``, the bytes that the
    ids stand for follow in a column of that name, in the same pass over the texts.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_file(spark, ranks_path))
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks.value)
        for batch in text_slices(batches, limit=TEXT_BYTES):
            ids, offsets = words.encode(pc.fill_null(batch.column("text"), "").to_pylist())
            tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32()))
            columns = {"doc_id": batch.column("doc_id"), "tokens": tokens}
            if decoded:
                columns["decoded"] = words.decode_to_arrow(ids, offsets)
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, tokens array<int>"
    return documents.mapInArrow(encode, schema + ", decoded binary" * decoded)


def decode_tokens(encoded: DataFrame, ranks_path: str, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``: the bytes that each token list stands for; null counts as an empty list."""
    spark = encoded.sparkSession
    ranks = spark.sparkContext.broadcast(read_file(spark, ranks_path))
    schema = StructType([*encoded.drop("decoded").schema.fields]).add("decoded", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = pc.fill_null(part.column(tokens), [])
                offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
                texts = words.decode_to_arrow(lists.flatten().to_numpy(zero_copy_only=False), offsets)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "decoded"])

    return encoded.drop("decoded").mapInArrow(decode, schema)
