"""Token ids of a corpus in binary files, with fast access to single documents.

Every document's ids are compressed on their own, so one can be read without the others.
What short documents lack for good compression they get from a dictionary that all share,
trained on the id arrays of some of them.

A folder written by :func:`write_token_files` holds

- ``dictionary-<sha256>``: the shared zstandard dictionary;
- ``part-*.ids``: compressed documents one after another in order of their ids, then an
  index with each document's id, the end of its compressed bytes and the end of its ids
  (three arrays of 64-bit integers), then the footer;
- ``manifest``: a Parquet table of the parts, written last. Files it doesn't name, such as
  those of tasks that were repeated, don't belong to the corpus.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.byte_bpe import read_file
from eventlens.llm.pretokens import stretches
from eventlens.llm.words import text_slices
from eventlens.session import materialize

MAGIC = b"TOKENIDS"
#: Magic, bytes in each stored id, number of documents, place of the index, hash of the dictionary.
FOOTER = "<8sIQQ32s"
#: The dictionary learns from about so many documents, chosen by a hash, of at most so many bytes each.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 4000, 8000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
#: Compressed bytes in a part, about, and documents that a reading task takes at a time.
PART_BYTES = 64 << 20
BLOCK_DOCUMENTS = 10_000
#: Characters of known pieces of text that a worker remembers.
REMEMBERED = 8 << 20
#: Words that the tokenizer gets as one text.
TOGETHER = 200
#: Letters and digits up to U+024F, where Latin letters end.
LETTERS, DIGITS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"


def splitting_of(tokenizer: dict) -> str | None:
    """The pattern of the pieces that a tokenizer encodes by themselves, after folding case; None if it works otherwise."""
    normalizer, splitter = (tokenizer.get(x) or {} for x in ("normalizer", "pre_tokenizer"))
    steps = [x["type"] for x in normalizer.get("normalizers", [])]
    first = (splitter.get("pretokenizers") or [{}])[0]
    known = steps == ["NFC", "Replace", "Lowercase"] and first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    return first["pattern"].get("Regex") if known else None


class Encoder:
    """Encodes each distinct piece of text once, and remembers its ids."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        tokenizer = json.loads(tokenizer_json)
        pattern = splitting_of(tokenizer)
        self.find_pieces = re.compile(pattern.replace(r"\p{L}", LETTERS).replace(r"\p{N}", DIGITS)).findall if pattern else None
        self.unusual = re.compile("[^\x00-\x1b\x20-\u024f]").search
        self.specials = [x["content"] for x in tokenizer["added_tokens"]]
        suffix = tokenizer["model"].get("end_of_word_suffix")
        self.ends_word = np.array([bool(suffix) and (self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, bytes] = {}
        self.size = 0

    def is_plain(self, text: str) -> bool:
        """Whether the pattern alone tells how a text is split."""
        return self.find_pieces is not None and not self.unusual(text) and not any(x in text for x in self.specials)

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of single words. Many are encoded as one text; ids that end a word tell them apart."""
        texts = [" ".join(words[i : i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        found = array(self.kind.char)
        for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            found.extend(x.ids)
        ends = np.flatnonzero(self.ends_word[np.frombuffer(found, self.kind)]) + 1 if found else np.zeros(0, np.int64)
        if len(ends) != len(words):  # a vocabulary that doesn't mark the ends of its words
            return (array(self.kind.char, x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False))
        raw, cuts = found.tobytes(), [0, *(ends * self.kind.itemsize).tolist()]
        return (raw[i:j] for i, j in zip(cuts, cuts[1:], strict=False))

    def encode(self, texts: list[str], end: bytes) -> list[bytes]:
        """The stored ids of each text, then the end.

        Texts with usual letters only are cut into words, others between spaces.
        """
        cut, words, others = [], set(), set()
        for text in texts:
            plain = self.is_plain(text)
            cut.append(self.find_pieces(text.lower()) if plain else stretches(text))
            (words if plain else others).update(cut[-1])
        words = [x for x in words if x not in self.known]
        self.known.update(zip(words, self.encode_words(words), strict=True))
        others = [x for x in others if x not in self.known]
        self.known.update(zip(others, (array(self.kind.char, x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)), strict=True))
        self.size += sum(map(len, words)) + sum(map(len, others))
        stored = [b"".join(map(self.known.__getitem__, pieces)) + end for pieces in cut]
        if self.size > REMEMBERED:
            self.known.clear()
            self.size = 0
        return stored


@lru_cache(maxsize=1)
def encoder(tokenizer_json: bytes) -> Encoder:
    """Built once in each Python worker."""
    return Encoder(tokenizer_json)


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for arrays like these; empty if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _store(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder)


def _write(folder: str, name: str, content: bytes) -> None:
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as file:
        file.write(content)


class TokenFile:
    """One part: its index in memory, its documents on disk."""

    def __init__(self, folder: str, name: str) -> None:
        self.store, path = _store(folder)
        self.file = self.store.open_input_file(f"{path}/{name}")
        size = self.file.size()
        magic, width, count, index, digest = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        if magic != MAGIC:
            raise ValueError(f"{name} isn't a file of token ids")
        self.kind = np.dtype(f"<u{width}")
        columns = np.frombuffer(self.file.read_at(24 * count, index), "<i8").reshape(3, count)
        self.doc_ids, self.ends, self.id_ends = columns[0], *(np.concatenate([[0], x]) for x in columns[1:])
        with self.store.open_input_file(f"{path}/dictionary-{digest.hex()}") as file:
            content = file.read()
        if hashlib.sha256(content).digest() != digest:
            raise ValueError(f"the dictionary of {name} has changed")
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(content))

    def ids(self, first: int, last: int) -> Iterator[np.ndarray]:
        """The ids of the documents from the first place up to the last, which is left out."""
        raw = memoryview(self.file.read_at(int(self.ends[last] - self.ends[first]), int(self.ends[first])))
        cuts = (self.ends[first : last + 1] - self.ends[first]).tolist()
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield np.frombuffer(self.decompressor.decompress(raw[a:b]), self.kind).astype("<u4")

    def document(self, doc_id: int) -> np.ndarray | None:
        """The ids of one document, read without the others; None if it isn't in this part."""
        at = int(np.searchsorted(self.doc_ids, doc_id))
        return next(self.ids(at, at + 1)) if at < len(self.doc_ids) and self.doc_ids[at] == doc_id else None

    def close(self) -> None:
        self.file.close()


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int, part_bytes: int = PART_BYTES, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids to a new folder in order of ``doc_id``.

    ``tokenizer_path`` names a JSON file of the ``tokenizers`` library whose splitting never
    joins words over a space; no special tokens are added. ``folder`` is an absolute path
    or an address such as ``hdfs://``, which all tasks can write to. A null or empty text
    has the end id alone. Rows that repeat an id follow one another in no fixed order, and
    rows without one are left out. An empty table gives a folder without parts. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_file(spark, tokenizer_path))
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")

    def encoded(compressed_with: bytes | None):
        """Rows with the ids of each text, as they are or compressed."""

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = encoder(tokenizer.value)
            end = np.array([end_id], own.kind).tobytes()
            compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(compressed_with)) if compressed_with is not None else None
            for batch in text_slices(batches):
                stored = own.encode(pc.fill_null(batch.column("text"), "").to_pylist(), end)
                counts = pa.array([len(x) // own.kind.itemsize for x in stored], pa.int64())
                contents = [compressor.compress(x) for x in stored] if compressor else stored
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, pa.array(contents, pa.binary())], names=["doc_id", "n_tokens", "content"])

        return encode

    schema = "doc_id long, n_tokens long, content binary"
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40))
    short = documents.where(chosen & (F.octet_length("text") <= SAMPLE_BYTES))
    dictionary = train_dictionary([bytes(x.content) for x in short.mapInArrow(encoded(None), schema).select("content").collect()])
    digest = hashlib.sha256(dictionary).digest()
    _write(folder, f"dictionary-{digest.hex()}", dictionary)
    width = encoder(tokenizer.value).kind.itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, columns, file, size = f"part-{uuid.uuid4().hex}.ids", ([], [], []), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if file is None:
                store, path = _store(folder)
                file = store.open_output_stream(f"{path}/{name}")
            lengths = pc.binary_length(batch.column("content")).to_numpy().astype(np.int64)
            for column, values in zip(columns, (batch.column("doc_id").to_numpy(), lengths, batch.column("n_tokens").to_numpy()), strict=True):
                column.append(values)
            file.write(b"".join(batch.column("content").to_pylist()))
            size += int(lengths.sum())
        if file is None:
            return
        ids, lengths, tokens = map(np.concatenate, columns)
        file.write(np.stack([ids, np.cumsum(lengths), np.cumsum(tokens)]).astype("<i8").tobytes())
        file.write(struct.pack(FOOTER, MAGIC, width, len(ids), size, digest))
        file.close()
        yield pa.RecordBatch.from_pylist([{"file": name, "first_id": int(ids[0]), "last_id": int(ids[-1]), "documents": len(ids), "n_tokens": int(tokens.sum())}])

    frames = materialize(documents.mapInArrow(encoded(dictionary), schema), "token_frames")
    parts = max(1, -(-(frames.agg(F.sum(F.octet_length("content"))).first()[0] or 0) // part_bytes))
    written = frames.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(write, "file string, first_id long, last_id long, documents long, n_tokens long")
    # A row for each part; each part has all rows of its ids.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    materialize(written, "token_parts").withColumn("start", before).coalesce(1).write.mode("error").parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document of a folder.

    ``start`` is the number of ids of all documents before it, and ``ids`` holds unsigned
    little-endian 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    firsts = F.sequence(F.lit(0).cast("long"), F.col("documents") - 1, F.lit(BLOCK_DOCUMENTS).cast("long"))
    blocks = manifest.select("file", "start", "documents", F.explode(firsts).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                part = TokenFile(folder, block["file"])
                for first in range(block["first"], min(block["first"] + BLOCK_DOCUMENTS, block["documents"]), 500):
                    last = min(first + 500, block["first"] + BLOCK_DOCUMENTS, block["documents"])
                    ends = part.id_ends[first : last + 1]
                    ids = pa.array([x.tobytes() for x in part.ids(first, last)], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(part.doc_ids[first:last]), pa.array(ends[:-1] + block["start"]), pa.array(np.diff(ends)), ids], names=["doc_id", "start", "n_tokens", "ids"])
                part.close()

    return blocks.repartition(max(1, min(blocks.count(), 10_000))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, found through the manifest and the index of its part."""
    for part in spark.read.parquet(f"{folder}/manifest").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).collect():
        return TokenFile(folder, part.file).document(doc_id)
    return None
