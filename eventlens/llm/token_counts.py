"""Token counts of whole texts under a byte-level ``tokenizers`` vocabulary.

Most pre-tokens are whole vocabulary entries. Which entries the library encodes alone
as one token is found out once, by encoding all of them; a pre-token among these counts
as one without any merging, and only the rest is given to the library.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.byte_bpe import read_file
from eventlens.llm.pretokens import factorize, split_pretokens, stretches
from eventlens.llm.words import text_slices


class Counter:
    def __init__(self, tokenizer_json: bytes) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.specials = [x["content"] for x in json.loads(tokenizer_json)["added_tokens"]]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False).values()
        strings = {self.tokenizer.decode([i], skip_special_tokens=False) for i in vocabulary}
        strings = [x for x in strings if split_pretokens(x) == [x]]
        self.whole = {x for x, n in zip(strings, self.lengths(strings), strict=True) if n == 1}

    def lengths(self, strings: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def count(self, texts: list[str]) -> np.ndarray:
        special = [i for i, x in enumerate(texts) if any(s in x for s in self.specials)]
        cut = [stretches(x) for x in texts]
        numbers, distinct = factorize(x for pieces in cut for x in pieces)
        split = [split_pretokens(x) for x in distinct]
        rest = list({x for pieces in split for x in pieces if x not in self.whole})
        merged = dict(zip(rest, self.lengths(rest), strict=True))
        each = np.array([sum(merged.get(x, 1) for x in pieces) for pieces in split], np.int64)
        sums = np.concatenate([[0], np.cumsum(each[numbers])])
        counts = np.diff(sums[np.concatenate([[0], np.cumsum([len(x) for x in cut], dtype=np.int64)])])
        counts[special] = self.lengths([texts[i] for i in special])  # its strings match before any splitting
        return counts


@lru_cache(maxsize=2)
def counter(tokenizer_json: bytes) -> Counter:
    """Built once in each Python worker."""
    return Counter(tokenizer_json)


def count_tokens(documents: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every whole text, one row per input row.

    ``tokenizer_path`` names a JSON file of a byte-level vocabulary. Counts are those
    of the library's defaults without added begin or end tokens: a special token's
    string in a text counts as that token. A null text counts as empty. ``doc_id``
    may be of any type, null or repeated.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_file(spark, tokenizer_path))
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(tokenizer.value)
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            counts = own.count(texts.to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"])

    return documents.mapInArrow(count, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
