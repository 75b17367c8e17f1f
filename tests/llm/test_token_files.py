"""Token files against the tokenizer library on whole texts, read in full and one document at a time."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm import jobs
from eventlens.llm.token_files import read_document, read_token_files, write_token_files

#: Made-up texts: contractions in any case, decomposed and compatible letters, a final sigma, control characters and special strings.
TEXTS = [None, "", "  ", "DON'T we'll 'S it's'", "ΟΔΟΣ é é ǅ İ", "a\x1cb \x1f c\x85d e", "<|endoftext|> x<|startoftext|>y", "½ ² 12345 Ⅷ", "漢字 😀...", "_a_b_ \n\t c", "z" * 5000, *["word " * i for i in range(40)]]


def ids_of(texts: list[str | None], name: str, end: int) -> list[list[int]]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [[*x.ids, end] for x in library.encode_batch([x or "" for x in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_hold_what_the_library_gives(spark, name):
    folder = tempfile.mkdtemp(prefix="tokens-", dir="/tmp") + "/own"
    rows = spark.createDataFrame([(1000 - i, x, 5) for i, x in enumerate(TEXTS)], "doc_id long, text string, start int").repartition(5)
    write_token_files(rows, os.path.join(os.environ["TOKENIZER_DIR"], name), folder, end_id=2, part_bytes=200)
    expected = ids_of(TEXTS[::-1], name, 2)
    found = read_token_files(spark, folder).orderBy("start").collect()
    assert [x.doc_id for x in found] == sorted(1000 - i for i in range(len(TEXTS)))
    assert [np.frombuffer(x.ids, "<u4").tolist() for x in found] == expected
    assert [(x.start, x.n_tokens) for x in found] == [(sum(map(len, expected[:i])), len(x)) for i, x in enumerate(expected)]
    assert read_document(spark, folder, 1000).tolist() == expected[-1] and read_document(spark, folder, 998).tolist() == expected[-3]
    assert read_document(spark, folder, 5) is None


def test_whole_table(spark, odd_dir):
    documents = jobs.read_table(spark, odd_dir, "documents").orderBy("doc_id").collect()
    start, expected = 0, set()
    for row, ids in zip(documents, ids_of([x.text for x in documents], "word_bpe_49k.json", 2), strict=True):
        expected.add((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(x) for x in jobs.token_files(spark, odd_dir).collect()} == expected


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="tokens-", dir="/tmp")
    rows = spark.createDataFrame([(1, "a"), (1, "b c"), (None, "d")], "doc_id long, text string")
    tokenizer = jobs.tokenizer_file("word_bpe_49k.json")
    write_token_files(rows, tokenizer, f"{folder}/some", end_id=2)
    assert sorted(x.n_tokens for x in read_token_files(spark, f"{folder}/some").collect()) == [2, 3]
    write_token_files(rows.limit(0), tokenizer, f"{folder}/none", end_id=2)
    assert read_token_files(spark, f"{folder}/none").count() == 0
