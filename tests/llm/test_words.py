"""Word hashes tell apart words that are built to confuse polynomial hashes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from eventlens.llm.repeated_passages import remove_repeated_passages
from eventlens.llm.shingle_join import link_similar_documents
from eventlens.llm.word_model import score_texts
from eventlens.llm.words import split_words


def mirrored_words(doublings: int = 12) -> tuple[str, str]:
    """The Thue-Morse word over a and b, and the same with a and b exchanged."""
    one, other = "a", "b"
    for _ in range(doublings):
        one, other = one + other, other + one
    return one, other


def test_mirrored_words_stay_apart(spark):
    one, other = mirrored_words()
    assert len(set(split_words(pa.array([one, other])).hashes.tolist())) == 2
    rows = spark.createDataFrame([(1, one), (2, other)], "doc_id long, text string")
    assert {(x.doc_id, x.component_id) for x in link_similar_documents(rows).collect()} == {(1, 1), (2, 2)}
    assert [x.n_removed for x in remove_repeated_passages(rows, size=1).collect()] == [0, 0]
    assert {x.doc_id: x.n_known for x in score_texts(rows, F.col("doc_id") == 1).collect()} == {1: 2, 2: 1}
