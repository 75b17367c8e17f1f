"""Training corpus from raw documents, in stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage
before it kept. All but the last return the columns of ``documents``; the last returns
the encoded corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.byte_bpe import encode_texts
from eventlens.llm.decontamination import find_benchmark_overlaps
from eventlens.llm.exact_duplicates import find_exact_duplicates
from eventlens.llm.exchange import without
from eventlens.llm.jobs import read_table, tokenizer_file
from eventlens.llm.language_id import UNKNOWN, identify_languages, learn_languages
from eventlens.llm.shingle_join import link_similar_documents
from eventlens.session import materialize

#: Least probability of the likeliest language for a document to stay.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that resemble none of the labelled languages."""
    model = learn_languages(docs)
    if model is None:  # nothing to compare with
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY)).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each text."""
    return without(docs, find_exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without(docs, link_similar_documents(docs).where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return without(docs, find_benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark")))


def encode_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each remaining document, and whether they decode to exactly its text."""
    texts = docs.select(F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")).alias("about"), "text")
    encoded = encode_texts(texts, tokenizer_file("byte_bpe_50k.tiktoken"), doc_id="about", decoded=True)
    return encoded.select("doc_id.doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", (F.sha2("decoded", 256) == F.col("doc_id.digest")).alias("lossless"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
