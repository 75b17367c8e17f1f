"""Corpus jobs over a data folder, each ``(spark, data_dir) -> DataFrame``.

They apply the operators of this package to the whole ``documents`` table and
reduce long outputs, such as texts and token lists, to digests that are easy to
store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.byte_bpe import encode_texts
from eventlens.llm.decontamination import find_benchmark_overlaps
from eventlens.llm.embedding_whitening import whiten_embeddings
from eventlens.llm.exact_duplicates import find_exact_duplicates
from eventlens.llm.language_id import identify_languages, learn_languages
from eventlens.llm.personal_data import find_personal_data
from eventlens.llm.quality_sampling import sample_by_quality
from eventlens.llm.repeated_passages import remove_repeated_passages
from eventlens.llm.shingle_join import link_similar_documents
from eventlens.llm.target_resampling import resample_towards
from eventlens.llm.token_counts import count_tokens
from eventlens.llm.token_files import read_token_files, write_token_files
from eventlens.llm.word_model import score_texts
from eventlens.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document after dropping passages of 35 words that occur elsewhere."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"), size=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    found = encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), decoded=True)
    return found.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy of each text that stays, with the digest of the text."""
    documents = read_table(spark, data_dir, "documents")
    documents = documents.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return find_exact_duplicates(documents, carry=("text_sha256",))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree to nine tenths."""
    return link_similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the passage and the extent of the overlap."""
    return find_benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of e-mail and network addresses, card and phone numbers in each document, and where all findings lie."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("found", lambda x: x["kind"].isin("email", "ip", "card", "phone"))
    return found.select("doc_id", *(count(x).alias(f"n_{x}") for x in ("email", "ip", "card", "phone")), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four fifths of the documents that most resemble those labelled good and not toxic."""
    good = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return sample_by_quality(read_table(spark, data_dir, "documents"), good, share=0.8)


def _is_held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 1


def word_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a word model of four fifths of the corpus."""
    found = score_texts(read_table(spark, data_dir, "documents"), training=~_is_held_out(5))
    return found.select("doc_id", _is_held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labels of two thirds of them."""
    documents = read_table(spark, data_dir, "documents")
    model = learn_languages(documents.where(~_is_held_out(3)))
    return identify_languages(documents.select("doc_id", "text"), model).select("doc_id", _is_held_out(3).alias("held_out"), "lang_pred", "score")


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    return resample_towards(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest principal components of every embedding, scaled to equal variance."""
    found = whiten_embeddings(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def token_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files in ``folder``, and read back where each document's ids stand and their checksum."""
    folder = folder or scratch_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder, end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
