"""Selection of training texts that resemble good ones, by importance resampling.

Two generative models give the probability of a text's words and word pairs, hashed
into a fixed number of buckets: one learned from texts labelled good, one from all raw
texts. The log-ratio of the two, with Gumbel noise added, ranks the documents; taking
the top is sampling without replacement in proportion to the ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import Words, split_words, text_slices, windows
from eventlens.session import materialize

BUCKETS = 10_000
#: Tokens' worth of raw text in the good model: where examples say little, the ratio stays near one.
PRIOR = 100_000.0
#: Good examples to learn from at most; their ids are broadcast.
MOST_EXAMPLES = 100_000
#: Ranges of the ranking counted at a time when the last place is sought.
STEPS = 1000


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and bucket of every word and every pair of neighbouring words."""
    starts, pairs = windows(words, 2)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    buckets = np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)
    return np.concatenate([text, text[starts]]), buckets.astype(np.int64)


def _ratios(documents: DataFrame, good: DataFrame) -> np.ndarray:
    """Log-ratio of each bucket's probability in good and in raw texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches):
            text, bucket = features(split_words(batch.column("text"), fold_case=True))
            raw += np.bincount(bucket, minlength=BUCKETS)
            chosen = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
            target += np.bincount(bucket[chosen[text]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], names=["bucket", "raw", "target"])

    marked = documents.join(F.broadcast(good.withColumn("good", F.lit(True))), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = np.zeros((2, BUCKETS))
    for row in marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():
        counts[:, row[0]] = row[1:]
    raw = (counts[0] + 1) / (counts[0].sum() + BUCKETS)
    target = (counts[1] + PRIOR * raw) / (counts[1].sum() + PRIOR)
    return np.log(target / raw)


def _last_place(ranked: DataFrame, places: int) -> float:
    """The rank value of the last of so many places, from counts over ever finer ranges."""
    low, high = ranked.agg(F.min("rank_value"), F.max("rank_value")).first()
    while low < high:
        width = (high - low) / STEPS
        if width <= 0 or low + width == low:
            break
        inside = ranked.where(F.col("rank_value").between(low, high))
        step = F.least(F.floor((F.col("rank_value") - low) / width), F.lit(STEPS - 1))
        rows = inside.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("rank_value").alias("low"), F.max("rank_value").alias("high")).orderBy(F.desc("step")).collect()
        for row in rows:
            if places <= row["n"]:
                low, high = row["low"], row["high"]
                break
            places -= row["n"]
    return low


def sample_by_quality(documents: DataFrame, good: DataFrame, share: float = 0.8, seed: int = 17, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Choose a share of the documents, those like the ``good`` examples first.

    ``good`` has the ids of documents known to be good; at most ``MOST_EXAMPLES`` of
    them, chosen by a hash, are learned from. Returns ``doc_id, log_ratio, rank_value,
    kept`` for every row, where ``log_ratio`` is that of the whole text. Texts that are null or have no word are never kept. Noise comes from a hash of the id
    and the seed, so a repeated run chooses alike; equal rank values are kept together.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    good = good.select(F.col(doc_id).cast("long").alias("doc_id")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES)
    ratios = documents.sparkSession.sparkContext.broadcast(_ratios(documents, good))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, bucket = features(split_words(batch.column("text"), fold_case=True))
            sums = np.bincount(owner, ratios.value[bucket], minlength=batch.num_rows)
            counts = np.bincount(owner, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sums, mask=counts == 0)], names=["doc_id", "log_ratio"])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    weighed = documents.mapInArrow(weigh, "doc_id long, log_ratio double").withColumn("rank_value", F.col("log_ratio") - F.log(-F.log(uniform)))
    weighed = materialize(weighed, "quality")
    places = int(weighed.where("log_ratio is not null").count() * share)
    last = _last_place(weighed.where("log_ratio is not null"), places) if places else float("inf")
    return weighed.withColumn("kept", F.coalesce(F.col("rank_value") >= last, F.lit(False)))
