"""Drawing of documents in proportion to how much they resemble a target collection.

Words and runs of words fall into a fixed number of buckets. Each bucket has a gain: how
much more often the target uses it than the documents do, as a whole number. A
document's weight is the mean gain of its features. Gumbel noise from a hash of the id is
added, and the highest scores are drawn, which samples without replacement.

Weights are added up in slices of bits. A document's bucket counts become one bit vector
over all buckets for each binary digit of the counts, and the gains one for each digit of
their two's complement. The set bits that two vectors share, times the powers of two that
they stand for, add up to the exact sum of the gains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.words import runs, text_bytes, text_slices
from eventlens.session import materialize

BUCKETS = 10_000
#: 64-bit words in one bit vector over all buckets.
PLANE = -(-BUCKETS // 64)
#: Bytes of a span from which on it is hashed alone instead of together with others.
LONG = 64

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
#: Digits, lower-case letters, and all bytes of characters beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1)


def extend_crc32(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Checksums that continue ``before`` with the bytes of each span."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    begin, length = starts[order], lengths[order]
    state = ~before[order]
    long = int(np.searchsorted(-length, -LONG, "left"))
    for i in range(long):
        state[i] = ~np.uint32(zlib.crc32(data[begin[i] : begin[i] + length[i]], int(~state[i])))
    for at in range(int(length[long:].max(initial=0))):
        open_spans = slice(long, int(np.searchsorted(-length, -at, "left")))
        state[open_spans] = _CRC[(state[open_spans] ^ data[begin[open_spans] + at]) & 0xFF] ^ state[open_spans] >> np.uint32(8)
    found = np.empty_like(state)
    found[order] = ~state
    return found


def features(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every feature, and the number of words of each text."""
    data, offsets = text_bytes(texts)
    data = _FOLD[data]
    starts, ends = runs(_IN_WORD[data], offsets)
    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    space, at = np.array([0x20], np.uint8), np.arange(len(starts))
    checksums = extend_crc32(np.zeros(len(starts), np.uint32), data, starts, ends)
    owners, buckets = [text], [checksums % BUCKETS]
    for n in range(2, longest + 1):
        inside = at + n <= bounds[text[at] + 1]
        at, checksums = at[inside], checksums[inside]
        checksums = extend_crc32(checksums, space, np.zeros(len(at), np.int64), np.ones(len(at), np.int64))
        checksums = extend_crc32(checksums, data, starts[at + n - 1], ends[at + n - 1])
        owners.append(text[at])
        buckets.append(checksums % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets).astype(np.int64), np.diff(bounds)


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches):
            counts += np.bincount(features(batch.column("text"), longest)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to that in the raw texts, rounded down."""
    all_raw, all_target = float(raw.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_raw / ((s + 1.0) * all_target) for s, t in zip(raw.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The digits of the gains' two's complement: what each is worth, and its bit vector."""
    digits = int(np.abs(gains).max()).bit_length() + 1
    planes = []
    for k in range(digits):
        bits = np.zeros(PLANE * 64, np.uint8)
        bits[: len(gains)] = gains >> k & 1
        planes.append((-(1 << k) if k == digits - 1 else 1 << k, np.packbits(bits, bitorder="little").view("<u8")))
    return planes


def count_planes(text: np.ndarray, bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The digits of each text's bucket counts: what each is worth, the texts that have it, and their bit vectors."""
    cells, counts = np.unique(text * BUCKETS + bucket, return_counts=True)
    worth = 1
    while len(cells):
        owner, place = np.divmod(cells[counts & 1 == 1], BUCKETS)
        texts, row = np.unique(owner, return_inverse=True)
        planes = np.zeros((len(texts), PLANE), np.uint64)
        if len(texts):
            word = row * PLANE + place // 64
            first = np.flatnonzero(np.diff(word, prepend=-1))
            planes.ravel()[word[first]] = np.bitwise_or.reduceat(np.uint64(1) << (place % 64).astype(np.uint64), first)
        yield worth, texts, planes
        cells, counts, worth = cells[counts > 1], counts[counts > 1] >> 1, worth * 2


def gain_sums(text: np.ndarray, bucket: np.ndarray, texts: int, gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The exact sum of the gains of each text's features."""
    sums = np.zeros(texts, np.int64)
    for times, own, planes in count_planes(text, bucket):
        for worth, gain in gains:
            sums[own] += times * worth * np.bitwise_count(planes & gain).sum(axis=1, dtype=np.int64)
    return sums


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise from a hash of the seed and the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _with_ranks(weighed: DataFrame, drawable: Column, places: int) -> DataFrame:
    """Add ``rank`` to the rows with the highest scores.

    Scores are whole thousandths of logarithms, so there are under 100,000 different ones
    whatever the corpus. Their counts say how many rows stand ahead of each score, and the
    noise leaves no score with more than a small share of the rows to put in order.
    """
    counts = weighed.where(drawable).groupBy("score").agg(F.count("*").alias("n"))
    ahead = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    scores = materialize(counts.withColumn("ahead", ahead).where(F.col("ahead") < places).select("score", "ahead"), "scores")
    least = scores.agg(F.min("score")).first()[0]
    if least is None:
        return weighed.withColumn("rank", F.lit(None).cast("long"))
    high = F.coalesce(drawable & (F.col("score") >= least), F.lit(False))
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    first = weighed.where(high).join(F.broadcast(scores), "score").withColumn("rank", F.when(place <= places, place))
    return first.drop("ahead").unionByName(weighed.where(~high).withColumn("rank", F.lit(None).cast("long")))


def resample_towards(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20, seed: int = 2024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, those that resemble the ``target`` texts first.

    Features are all runs of up to ``longest`` words, case (A-Z) ignored. Returns ``doc_id,
    n_features, weight, score, rank`` for every row; ``rank`` counts from 1 and is null for
    rows not drawn. Equal scores are drawn by ``doc_id``. Documents of fewer than
    ``least_words`` words count in the statistics but are never drawn, nor are rows
    without an id, whose score is null. A null text, on either side, counts as empty; a
    document without words has weight 0. Rows that repeat an id are judged one by one and
    share their noise. An empty target gives every feature about the same gain. Other
    columns are ignored.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    raw, wanted = bucket_counts(documents.select("text"), longest), bucket_counts(target.select(F.col(text).alias("text")), longest)
    gains = documents.sparkSession.sparkContext.broadcast(gain_planes(bucket_gains(raw, wanted)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, bucket, words = features(batch.column("text"), longest)
            counts = np.bincount(owner, minlength=batch.num_rows)
            weights = gain_sums(owner, bucket, batch.num_rows, gains.value) // np.maximum(counts, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(counts), pa.array(weights)], names=["doc_id", "n_words", "n_features", "weight"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    weighed = documents.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    weighed = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "weights")
    drawable = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    places = weighed.where(drawable).count() * percent // 100
    return _with_ranks(weighed, drawable, places).select("doc_id", "n_features", "weight", "score", "rank")
