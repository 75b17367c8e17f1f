"""Language of a text, by logistic regression on its character n-grams.

Runs of one to three characters are hashed into buckets and weighted by TF-IDF. The
inverse document frequencies come from all training texts. The regression is fitted with
follow-the-regularised-leader steps under an elastic-net penalty, which keeps the weights
sparse, and a temperature chosen on texts left out of the fit calibrates its probabilities.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.llm.words import text_slices

BITS, LONGEST = 14, 3
BUCKETS = 1 << BITS
#: Term frequencies count per SCALE characters.
SCALE = 50.0
#: Labelled texts of each language that the regression is fitted on, about; frequencies come from all.
FIT_TEXTS = 1500
PASSES, CHECK_EVERY = 2, 5
RATE, SMOOTH, L1, L2 = 0.3, 1.0, 0.02, 0.01
UNKNOWN = "und"
#: Bytes of text whose n-grams are in memory at a time.
TEXT_BYTES = 1 << 19
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, the bucket of every n-gram of the folded texts, and where each text's begin."""
    folded = [x.lower() for x in texts]
    points = np.frombuffer("".join(folded).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, folded), np.int64, len(folded))
    ends = np.cumsum(lengths)
    for n in range(1, LONGEST + 1):
        counts = np.maximum(lengths - n + 1, 0)
        keep = np.ones(max(len(points) - n + 1, 0), bool)
        for back in range(1, n):  # windows that would run on into the next text
            crossing = ends[lengths >= back] - back
            keep[crossing[crossing < len(keep)]] = False
        sums = np.full(len(keep), np.uint32(n))
        for i in range(n):
            sums = (sums ^ (sums >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + points[i : i + len(keep)] * _FACTORS[i]
        sums = (sums ^ (sums >> np.uint32(16))) * np.uint32(0x297A2D39)
        yield (sums[keep] >> np.uint32(32 - BITS)).astype(np.int32), np.concatenate([[0], np.cumsum(counts)])


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # bucket by language, with the inverse document frequency in it
    temperature: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        logits, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for buckets, bounds in ngrams(texts):
            counts = np.diff(bounds)
            some = counts > 0
            if some.any():
                logits[some] += np.add.reduceat(self.weights[buckets], bounds[:-1][some], axis=0)
            total += counts
        return softmax(logits * SCALE / np.maximum(total, 1)[:, None] / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket over all labelled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, having = 0, np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches, limit=TEXT_BYTES):
            for start in range(0, batch.num_rows, 2000):
                part = batch.column("text").slice(start, 2000).to_pylist()
                holds = np.zeros((len(part), BUCKETS), bool)
                for buckets, bounds in ngrams(part):
                    holds[np.repeat(np.arange(len(part)), np.diff(bounds)), buckets] = True
                having += holds.sum(axis=0)
                texts += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.concatenate([[texts], having]))], names=["bucket", "texts"])

    rows = labelled.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts")).collect()
    found = dict(map(tuple, rows))
    having = np.array([found.get(i, 0) for i in range(BUCKETS)])
    return np.log((1 + found.get(-1, 0)) / (1 + having)) + 1


def fit(texts: list[str], labels: list[str], idf: np.ndarray) -> Model:
    """Fit the regression one text at a time, then its temperature on every fifth text."""
    languages = sorted(set(labels))
    examples = []
    for text, label in zip(texts, labels, strict=True):
        counts = sum(np.bincount(buckets, minlength=BUCKETS) for buckets, _ in ngrams([text]))
        at = np.flatnonzero(counts)
        examples.append((at, counts[at] * SCALE / max(counts.sum(), 1) * idf[at], languages.index(label)))
    z, n = np.zeros((BUCKETS, len(languages))), np.zeros((BUCKETS, len(languages)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTH + np.sqrt(n)) / RATE + L2), 0.0)

    for _ in range(PASSES):
        for i, (at, x, label) in enumerate(examples):
            if i % CHECK_EVERY or len(examples) < CHECK_EVERY:
                w = weights(z[at], n[at])
                error = softmax(x @ w)
                error[label] -= 1
                gradient = x[:, None] * error
                grown = n[at] + gradient**2
                z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * w
                n[at] = grown
    final = weights(z, n)
    held = examples[::CHECK_EVERY]
    logits, truth = np.array([x @ final[at] for at, x, _ in held]), [label for _, _, label in held]

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[np.arange(len(held)), truth] + 1e-12).mean()

    return Model(languages, (final * idf[:, None]).astype(np.float32), min(np.geomspace(0.1, 10, 41), key=loss))


def fitting_sample(labelled: DataFrame, texts: int) -> DataFrame:
    """About so many distinct texts of each language, and all of a language that has no more.

    The choice follows a hash of the text, so it is the same in every run.
    """
    distinct = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n"))
    share = F.lit(float(texts)) / F.col("n")
    chosen = labelled.join(F.broadcast(distinct), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < share * (1 << 40))
    return chosen.select("text", "lang").distinct()


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", fit_texts: int = FIT_TEXTS) -> Model | None:
    """Learn from the rows that have both a text and a language; None if there are none.

    The regression is fitted on about ``fit_texts`` texts of each language, or all it has, so a rare
    language is learned however large the table is.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    if labelled.isEmpty():
        return None
    idf = _document_frequencies(labelled)
    chosen = fitting_sample(labelled, fit_texts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted({(x["text"], x["lang"]) for batch in batches for x in batch.to_pylist()}, key=lambda x: hash_key(*x))
        if rows:
            model = fit([x for x, _ in rows], [x for _, x in rows], idf)
            about = json.dumps({"languages": model.languages, "temperature": float(model.temperature)})
            yield pa.RecordBatch.from_arrays([pa.array([about]), pa.array([model.weights.tobytes()])], names=["about", "weights"])

    row = chosen.repartition(1).mapInArrow(learn, "about string, weights binary").first()
    if row is None:
        return None
    about = json.loads(row["about"])
    return Model(about["languages"], np.frombuffer(row["weights"], np.float32).reshape(BUCKETS, -1), about["temperature"])


def hash_key(text: str, lang: str) -> tuple[int, str, str]:
    """An order that mixes the languages and is the same in every run."""
    return sum(map(ord, text[:200])) * 0x9E3779B1 % 2**32, text, lang


def identify_languages(documents: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred, score`` for every whole text: the likeliest language and its probability.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    there is no model. All other columns stay; those with the two names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    if model is None:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    lettered = documents.withColumn("lang_pred", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    shared, columns = documents.sparkSession.sparkContext.broadcast(model), [*documents.columns, "lang_pred", "score"]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in text_slices(batches, text, TEXT_BYTES):
            missing = ~batch.column("lang_pred").to_numpy(zero_copy_only=False)
            chances = shared.value.probabilities(pc.fill_null(batch.column(text), "").to_pylist())
            best = np.where(missing, len(names) - 1, chances.argmax(axis=1))
            found = [pa.array(names[best], pa.string()), pa.array(np.where(missing, 0.0, chances.max(axis=1)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], names=columns)

    return lettered.mapInArrow(identify, StructType([*documents.schema.fields]).add("lang_pred", "string").add("score", "double"))
