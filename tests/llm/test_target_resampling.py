"""Resampling towards a target collection, against the same sums over plain Python counters."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from eventlens.llm import jobs
from eventlens.llm.target_resampling import resample_towards

#: Made-up texts: odd characters, long words, repeated words beyond every small count, and copies.
TEXTS = [None, "", " .,; ", "Äpfel ÄPFEL und Nüsse", "x" * 300 + " Y2K " + "Z" * 64, "the " * 1500, *[f"A plain text No {i % 7} about the {i % 5} same old things" * 3 for i in range(60)]]
TARGET = ["the same old things", "things and the text", None, ""]


def features(text: str | None, longest: int) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows: list[tuple[int, str | None]], target: list[str | None], percent: int, longest: int, least_words: int) -> dict[int, tuple]:
    own = {i: [zlib.crc32(f.encode()) % 10000 for f in features(text, longest)] for i, text in rows}
    s, t = Counter(b for x in own.values() for b in x), Counter(zlib.crc32(f.encode()) % 10000 for x in target for f in features(x, longest))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    weights = {i: sum(map(gain, x)) // len(x) if x else 0 for i, x in own.items()}
    noise = {i: math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296))) for i in own}
    able = [i for i, text in rows if len(features(text, 1)) >= least_words]
    drawn = sorted(able, key=lambda i: (-weights[i] - noise[i], i))[: len(able) * percent // 100]
    return {i: (len(own[i]), weights[i], weights[i] + noise[i], drawn.index(i) + 1 if i in drawn else None) for i in own}


@pytest.mark.parametrize(("percent", "longest", "least_words"), [(10, 1, 20), (60, 3, 1), (100, 2, 0), (0, 1, 20)])
def test_equals_plain_counts(spark, percent, longest, least_words):
    rows = list(enumerate(TEXTS))
    documents = spark.createDataFrame([(i, x, 1, "x") for i, x in rows], "doc_id long, text string, score int, bucket string").repartition(4)
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    found = resample_towards(documents, target, percent, longest, least_words)
    assert {x.doc_id: tuple(x)[1:] for x in found.collect()} == expected(rows, TARGET, percent, longest, least_words)


def test_whole_table(spark, odd_dir):
    read = lambda name: [tuple(x) for x in jobs.read_table(spark, odd_dir, name).collect()]
    found = {x.doc_id: tuple(x)[1:] for x in jobs.benchmark_like_sample(spark, odd_dir).collect()}
    assert found == expected([x[:2] for x in read("documents")], [x[1] for x in read("benchmark")], 10, 1, 20)


def test_rows_without_an_id_and_empty_tables(spark):
    text = "one two three " * 9
    rows = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    nothing = rows.limit(0)
    found = sorted(((x.doc_id, x.rank) for x in resample_towards(rows, nothing, 100).collect()), key=str)
    assert found == [(1, 1), (1, 2), (None, None)]
    assert resample_towards(nothing, rows).count() == 0
