"""Corpus operators against brute force, public tokenizer libraries and held-out labels.

All texts are made up for the tests; card, account and phone numbers are invented.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from functools import cache
from itertools import combinations

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.byte_bpe import Vocabulary, decode_tokens, encode_texts
from eventlens.llm.decontamination import find_benchmark_overlaps
from eventlens.llm.exact_duplicates import find_exact_duplicates
from eventlens.llm.language_id import fitting_sample, identify_languages, learn_languages
from eventlens.llm.personal_data import find_personal_data
from eventlens.llm.pretokens import PATTERN
from eventlens.llm.quality_sampling import sample_by_quality
from eventlens.llm.repeated_passages import remove_repeated_passages
from eventlens.llm.shingle_join import link_similar_documents, size_bands
from eventlens.llm.token_counts import count_tokens
from eventlens.llm.word_model import STRENGTH, score_texts

ODD = [None, "", "  \t ", "one", "a  b\n\n c", " \x1c x \x1d", "don't WE'LL", "é ñ 漢字 😀", "<|endoftext|> x", "a" * 3000, "ab" * 200 + "c", "0123456789" * 30]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentences(seed: int, count: int, length: int) -> list[str]:
    chance, words = random.Random(seed), [f"w{i}" for i in range(400)]
    return [" ".join(chance.choices(words, k=length)) for _ in range(count)]


def words_of(text: str | None, fold: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text) if fold else text)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies with a few words replaced, shared passages and odd rows."""
    chance, base, found = random.Random(1), sentences(2, 12, 90), list(ODD)
    for text in base:
        found += [text, text]
        for _ in range(4):
            words = text.split()
            for at in chance.sample(range(len(words)), chance.choice((1, 2, 5))):
                words[at] = "New"
            found.append(" ".join(words))
    passage = sentences(3, 1, 50)[0]
    return found + [f"{a} {passage}\n{b}" for a, b in zip(sentences(4, 6, 20), sentences(5, 6, 8), strict=True)] + [f"{passage} {passage}", "the " * 80]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With columns that clash with names the operators use."""
    rows = [(i, x, "x", 0) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, key int").repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_encoding_equals_the_library_and_decodes_to_the_text(documents, texts):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = Vocabulary(file.read()).ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    in_one_pass = {x.doc_id: (x.tokens, x.decoded) for x in encode_texts(documents, path, decoded=True).collect()}
    for row in decode_tokens(encode_texts(documents, path), path).collect():
        assert in_one_pass[row.doc_id] == (row.tokens, row.decoded)
        text = texts[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_token_counts_equal_the_library(documents, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in count_tokens(documents, path).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False)))


def test_exact_duplicates(documents, texts):
    groups = Counter(x or "" for x in texts)
    last = {x or "": i for i, x in enumerate(texts)}
    for row in find_exact_duplicates(documents).collect():
        text = texts[row.doc_id] or ""
        assert (row.keep_id, row.group_size, row.kept) == (last[text], groups[text], last[text] == row.doc_id)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_similar_documents_equal_all_pairs(documents, texts, size, percent):
    sets = []
    for text in texts:
        words = words_of(text, fold=True)
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    component = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if x == high else x for x in component]
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in link_similar_documents(documents, size, percent).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in range(len(sets))}


@pytest.mark.parametrize("percent", [30, 50, 60, 67, 80, 90])
def test_sets_that_can_be_similar_share_a_size_band(percent):
    bands = {n: {band for band, _ in size_bands(n, percent)} for n in range(1, 400)}
    assert all(bands[a] & bands[b] for a in bands for b in range(a, min(399, a * 100 // percent) + 1))


@pytest.mark.parametrize("size", [35, 6])
def test_repeated_passages_equal_all_windows(documents, texts, size):
    words = [words_of(x) for x in texts]
    windows = Counter(tuple(x[i : i + size]) for x in words for i in range(len(x) - size + 1))
    for row in remove_repeated_passages(documents, size).collect():
        own = words[row.doc_id]
        gone = {j for i in range(len(own) - size + 1) if windows[tuple(own[i : i + size])] > 1 for j in range(i, i + size)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_text == " ".join(x for i, x in enumerate(own) if i not in gone)


def test_benchmark_overlaps_survive_replaced_words(spark, documents):
    passage, other = sentences(7, 2, 30)
    changed = passage.split()
    changed[4] = changed[15] = changed[26] = "else"
    rows = [(1, f"some words {passage.upper()} and more"), (2, "begin " + " ".join(changed)), (3, sentences(8, 1, 300)[0]), (4, None), (5, "short item here")]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, passage), (11, other), (12, None), (13, "short item here")], "item_id long, text string")
    found = {(x.doc_id, x.item_id, x.first_word, x.matched_words) for x in find_benchmark_overlaps(own, benchmark).collect()}
    assert found == {(1, 10, 2, 30), (2, 10, 1, 27), (5, 13, 0, 3)}


def test_short_benchmark_passages_survive_replaced_words(spark):
    items, rows = [sentences(20 + n, 1, n)[0].split() for n in range(3, 13)], []
    for words in items:
        for gone in combinations(range(len(words)), len(words) // 5):
            rows.append((len(rows), len(words), " ".join("else" if i in gone else x for i, x in enumerate(words))))
    benchmark = spark.createDataFrame([(len(x), " ".join(x)) for x in items], "item_id long, text string")
    found = find_benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, n long, text string"), benchmark)
    assert {(x.doc_id, x.item_id) for x in found.collect()} >= {(i, n) for i, n, _ in rows}


def test_personal_data(spark):
    text = "é write ann.b+c@mail.example.org or 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (200) 555-0100. IBAN GB82 WEST 1234 5698 7654 32"
    many = "x@y.zz " * 500
    own = spark.createDataFrame([(1, text), (2, None), (3, many), (4, "1" * 20000)], "doc_id long, text string")
    found = {x.doc_id: x.found for x in find_personal_data(own).collect()}
    assert [(x.kind, text[x.start : x.end]) for x in found[1]] == [
        ("email", "ann.b+c@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (200) 555-0100"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert found[2] == found[4] == []
    assert [x.start for x in found[3]] == list(range(0, 3500, 7))


def test_account_numbers_and_credentials(spark):
    """Published example numbers, and an invented token that only counts beside a word for it."""
    accounts = {"BE68 5390 0754 7034 BIC GEBABEBB": "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201 2024": "AT61 1904 3002 3457 3201",
                "(GB82WEST12345698765432)": "GB82WEST12345698765432", "BE68 5390 0754 7035": None, "BE68539007547034X": None, "XX68 5390 0754 7034": None}
    token = "0123456789abcdef" * 2
    texts = [*accounts, f'api_key = "{token}"', f"commit {token}", f"token {token}g"]
    rows = spark.createDataFrame([(i, x, "kept", "kept") for i, x in enumerate(texts)], "doc_id long, text string, _email string, _iban string")
    found = {x.text: [y.value for y in x.found] for x in find_personal_data(rows).where("_email = 'kept' and _iban = 'kept'").collect()}
    assert found == {x: [y] if y else [] for x, y in accounts.items()} | dict(zip(texts[-3:], [[token], [], []], strict=True))


BASE_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(d := re.sub("[^0-9]", "", x)) <= 19 and sum(sum(divmod(int(c) * (i % 2 + 1), 10)) for i, c in enumerate(d[::-1])) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(re.sub("[^0-9]", "", x)) <= 15),
}


def test_personal_data_equals_plain_patterns(spark):
    chance = random.Random(5)
    parts = ["a.b@c.de", "@x.y", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111-1111 1111", "4111111111111111", "79927398713", "+1 (200) 555-0100", "+49", " ", "-", ".", "é😀", "7", "x", "\n", "  "]
    texts = ["".join(chance.choices(parts, k=chance.randrange(1, 25))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    for row in find_personal_data(rows).collect():
        expected = sorted((m.start(), i, m.end(), kind) for i, (kind, (pattern, valid)) in enumerate(BASE_KINDS.items()) for m in re.finditer(pattern, row.text) if valid(m[0]))
        assert [(x.start, x.order, x.end, x.kind) for x in row.found if x.kind in BASE_KINDS] == expected, row.text


def test_languages_on_held_out_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = learn_languages(documents.where("doc_id % 3 <> 0"))
    held = identify_languages(documents.where("doc_id % 3 = 0"), model).collect()
    assert sum(x.lang == x.lang_pred for x in held) >= 0.97 * len(held)
    odd = spark.createDataFrame([(1, None, 1), (2, "12 + 34", 1), (3, "", 1)], "doc_id long, text string, has_letter_ int")
    assert {(x.lang_pred, x.score) for x in identify_languages(odd, model).collect()} == {("und", 0.0)}


def test_word_model_beats_single_words_on_held_out_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held = score_texts(documents, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").collect()
    assert sum(x.score for x in held) > sum(x.base_score for x in held)
    words = sum(len(words_of(x.text, fold=True)) + 1 for x in documents.where("doc_id % 5 <> 0").collect())
    assert {x.train_tokens for x in held} == {words}


def test_a_rare_language_is_learned_from_a_large_table(spark):
    # Two invented languages with an alphabet each.
    chance = random.Random(11)
    common, rare = ([" ".join("".join(chance.choices(letters, k=5)) for _ in range(12)) for _ in range(n)] for letters, n in (("abcdefgh", 30_000), ("stuvwxyz", 12)))
    rows = [(x, "common") for x in common] + [(x, "rare") for x in rare[:6]]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string").repartition(4))
    assert model.languages == ["common", "rare"]
    held = spark.createDataFrame([(x,) for x in rare[6:]], "text string")
    assert {x.lang_pred for x in identify_languages(held, model).collect()} == {"rare"}


def test_copies_of_a_text_count_once_in_the_fitting_sample(spark):
    rows = [("the same text", "en")] * 500 + [("un autre", "fr"), ("un autre", "fr")]
    found = fitting_sample(spark.createDataFrame(rows, "text string, lang string"), 100).collect()
    assert sorted(map(tuple, found)) == [("the same text", "en"), ("un autre", "fr")]


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 22])
def test_word_model_equals_counts_of_all_words_pairs_and_triples(spark, texts, block_bytes):
    training = [*texts, "x " * 3_000, "x"]
    own = [*texts[20:40], *sentences(9, 5, 60), "x x new", "x y " * 700, "", None]
    counts, total = Counter(), 0
    for text in training:
        tokens = (*words_of(text, fold=True), None)
        total += len(tokens)
        for n in (1, 2, 3):
            counts.update(tokens[i : i + n] for i in range(len(tokens) - n + 1))
    distinct = sum(len(x) == 1 for x in counts)

    @cache
    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (distinct + 1))
        return (counts[gram] + STRENGTH * chance(gram[1:])) / (counts[gram[:-1]] + STRENGTH)

    # The ids repeat: the second half has those of the first, and one is missing.
    rows = [(i, x, True) for i, x in enumerate(training)] + [(i or None, x, False if i % 2 else None) for i, x in enumerate(own)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(4)
    found = score_texts(rows, F.col("learn"), block_bytes=block_bytes, ranges=3).collect()
    expected = []
    for i, text in [*enumerate(training), *((i or None, x) for i, x in enumerate(own))]:
        tokens = (*words_of(text, fold=True), None)
        base = sum(math.log10(chance((x,))) for x in tokens)
        score = sum(math.log10(chance(tokens[max(0, j - 2) : j + 1])) for j in range(len(tokens)))
        expected.append((-1 if i is None else i, len(tokens), sum((x,) in counts for x in tokens), total, base, score))
    found = sorted((-1 if x.doc_id is None else x.doc_id, *x[1:]) for x in found)
    for one, other in zip(found, sorted(expected), strict=True):
        assert one == pytest.approx(other)


def test_quality_sample_prefers_texts_like_the_examples(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # has enough labels to learn from a half
    documents, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    found = sample_by_quality(documents, labels.where("quality = 1 and doc_id % 2 = 0"), share=0.8)
    held = found.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    kept = {q: [x.kept for x in held if x.quality == q] for q in (0, 1)}
    assert sum(kept[1]) / len(kept[1]) > 0.9 > 0.4 > sum(kept[0]) / len(kept[0])
    assert found.where("kept").count() == int(0.8 * documents.count())


def test_empty_tables(spark, empty):
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    assert learn_languages(empty) is None
    results = [
        decode_tokens(encode_texts(empty, ranks), ranks), count_tokens(empty, tokenizer_path("byte_bpe_50k.json")), find_exact_duplicates(empty), link_similar_documents(empty),
        remove_repeated_passages(empty), find_personal_data(empty), identify_languages(empty, None), score_texts(empty, F.lit(True)), sample_by_quality(empty, empty),
        find_benchmark_overlaps(empty, spark.createDataFrame([], "item_id long, text string")),
    ]
    assert all(x.count() == 0 for x in results)
