"""Word n-gram language model, walked as a weighted automaton with failure arcs.

Every text is its words, folded to lower case (A-Z), and one end token. All words, pairs
and triples of the training texts are counted; none is left out. A state is a history of
up to two words that the training texts have. It has an arc for each word that follows
the history there, and a failure arc to the history without its first word, at the price
of a backoff weight. With ``c`` occurrences of the history ``h``, a word has probability
``(c(h word) + strength * p) / (c(h) + strength)``, where ``p`` is its probability after
the shorter history, so the probabilities after any history add up to 1.

The whole automaton fits no machine. Texts are spread over blocks; each block asks for the
counts of the n-grams in it, which meet in an exchange by hash, one length after another.
Then it builds the part of the automaton that its texts can reach, and walks it from left
to right.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.exchange import Steps, pack, range_of, ranges_for, text_size, unpack
from eventlens.llm.words import mix, release_memory, split_words

END = np.uint64(0xE5D0E5D0E5D0E5D1)
LONGEST = 3
#: Weight of the shorter history, in occurrences of the longer one.
STRENGTH = 20.0
#: Text that one block holds, about.
BLOCK_BYTES = 4 << 20
BYTES_PER_WORD = 6
#: Tokens that the walk takes one after another; stretches of this length go side by side.
STRETCH = 256
_TURN = 19


def token_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and where each text begins."""
    words = split_words(texts, fold_case=True)
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def grams(tokens: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the keys of all n-grams within one text, and where they begin."""
    starts, keys = np.arange(len(tokens)), tokens
    ends = np.repeat(bounds[1:], np.diff(bounds))
    yield keys, starts
    for n in range(2, LONGEST + 1):
        inside = starts + n <= ends[starts]
        starts, history = starts[inside], keys[inside]
        keys = mix((history << np.uint64(_TURN) | history >> np.uint64(64 - _TURN)) ^ tokens[starts + n - 1])
        yield keys, starts


def _planes(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts with the lowest byte apart from the others, which are nearly always 0 and compress well."""
    return {"few": counts.astype(np.uint8), "many": counts >> 8}


def _counts(table: pa.Table) -> np.ndarray:
    return unpack(table.column("many"), np.int64) << 8 | unpack(table.column("few"), np.uint8)


def _upper(n: int) -> type:
    """Type of a key's upper half: words are told apart by 64 bits, longer n-grams by 48 and their range."""
    return np.uint32 if n == 1 else np.uint16


class Automaton:
    """States and arcs that the texts of one block can reach.

    State 0 is the empty history and has an arc for every word of the block. Arcs are
    sorted by state and word. A text's end leads back to state 0.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, counts: np.ndarray, size: float, strength: float) -> None:
        self.shorter, self.backoff = [np.zeros(1, np.int64)], [np.zeros(1)]
        arcs, steps, targets = [], [], []
        at, chance, known, first_state = None, None, None, 0
        for n, (keys, starts) in enumerate(grams(tokens, bounds), 1):
            keys, first, where = np.unique(keys, return_index=True, return_inverse=True)
            begin, (times, counts) = starts[first], np.split(counts, [len(keys)])
            if n == 1:
                self.words, self.counts, self.end = where, times, np.searchsorted(keys, END)
                source = shorter = np.zeros(len(keys), np.int64)
                probability = (times + 0.5) / size
                kept = np.ones(len(keys), bool)
            else:
                before, after = at[begin], at[begin + 1]
                source, shorter = first_state + before, first_state + after
                probability = (times + strength * chance[after]) / (known[before] + strength)
                kept = times > 0
            last = self.words[begin + n - 1]
            if n < LONGEST:
                first_state = sum(map(len, self.shorter))
                target = np.where(times > 0, first_state + np.arange(len(keys)), 0)
                self.shorter.append(shorter)
                self.backoff.append(np.log10(strength / (times + strength)))
            else:
                target = shorter
            target = np.where(last == self.end, 0, target)
            arcs.append((source * len(self.counts) + last)[kept])
            steps.append(np.log10(probability[kept]))
            targets.append(target[kept])
            at, chance, known = np.full(len(tokens), -1), probability, times
            at[starts] = where
        arcs = np.concatenate(arcs)
        order = np.argsort(arcs)
        self.arcs, self.steps, self.targets = arcs[order], np.concatenate(steps)[order], np.concatenate(targets)[order]
        self.shorter, self.backoff = np.concatenate(self.shorter), np.concatenate(self.backoff)

    def walk(self) -> np.ndarray:
        """Log10 probability of every token, from left to right.

        The state depends on the last two words only, so each stretch of tokens starts two
        words early and then goes on as if it had come all the way.
        """
        early, total = LONGEST - 1, len(self.words)
        stretches = math.ceil(total / STRETCH)
        words = np.full(early + stretches * STRETCH, self.end)
        words[early : early + total] = self.words
        begins, state = np.arange(stretches) * STRETCH, np.zeros(stretches, np.int64)
        logs = np.zeros((early + STRETCH, stretches))
        for step, log in enumerate(logs):
            word, moving = words[begins + step], np.arange(stretches)
            while len(moving):
                wanted = state[moving] * len(self.counts) + word[moving]
                arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
                found = self.arcs[arc] == wanted
                log[moving[found]] += self.steps[arc[found]]
                state[moving[found]] = self.targets[arc[found]]
                moving = moving[~found]
                log[moving] += self.backoff[state[moving]]
                state[moving] = self.shorter[state[moving]]
        return logs[early:].T.ravel()[:total]


def score_texts(
    documents: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", strength: float = STRENGTH, block_bytes: int = BLOCK_BYTES, ranges: int | None = None
) -> DataFrame:
    """Learn from the documents that meet ``training``, and score the whole text of every document.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one row for each
    row of ``documents``, also for repeated or missing ids. ``n_known`` tokens occur in the
    training texts, which have ``train_tokens`` in all. ``base_score`` takes each token by itself; ``score`` is the
    automaton's log10 probability. A null text counts as empty: one end token. A null
    ``training`` counts as false. ``block_bytes`` and ``ranges`` have no effect on the scores.
    """
    size = text_size(documents, text)
    ranges = ranges or ranges_for(size / BYTES_PER_WORD)
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    # Training texts have blocks of their own: their counts are hardly ever 0, all others always.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(math.ceil(size / block_bytes) or 1)) * 2 + F.col("training").cast("int")
    rows = rows.withColumn("block", block)

    def ask(n: int) -> Callable[[pa.Table], pa.Table]:
        def ask(table: pa.Table) -> pa.Table:
            """One row per range with the keys of the block's n-grams and their training occurrences."""
            release_memory()
            tokens, bounds = token_sequence(table.column("text").combine_chunks())
            keys, counts = np.unique(next(islice(grams(tokens, bounds), n - 1, None))[0], return_counts=True)
            counts *= table.column("training")[0].as_py()
            halves = {"lower": keys.astype(np.uint32), "upper": (keys >> np.uint64(32)).astype(_upper(n))}
            asked = pa.Table.from_batches([pack((n - 1) * ranges + range_of(keys, ranges), "range", halves | _planes(counts))])
            return asked.add_column(0, "block", pa.array(np.full(asked.num_rows, table.column("block")[0].as_py())))

        return ask

    def answer(asked: pa.Table) -> pa.Table:
        """The total of every key asked for, in the order of the question."""
        release_memory()
        n = asked.column("range")[0].as_py() // ranges + 1
        keys = unpack(asked.column("upper"), _upper(n)).astype(np.uint64) << np.uint64(32) | unpack(asked.column("lower"), np.uint32)
        keys, where = np.unique(keys, return_inverse=True)
        counts = np.bincount(where, _counts(asked), len(keys)).astype(np.int64)
        lengths = pc.binary_length(asked.column("few")).to_numpy()
        totals = pack(np.repeat(np.arange(len(lengths)), lengths), "row", _planes(counts[where]))
        tokens, words = np.zeros((2, len(lengths)), np.int64)
        if n == 1:
            tokens[0], words[0] = counts.sum(), np.count_nonzero(counts)
        return pa.table({"block": asked.column("block"), "range": asked.column("range"), "few": totals.column("few"), "many": totals.column("many"), "tokens": tokens, "words": words})

    steps, answers = Steps(documents.sparkSession), []
    for n in range(1, LONGEST + 1):
        questions = rows.groupBy("block").applyInArrow(ask(n), "block long, range int, lower binary, upper binary, few binary, many binary")
        answers.append(steps.write(f"gram_counts_{n}", questions.groupBy("range").applyInArrow(answer, "block long, range int, few binary, many binary, tokens long, words long")))
    answers = reduce(DataFrame.union, answers)
    total, distinct = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("words")).first())

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        release_memory()
        counts = _counts(answers.sort_by("range"))
        tokens, bounds = token_sequence(texts.column("text").combine_chunks())
        automaton = Automaton(tokens, bounds, counts, total + 0.5 * (distinct + 1), strength)
        seen = automaton.counts[automaton.words]
        base = np.log10((seen + 0.5) / (total + 0.5 * (distinct + 1)))
        known, base, score = (np.add.reduceat(x, bounds[:-1]) for x in ((seen > 0).astype(np.int64), base, automaton.walk()))
        return pa.table({"doc_id": texts.column("doc_id"), "n_tokens": np.diff(bounds), "n_known": known, "train_tokens": np.full(len(known), total), "base_score": base, "score": score})

    found = rows.drop("training").groupBy("block").cogroup(answers.select("block", "range", "few", "many").groupBy("block"))
    return found.applyInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
