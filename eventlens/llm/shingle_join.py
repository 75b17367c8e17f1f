"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Two sets whose similarity reaches the threshold differ in at most H shingles, and H
follows from their sizes. Sizes fall into bands, and for each band the hash values of
all shingles are cut into H + 1 + slack segments. Two similar sets then agree fully on
more than ``slack`` segments, so it is enough to compare documents that have a whole
segment in common. How a document is indexed depends on the cost of its segments:

- An empty segment would meet every other empty one. A document with at most
  ``slack`` of them leaves them out: one more segment must agree, and it isn't empty.
- A document with more empty segments leaves them out too if its sizes prove that a
  partner differs by a single shingle in some segment of two or more. It then also
  indexes each such segment with one shingle deleted.
- If not even that is certain, it indexes its empty segments as well.
- Segments that many documents share, such as parts of a common passage, are costly
  too. Once the keys are counted, a document whose common and empty segments together
  are within ``slack`` gives up the common ones, for the same reason.

Documents under one key are compared with a common centre first. What that links
needs no more comparing; only pairs still in different components are checked
further: one by one around small centres, and as products of membership matrices, in
blocks of bounded size, around large ones. So a large group of near copies costs about
one comparison per copy, and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.exchange import Steps, id_list, meet, ranges_for, send, sent_schema, text_size, without
from eventlens.llm.words import mix, release_memory, span_hashes, split_words, text_slices
from eventlens.session import materialize

#: Ratio of the largest to the smallest size in a band.
BAND_RATIO = 1.5
#: Documents around a centre up to which open pairs are listed; beyond, blocks are compared.
SMALL_GROUP = 12
BLOCK = 500
#: Distinct shingles whose membership matrix is multiplied at a time.
COLUMNS = 2048
#: Documents under a key from which on it is costly.
COMMON = 4
BYTES_PER_SHINGLE = 6


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words."""
    table = split_words(texts, fold_case=True)
    for begin, end in zip(table.bounds[:-1], table.bounds[1:], strict=True):
        if begin == end:
            yield np.zeros(0, np.uint64)
            continue
        starts = np.arange(end - begin - words + 1) if end - begin >= words else np.zeros(1, np.int64)
        yield np.unique(span_hashes(table.hashes[begin:end], starts, np.minimum(starts + words, end - begin)))


def most_different(a: int, b: int, percent: int) -> int:
    """Most elements that two sets of these sizes may not share at this similarity."""
    return (100 - percent) * (a + b) // (100 + percent)


def size_bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Bands in which a set of this size may meet a partner, each with its largest size."""
    band, top = 0, 1
    while top < size:
        band, top = band + 1, max(top + 1, int(top * BAND_RATIO))
    yield band, top
    while size * 100 // percent > top:
        band, top = band + 1, max(top + 1, int(top * BAND_RATIO))
        yield band, top


def segment_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of which two similar sets always share one; see the module's text.

    With each key come its band, and how many common keys the set can do without there.
    """
    found, size = [], len(shingles)
    spread = mix(shingles)
    for band, top in size_bands(size, percent):
        different = most_different(top, top, percent)
        slack = different // 5 + 1
        segments = different + 1 + slack
        edges = (np.arange(segments + 1, dtype=np.float64) * (2.0**64 / segments))[1:-1].astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [size]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
        content, lengths = sums[cuts[1:]] - sums[cuts[:-1]], np.diff(cuts)
        labels = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
        empty, short = int((lengths == 0).sum()), int((lengths <= 1).sum())
        full = np.ones(segments, bool)
        if empty <= slack:
            full = lengths > 0
        else:
            long = np.repeat(lengths > 1, lengths)
            owner = np.repeat(np.arange(segments), lengths)[long]
            found.append((np.unique(mix(content[owner] - spread[long] + labels[owner])), band, -1))
            if segments + 1 + slack - 2 * empty > short:
                full = lengths > 0
        found.append((mix(content[full] + labels[full]), band, slack - empty))
    counts = [len(keys) for keys, _, _ in found]
    return np.concatenate([x[0] for x in found]), np.repeat([x[1] for x in found], counts).astype(np.int8), np.clip(np.repeat([x[2] for x in found], counts), -1, 2**15 - 1).astype(np.int16)


def _fingerprints(documents: DataFrame, words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = list(shingle_sets(batch.column("text"), words))
            prints = [np.array([mix(x).sum(dtype=np.uint64), mix(x + np.uint64(1)).sum(dtype=np.uint64)]).tobytes() for x in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(prints, pa.binary())], names=["doc_id", "n_shingles", "print"])

    return documents.mapInArrow(read, "doc_id long, n_shingles long, print binary")


def _members(documents: DataFrame, words: int, percent: int, ranges: int) -> DataFrame:
    """``key, doc_id, size, band, spare`` of every key that two or more documents share."""
    types = {"keys": np.uint64, "documents": np.int64, "sizes": np.int32, "bands": np.int8, "spares": np.int16}

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, parts = batch.column("doc_id").to_numpy(zero_copy_only=False), []
            for i, shingles in zip(ids, shingle_sets(batch.column("text"), words), strict=True):
                if len(shingles):
                    keys, bands, spares = segment_keys(shingles, percent)
                    parts.append((keys, np.full(len(keys), i), np.full(len(keys), len(shingles), np.int32), bands, spares))
            if parts:
                columns = dict(zip(types, map(np.concatenate, zip(*parts, strict=True)), strict=True))
                yield from send(ranges=ranges, **columns)

    def rows(entries: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        entries["keys"] = entries["keys"].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in entries.values()], names=["key", "doc_id", "size", "band", "spare"])

    sent_rows = documents.mapInArrow(sent, sent_schema(*list(types)[1:]))
    return meet(sent_rows, types, rows, "key long, doc_id long, size int, band byte, spare short")


def _without_spared(members: DataFrame) -> DataFrame:
    """Leave out the common keys of documents that can do without all of theirs in a band.

    ``members`` says of each key whether it is common.
    """
    spared = members.groupBy("doc_id", "band").agg((F.sum(F.col("common").cast("int")) <= F.min("spare")).alias("spared"))
    return members.join(spared, ["doc_id", "band"]).where("not (common and spared)").select("key", "doc_id", "size")


def _sets(documents: DataFrame, words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [x.view(np.int64) for x in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return documents.mapInArrow(read, "doc_id long, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", (F.size("left") + F.size("right")).alias("total"), shared.alias("shared"))
        .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent)
        .select("a", "b")
    )


def _compare_block(rows: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar documents of one block, as few as that needs."""
    release_memory()
    sets = rows.column("shingles").combine_chunks()
    offsets = sets.offsets.to_numpy()
    owner = np.repeat(np.arange(len(sets)), np.diff(offsets))
    _, element, count = np.unique(sets.values.to_numpy()[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True)
    owner, element = owner[count[element] > 1], element[count[element] > 1]
    column = np.unique(element, return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        part = (column >= first) & (column < first + COLUMNS)
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[part], column[part] - first] = 1
        shared += holds @ holds.T
    sizes = np.diff(offsets)
    similar = shared * 100 >= (sizes[:, None] + sizes[None, :] - shared) * percent

    ids, links, left = rows.column("doc_id").to_numpy(), [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        reached = [root] if left[root] else []
        left[root] = False
        for at in reached:  # grows while it runs
            near = np.flatnonzero(similar[at] & left)
            left[near] = False
            reached.extend(near.tolist())
        links += [(ids[root], ids[i]) for i in reached[1:]]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _compare_large_groups(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within groups of many documents: every two of their blocks meet in a task's group of their own."""
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    blocks = rows.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).select("centre", "doc_id", F.explode(pairs).alias("pair"))
    return blocks.join(sets, "doc_id").groupBy("centre", "pair").applyInArrow(lambda block: _compare_block(block, percent), "a long, b long")


def _link(steps: Steps, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of all documents that are similar to another one under a common key."""
    centres = members.groupBy("key").agg(F.min(F.struct("doc_id", "size")).alias("centre"))
    grouped = members.join(centres, "key").where("doc_id <> centre.doc_id")
    grouped = steps.write("centres", grouped.select(F.col("centre.doc_id").alias("centre"), F.col("centre.size").alias("centre_size"), "doc_id", "size").distinct())
    steps.remove("members")
    pairs = grouped.where(_alike("size", "centre_size", percent)).select(F.col("centre").alias("a"), F.col("doc_id").alias("b"))
    links = steps.write("similar", _similar(pairs, sets, percent))
    names = connected_components(links)

    # A centre has met all of its group; what is left are pairs of other members.
    named = grouped.join(names.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    groups = named.groupBy("centre").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    undecided = steps.write("undecided", named.join(groups.select("centre", "n"), "centre"))
    steps.remove("centres")
    sets = sets.join(id_list(undecided.select("doc_id")), "doc_id", "left_semi")
    small = undecided.where(F.col("n") <= SMALL_GROUP)
    other = small.select("centre", F.col("doc_id").alias("b"), F.col("component").alias("other"), F.col("size").alias("other_size"))
    pairs = small.join(other, "centre").where("component < other").where(_alike("size", "other_size", percent))
    pairs = pairs.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()
    # One after the other, so that only one of them has shuffle files at a time.
    more = steps.write("similar_in_small_groups", _similar(pairs, sets, percent))
    more = more.union(steps.write("similar_in_large_groups", _compare_large_groups(undecided.where(F.col("n") > SMALL_GROUP), sets, percent)))
    if not more.isEmpty():
        names = connected_components(links.union(more))
    steps.remove("similar", "similar_in_small_groups", "similar_in_large_groups")
    return names


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def link_similar_documents(documents: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Texts are folded to lower case (A-Z). A text of fewer than ``words`` words has its
    whole sequence as its one shingle; a null text or one without words has none and
    stays alone. Returns ``doc_id, n_shingles, component_id``: the smallest id that
    links reach, and the document's own where there are none. ``doc_id`` must be
    unique; rows without one are left out. Other columns are ignored.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    prints = materialize(_fingerprints(documents, words), "fingerprints")
    classes = materialize(prints.where("n_shingles > 0").groupBy("n_shingles", "print").agg(F.min("doc_id").alias("first_id")), "classes")
    copies = prints.join(classes, ["n_shingles", "print"]).where("doc_id <> first_id")
    firsts = without(documents, copies)
    ranges = ranges_for(text_size(documents, "text") / BYTES_PER_SHINGLE * (100 - percent) / 40)
    steps = Steps(documents.sparkSession)
    shared = steps.write("shared_keys", _members(firsts, words, percent, ranges))
    common = shared.groupBy("key").agg((F.count("*") >= COMMON).alias("common"))
    counted = steps.write("counted_keys", shared.join(common, "key"))
    steps.remove("shared_keys")
    members = steps.write("members", _without_spared(counted))
    steps.remove("counted_keys")
    sets = steps.write("shingles", _sets(documents.join(id_list(members.select("doc_id")), "doc_id", "left_semi"), words))
    names = _link(steps, members, sets, percent).withColumnRenamed("node", "first_id")
    steps.remove("shingles", "undecided")
    placed = prints.join(classes, ["n_shingles", "print"], "left").join(names, "first_id", "left")
    return placed.select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
