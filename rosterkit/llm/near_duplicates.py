"""Exact Jaccard self-join of word shingle sets with PartEnum signatures.

Sets are banded by size so that two sets similar enough lie in the same or neighbouring bands;
each set therefore signs for its own band and the next.  In a band of largest size R such sets
differ in at most k = 2R(1 - s)/(1 + s) shingles.  The shingles' domain is cut into parts:

* Small bands enumerate subsets.  Parts come in groups; in one group at least, two similar sets
  differ in no more than a few parts, so leaving out every choice of that many parts yields an
  equal signature.
* Large bands have more than k parts, so some part is wholly equal.  Empty parts say nothing and
  are passed over; there are `spare` more parts than needed to make up for it.  The few sets with
  more empty parts than that also sign with these, among themselves.

Sets that share a signature are compared exactly, but never all with all: first with the least
set of the signature, then only sets still in different components, with four times as many each
time.  A parity sketch of each set, which differs in no more bits than the sets do in shingles,
settles most chance meetings within the join on signatures, before a pair is written or a set read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rosterkit.llm.components import connected_components
from rosterkit.llm.store import bit_filter, stored, using
from rosterkit.llm.text import LOWER, NOT_SPACE, SpanHasher, mix, text_runs, word_spans

#: Length of a set's parity sketch, a power of two.
SKETCH_BITS = 1024


@dataclass(frozen=True)
class Band:
    """Sets of `least` to `most` shingles; `groups` of `parts` parts, of which `left_out` are left out."""

    number: int
    least: int
    most: int
    groups: int
    parts: int
    left_out: int
    spare: int


def band(number: int, least: int, percent: int) -> Band:
    """The band that starts at `least` shingles, for sets at least `percent` % similar."""
    most = max(least, 100 * least // percent)
    differ = 2 * most * (100 - percent) // (100 + percent)
    smallest = least * percent // 100
    for spare in range(2, differ // 2):
        cells = differ + 1 + spare
        empty = cells * np.exp(-smallest / cells)
        if empty + 4 * np.sqrt(empty) <= spare:
            return Band(number, least, most, cells, 1, 0, spare)
    left_out = min(differ, 3 if differ == 3 else 2)
    return Band(number, least, most, differ // (left_out + 1) + 1, {0: 1, 1: 4, 2: 5, 3: 6}[left_out], left_out, 0)


class Bands:
    """Bands for all sizes met so far."""

    def __init__(self, percent: int):
        self.percent = percent
        self.all = [band(0, 1, percent)]

    def of(self, size: int) -> int:
        while self.all[-1].most < size:
            self.all.append(band(len(self.all), self.all[-1].most + 1, self.percent))
        return int(np.searchsorted([b.most for b in self.all], size))

    def __getitem__(self, number: int) -> Band:
        while len(self.all) <= number:
            self.of(self.all[-1].most + 1)
        return self.all[number]


def shingle_sets(column: pa.Array, words: int, run_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, sorted distinct shingle hashes, and where each text's begin and the last ends."""
    for first, last, data, bounds in text_runs(column, run_bytes):
        data = LOWER[data]
        starts, ends, before = word_spans(data, bounds, NOT_SPACE)
        own = SpanHasher(data)(starts, ends)
        sizes = np.diff(before)
        found = np.where(sizes >= words, sizes - words + 1, (sizes > 0).astype(np.int64))
        text = np.repeat(np.arange(last - first), found)
        at = before[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(found) - found, found)
        hashes = np.zeros(len(text), dtype=np.uint64)
        for k in range(words):
            there = k < sizes[text]
            hashes[there] = mix(hashes[there] * np.uint64(3) + own[at[there] + k] + np.uint64(1))
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield first, hashes[new], np.searchsorted(text[new], np.arange(last - first + 1))


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set, equal for equal sets only."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(5)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def signatures(hashes: np.ndarray, bounds: np.ndarray, rows: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the non-empty sets in `rows`, the row of each, and how many its set can do without.

    That number is n for signatures in the set's own band and -1 - n for those in the next.
    """
    sizes = np.diff(bounds)[rows]
    own = np.array([bands.of(size) for size in sizes.tolist()], dtype=np.int64)
    found, of, extra = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for number in np.unique(np.concatenate([own, own + 1])).tolist():
        b, chosen = bands[number], np.flatnonzero((own == number) | (own + 1 == number))
        n, cells = len(chosen), b.groups * b.parts
        at = np.repeat(np.arange(n), sizes[chosen])
        inner = np.arange(len(at)) - np.repeat(np.cumsum(sizes[chosen]) - sizes[chosen], sizes[chosen])
        shingles = hashes[bounds[rows[chosen]][at] + inner]
        cell = ((mix(shingles ^ np.uint64(0xABCDEF)) >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64) + at * cells
        sums = np.zeros(n * cells, dtype=np.uint64)
        np.add.at(sums, cell, shingles)
        sums = mix(sums + np.tile(np.arange(cells, dtype=np.uint64), n)).reshape(n, b.groups, b.parts)
        kept = list(combinations(range(b.parts), b.parts - b.left_out))
        each = np.stack([sums[:, :, list(choice)].sum(2, dtype=np.uint64) + np.uint64(k) for k, choice in enumerate(kept)], axis=2).reshape(n, -1)
        each = mix(each + np.arange(each.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number * 1_000_003))
        signs, spare = np.ones(each.shape, dtype=bool), np.zeros(n, dtype=np.int32)
        if b.spare:
            empty = np.bincount(cell, minlength=n * cells).reshape(n, cells) == 0
            spare = np.maximum(b.spare - empty.sum(1), 0).astype(np.int32)
            signs = ~empty | (empty.sum(1, keepdims=True) > b.spare)
            each = np.where(empty, mix(each + np.uint64(1)), each)
        found.append(each[signs])
        of.append(np.repeat(rows[chosen], signs.sum(1)))
        extra.append(np.repeat(np.where(own[chosen] == number, spare, -1 - spare), signs.sum(1)))
    return np.concatenate(found).view(np.int64), np.concatenate(of), np.concatenate(extra)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of `SKETCH_BITS` bits, as 64-bit numbers."""
    odd = np.bincount((mix(shingles + np.uint64(9)) & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_shingles"))

    both = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 + percent) * both >= percent * (F.size("a_shingles") + F.size("b_shingles"))).select("a", "b"))


@using("doc_id", "text")
def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Replace `text` by `n_shingles`, `component_id` and `group_id` in every row of `docs`.

    Words are split at white space after A-Z became a-z; a text of fewer than `words` words is one
    shingle, and a null one or one without words has none and links with nothing.  Texts link
    if their sets are at least `percent` % similar by Jaccard; `component_id` is the least doc_id
    reachable by links, the row's own among them.  `group_id` names the component where doc_ids are
    not unique; it is null for a text without words.  Sets are compared by 64-bit hashes.
    Columns of these names in the input are replaced.
    """
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, ids = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for first, hashes, bounds in shingle_sets(batch, words):
                sizes[first:first + len(bounds) - 1] = np.diff(bounds)
                ids[first:first + len(bounds) - 1] = set_ids(hashes, bounds)
            yield pa.StructArray.from_arrays([pa.array(sizes), pa.array(ids)], names=["n", "id"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            done: set[int] = set()
            for _, hashes, bounds in shingle_sets(batch.column("text"), words):
                ids = set_ids(hashes, bounds)
                rows = [row for row in np.flatnonzero(np.diff(bounds)) if not (ids[row] in done or done.add(ids[row]))]
                signed, of, extra = signatures(hashes, bounds, np.array(rows, dtype=np.int64), bands)
                yield pa.RecordBatch.from_arrays([pa.array(signed), pa.array(ids[of]), pa.array(extra)], names=["signature", "set_id", "extra"])

    texts = docs.select("text")
    signed = texts.mapInArrow(sign, "signature long, set_id long, extra int")
    shared = stored(_rarest(signed), "shared-signatures")
    candidates = shared.select("set_id").distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(bit_filter(candidates, 1 << 24))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.unpackbits(wanted.value).view(bool)
        for batch in batches:
            done: set[int] = set()
            for _, hashes, bounds in shingle_sets(batch.column("text"), words):
                ids = set_ids(hashes, bounds)
                rows = [row for row in np.flatnonzero(likely[ids & ((1 << 24) - 1)] & (np.diff(bounds) > 0))
                        if not (ids[row] in done or done.add(ids[row]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array([sketch(hashes[bounds[r]:bounds[r + 1]]) for r in rows], pa.list_(pa.int64())),
                     pa.array([hashes[bounds[r]:bounds[r + 1]].view(np.int64) for r in rows], pa.list_(pa.int64()))],
                    names=["set_id", "sketch", "shingles"])

    sets = stored(texts.mapInArrow(collect, "set_id long, sketch array<long>, shingles array<long>").dropDuplicates(["set_id"])
                  .join(candidates, "set_id", "left_semi"), "shingle-sets")
    labels = _link(shared, sets, percent)
    described = stored(docs.withColumn("_set", F.arrow_udf(describe, "n long, id long")("text")).drop("text"), "described")
    labelled = described.join(labels.select(F.col("node").alias("_id"), "label"), described["_set.id"] == F.col("_id"), "left")
    labelled = labelled.withColumn("_label", F.when(F.col("_set.n") > 0, F.coalesce("label", "_set.id")))
    least = stored(labelled.where("_label is not null").groupBy(F.col("_label").alias("_of")).agg(F.min("doc_id").alias("_least"), F.count("*").alias("_n"))
                   .where("_n > 1"), "least-ids")
    kept = [c for c in docs.columns if c != "text"]
    return labelled.join(least, F.col("_label") == F.col("_of"), "left").select(
        *kept, F.col("_set.n").alias("n_shingles"), F.coalesce("_least", "doc_id").alias("component_id"), F.col("_label").alias("group_id"))


def _rarest(signed: DataFrame) -> DataFrame:
    """Signatures of several sets, without the most widely shared ones that a set can do without."""
    whole = Window.partitionBy("signature")
    shared = (signed.withColumns({"before": F.lag("set_id").over(whole.orderBy("set_id")), "low": F.min("set_id").over(whole),
                                  "high": F.max("set_id").over(whole), "holders": F.count("*").over(whole)})
              .where("low <> high and (before is null or before <> set_id)"))
    by_set = Window.partitionBy("set_id", "extra").orderBy(F.desc("holders"), "signature")
    return (shared.withColumn("place", F.row_number().over(by_set))
            .where("place > if(extra < 0, -1 - extra, extra)").select("signature", "set_id"))


def _link(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, label) of the sets that share signatures and are similar enough."""
    left, links, labels = shared, None, None

    def labelled(rows: DataFrame) -> DataFrame:
        if labels is None:
            return rows.withColumn("label", F.col("set_id"))
        return rows.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))

    sketches = sets.select("set_id", "sketch", F.size("shingles").alias("n"))
    differ = sum(F.bit_count(F.get("sketch", F.lit(k)).bitwiseXOR(F.get("a_sketch", F.lit(k)))) for k in range(SKETCH_BITS // 64))
    for turn in count():
        order = Window.partitionBy("signature").orderBy("set_id")
        ranked = stored(labelled(left).withColumn("rank", F.row_number().over(order)), "ranked")
        sketched = ranked.join(sketches, "set_id")
        first = sketched.where(F.col("rank") <= 4 ** turn).select(
            "signature", F.col("set_id").alias("a"), F.col("label").alias("of"), F.col("sketch").alias("a_sketch"), F.col("n").alias("a_n"))
        likely = (F.col("set_id") > F.col("a")) & (F.col("label") != F.col("of")) & ((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("a_n")))
        pairs = stored(sketched.join(first, "signature").where(likely).select("a", F.col("set_id").alias("b")).distinct(), "likely-pairs")
        similar = stored(_similar(pairs, sets, percent), "links")
        if labels is None or not similar.isEmpty():
            links = similar if links is None else links.union(similar)
            labels = connected_components(links)
        rest = labelled(ranked.where(F.col("rank") > 4 ** turn).select("signature", "set_id"))
        open_ones = rest.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
        left = stored(rest.join(open_ones, "signature", "left_semi").select("signature", "set_id"), "open-signatures")
        if left.isEmpty():
            return labels
