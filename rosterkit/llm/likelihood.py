"""Likelihood of texts under a unigram model over subwords, summed over all segmentations.

The pieces come from an existing vocabulary file and are never changed; the frequency ranks in
that file give their first probabilities.  Expected piece counts over the words of the corpus
then re-estimate them.  A word is a space followed by its bytes.  Pieces never cross a space, so
the probability of a text is the product of its words' probabilities and that of one end symbol,
and the lattice of a word is summed once for each distinct word of the corpus.

A word seen in learning has one more way through its lattice, as a whole.  That way has the
word's share of the learned tokens; the pieces share what Good and Turing's estimate leaves for
unseen words, the proportion of tokens whose word was seen once.

The same counts give a plain word unigram score with additive smoothing, for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

from rosterkit.llm.store import stored, using
from rosterkit.llm.text import LOWER, NOT_SPACE, SpanHasher, per_text, text_runs, word_spans

#: Words of one corpus dictionary are gathered over so many bytes before they are exchanged.
DICTIONARY_BYTES = 8 << 20
#: Added to each count of the word unigram, and to each expected count of a piece.
SMOOTHING = 0.1


@dataclass(frozen=True)
class Pieces:
    """Piece strings with natural-log probabilities, in order of their hashes."""

    strings: list[bytes]
    hashes: np.ndarray
    lengths: np.ndarray
    logp: np.ndarray


def load_pieces(path: str) -> Pieces:
    """Pieces of a sentencepiece vocabulary, each as likely as its rank predicts (Zipf's law).

    All single bytes are pieces too, so that every text has a segmentation.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rank = {bytes([b]): model.get_piece_size() for b in range(256)}
    for i in range(model.get_piece_size()):
        string = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or b" " in string[1:]):
            rank[string] = min(rank.get(string, i), 1 - model.get_score(i))
    strings = list(rank)
    joined = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array([len(s) for s in strings])
    ends = np.cumsum(lengths)
    hashes = SpanHasher(joined)(ends - lengths, ends)
    weight = 1 / (np.array([rank[s] for s in strings]) + 1.0)
    order = np.argsort(hashes)
    return Pieces([strings[i] for i in order], hashes[order], lengths[order], np.log(weight / weight.sum())[order])


class Lattices:
    """All segmentations of many words at once.

    Each word, a space before it, has a node before every byte and one after the last.  An edge
    is a piece between two nodes of a word.  Edges are kept in groups of equal distance from the
    start of the word and equal length, so that no two edges of a group end in the same node.
    """

    def __init__(self, pieces: Pieces, column: pa.Array):
        words = pc.binary_join_element_wise("", pc.fill_null(column, ""), " ")
        _, _, data, bounds = next(text_runs(words, 1 << 60))
        sizes = np.diff(bounds)
        word = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(data))
        hashes, places, ids, lengths = SpanHasher(data), [], [], []
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[pieces.hashes & np.uint64(0xFFFFF)] = True
        for length in np.unique(pieces.lengths):
            at = at[bounds[1:][word[at]] - at >= length]
            found = hashes(at, at + length)
            rows = np.flatnonzero(maybe[found & np.uint64(0xFFFFF)])
            piece = np.minimum(np.searchsorted(pieces.hashes, found[rows]), len(pieces.hashes) - 1)
            same = pieces.hashes[piece] == found[rows]
            places.append(at[rows[same]])
            ids.append(piece[same])
            lengths.append(np.full(int(same.sum()), length))
        place, self.piece, length = map(np.concatenate, (places, ids, lengths))
        step = (place + length - bounds[word[place]]) * (int(pieces.lengths.max()) + 1) + length
        order = np.argsort(step, kind="stable")
        place, length, self.piece = place[order], length[order], self.piece[order]
        self.source = place + word[place]
        self.target = self.source + length
        self.cuts = [0, *(np.flatnonzero(np.diff(step[order])) + 1), len(order)]
        self.first = bounds[:-1] + np.arange(len(sizes))
        self.last = self.first + sizes
        self.word = word[place]
        self.nodes = len(data) + len(sizes)

    def forward(self, logp: np.ndarray) -> np.ndarray:
        """Log probability of reaching each node, over all segmentations."""
        alpha = np.full(self.nodes, -np.inf)
        alpha[self.first] = 0
        for a, b in zip(self.cuts, self.cuts[1:]):
            target = self.target[a:b]
            alpha[target] = np.logaddexp(alpha[target], alpha[self.source[a:b]] + logp[self.piece[a:b]])
        return alpha

    def expected_counts(self, logp: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words."""
        alpha, beta = self.forward(logp), np.full(self.nodes, -np.inf)
        beta[self.last] = 0
        for a, b in zip(self.cuts[-2::-1], self.cuts[:0:-1]):
            source = self.source[a:b]
            beta[source] = np.logaddexp(beta[source], beta[self.target[a:b]] + logp[self.piece[a:b]])
        share = np.exp(alpha[self.source] + logp[self.piece] + beta[self.target] - alpha[self.last][self.word])
        return np.bincount(self.piece, share, len(logp))


def _parts(column: pa.Array, run_bytes: int = 1 << 18) -> Iterator[pa.Array]:
    for first, last, _, _ in text_runs(column, run_bytes):
        yield column.slice(first, last - first)


def _tokens(column: pa.Array, run_bytes: int) -> Iterator[tuple]:
    for first, last, data, bounds in text_runs(column, run_bytes):
        data = LOWER[data]
        starts, ends, before = word_spans(data, bounds, NOT_SPACE)
        yield first, last, data, starts, ends, before, SpanHasher(data)(starts, ends)


def word_counts(docs: DataFrame) -> DataFrame:
    """Every distinct lower-cased word of `text` with its hash and its count in rows where `learn` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for first, last, data, starts, ends, before, hashes in _tokens(batch.column("text"), DICTIONARY_BYTES):
                found, at, which = np.unique(hashes, return_index=True, return_inverse=True)
                counts = np.bincount(which, np.repeat(learn[first:last], np.diff(before)), len(found))
                sizes = (ends - starts)[at]
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                letters = data[np.repeat(starts[at] - offsets[:-1], sizes) + np.arange(offsets[-1])]
                words = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
                yield pa.RecordBatch.from_arrays(
                    [words.cast(pa.binary()).cast(pa.string()), pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))],
                    names=["word", "hash", "n"])

    return (docs.select("text", "learn").mapInArrow(count, "word string, hash long, n long")
            .groupBy("hash", "word").agg(F.sum("n").alias("n")))


def fit_pieces(pieces: Pieces, counts: DataFrame, rounds: int = 3) -> Pieces:
    """Re-estimate the piece probabilities from the distinct words seen in learning.

    Each word counts once, however frequent, because the lattices are there for words not seen
    before, and those are like the rare ones.
    """
    for _ in range(rounds):
        shared = counts.sparkSession.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.logp))
            for batch in batches:
                for words in _parts(batch.column("word")):
                    total += Lattices(shared.value, words).expected_counts(shared.value.logp)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["piece", "n"])

        found = (counts.where("n > 0").select("word").mapInArrow(expect, "piece long, n double")
                 .groupBy("piece").agg(F.sum("n").alias("n")).toPandas())
        expected = np.full(len(pieces.logp), SMOOTHING)
        expected[found["piece"]] += found["n"]
        pieces = replace(pieces, logp=np.log(expected / expected.sum()))
    return pieces


def _least_count(words: DataFrame, most: int) -> int:
    """A count `n` that at most `most` words reach, found from how many words there are in each sixteenth of an octave."""
    steps = (words.where("n > 0").groupBy(F.floor(16 * F.log2("n")).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"), F.max("n").alias("greatest"))
             .orderBy(F.desc("step")).collect())
    least = steps[0]["greatest"] + 1 if steps else 1
    for step in steps:
        most -= step["words"]
        if most < 0:
            break
        least = step["least"]
    return least


def score_texts(docs: DataFrame, learn: Column, vocabulary: str, frequent_words: int = 100_000) -> DataFrame:
    """Add the likelihood columns to every row of `docs`, learning from rows where `learn` is true.

    `n_tokens` counts words and one end, `n_known` those seen in learning, `train_tokens` all
    tokens learned from; `base_score` is the smoothed word unigram's log10 probability and
    `score` that of the subword lattices.  A null text is an empty one: it is just an end.
    Repeated rows each get their scores.  `vocabulary` is the path of a sentencepiece file on
    the driver.

    The `frequent_words` most frequent words are looked up in the tasks; each text's other words
    are joined with the counts, so no table that grows with the corpus is broadcast.  Columns of the
    added names in the input are replaced.
    """
    return _score_texts(docs.withColumn("_learn", F.coalesce(learn, F.lit(False))), vocabulary, frequent_words)


@using("text", "_learn")
def _score_texts(docs: DataFrame, vocabulary: str, frequent_words: int) -> DataFrame:
    spark = docs.sparkSession
    rows = docs.withColumnRenamed("_learn", "learn")
    counts = stored(word_counts(rows), "word-counts")
    texts = rows.where("learn").count()
    words, distinct = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = words + texts, distinct + (texts > 0)
    pieces = fit_pieces(load_pieces(vocabulary), counts)
    shared_pieces = spark.sparkContext.broadcast(pieces)
    unseen = (counts.where("n = 1").count() + SMOOTHING) / (tokens + 2 * SMOOTHING)
    total = np.log10(tokens + SMOOTHING * (distinct + 1)) if tokens else np.log10(SMOOTHING)

    def log_marginals(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pieces = shared_pieces.value
        for words, n in batches:
            by_pieces = [np.zeros(0)]
            for part in _parts(words):
                lattices = Lattices(pieces, part)
                by_pieces.append(lattices.forward(pieces.logp)[lattices.last])
            with np.errstate(divide="ignore"):
                whole = np.log((1 - unseen) * n.to_numpy() / max(tokens, 1))
            yield pa.array(np.logaddexp(np.concatenate(by_pieces) + np.log(unseen), whole) / np.log(10))

    scored = stored(counts.select(
        "hash", "n", (F.log10(F.col("n") + SMOOTHING) - F.lit(float(total))).alias("base"),
        F.arrow_udf(log_marginals, "double")("word", "n").alias("score")), "word-scores")
    top = scored.where(F.col("n") >= _least_count(scored, frequent_words)).toPandas().sort_values("hash")
    shared_top = spark.sparkContext.broadcast({c: top[c].to_numpy() for c in top})

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        top = shared_top.value
        values = np.stack([top["base"], top["score"], top["n"] > 0], axis=1)
        for batch in batches:
            sums, sizes = np.zeros((len(batch), 3)), np.zeros(len(batch), np.int64)
            others, ends = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
            for first, last, _, _, _, before, hashes in _tokens(batch, 1 << 20):
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(top["hash"], hashes), max(0, len(top["hash"]) - 1))
                found = top["hash"][at] == hashes if len(top["hash"]) else np.zeros(len(hashes), bool)
                picked = np.zeros((len(hashes), 3))
                picked[found] = values[at[found]]
                sums[first:last], sizes[first:last] = per_text(picked, before), np.diff(before)
                ends.append(ends[-1][-1] + np.concatenate([[0], np.cumsum(~found)])[before[1:]])
                others.append(hashes[~found])
            rest = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(others)))
            yield pa.StructArray.from_arrays([pa.array(sizes), *map(pa.array, sums.T), rest],
                                             names=["words", "base", "score", "known", "rest"])

    looked = F.arrow_udf(look_up, "words long, base double, score double, known double, rest array<long>")("text")
    parts = stored(rows.withColumn("_of", looked).withColumn("_row", F.monotonically_increasing_id()).drop("text", "learn"), "text-words")
    rest = (parts.select("_row", F.explode("_of.rest").alias("hash")).join(scored, "hash")
            .groupBy("_row").agg(F.sum("base").alias("_base"), F.sum("score").alias("_score"),
                                 F.sum((F.col("n") > 0).cast("long")).alias("_known")))

    def plus(field: str, other: str) -> Column:
        return F.col(f"_of.{field}") + F.coalesce(F.col(other), F.lit(0))

    return parts.join(rest, "_row", "left").withColumns({
        "n_tokens": F.col("_of.words") + 1,
        "n_known": (plus("known", "_known") + int(texts > 0)).cast("long"),
        "train_tokens": F.lit(tokens).cast("long"),
        "base_score": plus("base", "_base") + float(np.log10(texts + SMOOTHING) - total),
        "score": plus("score", "_score") + float(np.log10((1 - unseen) * max(texts, SMOOTHING) / max(tokens, 1))),
    }).drop("_row", "_of", "_base", "_score", "_known")
