"""Toxicity after undoing obfuscated spelling by a noisy channel.

Words may be disguised with look-alike signs (1d10t), separators (i.d.i.o.t, i d i o t) or
repeated letters (idiooot).  Each such token spans a lattice: a sign may stand for itself or a
letter, a separator or repeated letter may be dropped.  Viterbi decoding under a character
trigram model of the corpus finds the likeliest plain word.  Texts are then scored by markers:
words and word beginnings, plain or restored, that mark toxic texts in the labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rosterkit.llm.text import LOWER, NOT_SPACE, SpanHasher, text_runs, word_spans

#: Letters that a sign may stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
SEPARATORS = ".-_*~'`,;:/\\ "
#: Log10 costs of the channel: showing a letter as a sign, adding a separator, repeating a letter.
SIGN, SEPARATOR, REPEAT = -0.7, -0.2, -0.7
#: Lengths in bytes of the word beginnings that can be markers, besides whole words.
BEGINNINGS = (4, 5, 6)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True
_SIGN = np.zeros(256, dtype=bool)
_SIGN[[ord(c) for c in LOOKS_LIKE if ord(c) < 128]] = True
_MARK = ~_LETTER & NOT_SPACE & ~_SIGN
_MARK[48:58] = False


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


@dataclass(frozen=True)
class Toxicity:
    """Log10 probabilities of a character after two others, the markers' hashes and weights, and their calibration.

    Characters are a-z as 1 to 26, others as 27, and 0 for the start and end of a word.  The
    log-odds of a text with markers are its strongest and its summed weight, times the first two
    numbers of `calibration`, plus the third.
    """

    trigrams: np.ndarray
    markers: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray


class Decoder:
    """The likeliest plain word behind a disguised token."""

    def __init__(self, trigrams: np.ndarray):
        self.logp = trigrams.tolist()
        self.decode = lru_cache(maxsize=100_000)(self._decode)

    def _decode(self, token: str) -> str:
        best = {(0, 0): (0.0, None, "")}
        for sign in token:
            after: dict = {}
            plain = [(sign, 0.0)] if sign.isalpha() else []
            plain += [(letter, SIGN) for letter in LOOKS_LIKE.get(sign, "")]
            for (a, b), way in best.items():
                score, _, last = way
                for letter, cost in plain:
                    c = _code(letter)
                    new = score + cost + self.logp[a][b][c]
                    if (b, c) not in after or after[b, c][0] < new:
                        after[b, c] = (new, way, letter)
                dropped = REPEAT if sign == last and sign.isalpha() else SEPARATOR if not sign.isalnum() else None
                if dropped is not None and ((a, b) not in after or after[a, b][0] < score + dropped):
                    after[a, b] = (score + dropped, *way[1:])
            best = after or best
        way = max(((score + self.logp[a][b][0], (score, back, last)) for (a, b), (score, back, last) in best.items()), key=lambda x: x[0])[1]
        letters = []
        while way is not None:
            letters.append(way[2])
            way = way[1]
        return "".join(reversed(letters))


def disguised(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of tokens, or runs of single letters and signs, that may hide a word; `data` is lower-cased."""
    starts, ends, before = word_spans(data, bounds, NOT_SPACE)
    if not len(starts):
        return starts, ends
    letter = _LETTER[data]
    after = np.append(letter[1:], False)
    odd = (_SIGN | _MARK)[data] & after & np.append(False, (letter | _SIGN[data])[:-1])
    odd |= _SIGN[data] & (after | np.append(False, letter[:-1]))
    same = np.append(data[1:] == data[:-1], False) & letter
    odd |= same & ((data < 128) | np.append(same[1:], False))
    total = np.concatenate([[0], np.cumsum(odd)])
    chosen = total[ends] > total[starts]
    found = [(starts[chosen], ends[chosen])]
    letters = np.concatenate([[0], np.cumsum(letter[starts])])
    for spelled in (letter, letter | _SIGN[data]):
        single = (ends - starts == 1) & spelled[starts]
        joined = single[1:] & single[:-1] & (starts[1:] - ends[:-1] == 1)
        joined[before[1:-1][(before[1:-1] > 0) & (before[1:-1] < len(starts))] - 1] = False
        edges = np.diff(np.concatenate([[0], joined.astype(np.int8), [0]]))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = (last - first >= 3) & (letters[last + 1] > letters[first])
        found.append((starts[first[long]], ends[last[long]]))
    return tuple(map(np.concatenate, zip(*found)))


def _marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word and word beginning."""
    starts, ends, before = word_spans(data, bounds, _LETTER)
    text, hasher = np.repeat(np.arange(len(bounds) - 1), np.diff(before)), SpanHasher(data)
    texts, hashes = [text], [hasher(starts, ends)]
    for size in BEGINNINGS:
        long = np.flatnonzero(ends - starts > size)
        texts.append(text[long])
        hashes.append(hasher(starts[long], starts[long] + size) + np.uint64(size))
    return np.concatenate(texts), np.concatenate(hashes)


def _all_marks(column: pa.Array, decoder: Decoder) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash of the words and beginnings of runs of texts, as they stand and restored."""
    for first, _, data, bounds in text_runs(column):
        data = LOWER[data]
        texts, hashes = _marks(data, bounds)
        starts, ends = disguised(data, bounds)
        restored = [decoder.decode(data[a:b].tobytes().decode("utf-8", "ignore")).encode() for a, b in zip(starts, ends)]
        if restored:
            of = np.searchsorted(bounds, starts, "right") - 1
            sizes = np.concatenate([[0], np.cumsum([len(word) for word in restored])])
            more, others = _marks(np.frombuffer(b"".join(restored), np.uint8), sizes)
            texts, hashes = np.concatenate([texts, of[more]]), np.concatenate([hashes, others])
        yield first + texts, hashes


def _evidence(column: pa.Array, model: Toxicity, decoder: Decoder) -> np.ndarray:
    """Strongest and summed weight of the different markers in each text; many weak ones then never pass for a strong one."""
    total = np.zeros((len(column), 2))
    if not len(model.markers):
        return total
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[model.markers & 0xFFFFF] = True
    for texts, hashes in _all_marks(column, decoder):
        hashes = hashes.view(np.int64)
        likely = np.flatnonzero(maybe[hashes & 0xFFFFF])
        at = np.searchsorted(model.markers, hashes[likely])
        at[at == len(model.markers)] = 0
        hit = model.markers[at] == hashes[likely]
        pairs = np.unique(np.stack([texts[likely[hit]], at[hit]], axis=1), axis=0)
        np.maximum.at(total[:, 0], pairs[:, 0], model.weights[pairs[:, 1]])
        total[:, 1] += np.bincount(pairs[:, 0], model.weights[pairs[:, 1]], len(total))
    return total


def calibrate(evidence: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Slopes and offset of the log-odds that fit best where `toxic` of `n` texts have that evidence.

    One more text of either kind is assumed, so the fit stays finite when all are of one kind.
    More evidence never lowers the odds: a slope that would be negative is 0.
    """
    if not len(n):
        return np.zeros(evidence.shape[1] + 1)
    scale = np.append(evidence.max(axis=0), 1.0)
    x = np.column_stack([evidence, np.ones(len(n))]) / scale
    yes, no = toxic.sum(), (n - toxic).sum()
    wanted = toxic * (yes + 1) / (yes + 2) + (n - toxic) / (no + 2)

    def loss(w: np.ndarray) -> float:
        return float(n @ np.logaddexp(0, x @ w) - wanted @ (x @ w) + 5e-4 * w @ w)

    while True:
        w = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-(x @ w)))
            step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + 1e-3 * np.eye(len(w)), x.T @ (n * p - wanted) + 1e-3 * w)
            while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
                step /= 2
            w = w - step
            if np.abs(step).max() < 1e-6:
                break
        if (w[:-1] >= 0).all():
            return w / scale
        x[:, np.argmin(w[:-1])] = 0


def learn_toxicity(labelled: DataFrame) -> Toxicity:
    """Learn from columns `text` and `toxic` (0 or 1); rows with a null in either are left out.

    A word or beginning is a marker if it is more frequent in toxic texts, by so much that none of
    all words would be expected to get there by chance.  Its weight is by how much it raises the
    log-odds.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic is not null")

    def trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28 ** 3, dtype=np.int64)
        codes = np.where(_LETTER, 27, 0)
        codes[97:123] = np.arange(1, 27)
        for batch in batches:
            for _, _, data, _ in text_runs(batch.column("text")):
                c = np.concatenate([[0, 0], codes[LOWER[data]], [0]])
                a = np.where(c[1:-1] == 0, 0, c[:-2])
                keep = (c[1:-1] > 0) | (c[2:] > 0)
                total += np.bincount(((a * 28 + c[1:-1]) * 28 + c[2:])[keep], minlength=28 ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    grams = rows.select("text").mapInArrow(trigrams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(28 ** 3)
    table[grams["gram"]] = grams["n"]
    table = table.reshape(28, 28, 28) + 0.01
    logp = np.log10(table / table.sum(2, keepdims=True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(logp)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for texts, hashes in _all_marks(batch.column("text"), decoder):
                order = np.lexsort((texts, hashes))
                texts, hashes = texts[order], hashes[order]
                new = np.append(True, (np.diff(hashes) != 0) | (np.diff(texts) != 0))[:len(texts)]
                found, at = np.unique(hashes[new], return_inverse=True)
                marked = np.bincount(at, toxic[texts[new]], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(marked), pa.array(np.bincount(at, minlength=len(found)))],
                                                 names=["hash", "marked", "n"])

    texts, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (toxic + 1) / (texts + 2)
    counts = (rows.mapInArrow(count, "hash long, marked long, n long")
              .groupBy("hash").agg(F.sum("marked").alias("marked"), F.sum("n").alias("n")).where(F.col("marked") > rate * F.col("n")).persist())
    share_toxic, clean = F.col("marked") / F.col("n"), F.col("n") - F.col("marked")
    surprise = F.col("marked") * F.log(share_toxic / rate) + F.when(clean > 0, clean * F.log((1 - share_toxic) / (1 - rate))).otherwise(0.0)
    found = counts.where(surprise >= float(np.log(max(1, counts.count())) + 3)).toPandas().sort_values("hash")
    counts.unpersist()
    weights = np.log((found["marked"] + rate) / (found["n"] - found["marked"] + 1 - rate)) - np.log(rate / (1 - rate))
    model = Toxicity(logp, found["hash"].to_numpy(np.int64), weights.to_numpy(float), np.zeros(3))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(logp)
        for batch in batches:
            strongest, total = _evidence(batch.column("text"), model, decoder).round(2).T
            yield pa.RecordBatch.from_arrays([pa.array(strongest), pa.array(total), batch.column("toxic")], names=["strongest", "total", "toxic"])

    fit = (rows.mapInArrow(weigh, "strongest double, total double, toxic int").where("total > 0")
           .groupBy("strongest", "total").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas().astype(float))
    return replace(model, calibration=calibrate(fit[["strongest", "total"]].to_numpy(), fit["toxic"].to_numpy(), fit["n"].to_numpy()))


def score_toxicity(docs: DataFrame, model: Toxicity, threshold: float = 0.3) -> DataFrame:
    """Add `score`, the probability that `text` is toxic given its markers, and `predicted`.

    `predicted` is 1 from `threshold` on, else 0.  A null or empty text, or one without markers,
    scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        decoder = Decoder(model.trigrams)
        for batch in batches:
            evidence = _evidence(batch, model, decoder)
            odds = evidence @ model.calibration[:2] + model.calibration[2]
            yield pa.array(np.where(evidence[:, 1] > 0, 1 / (1 + np.exp(-odds)), 0.0))

    scored = docs.withColumn("score", F.arrow_udf(score, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
