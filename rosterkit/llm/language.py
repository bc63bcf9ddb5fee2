"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to three bytes.  A byte costs
-log2(count / (total + distinct)) bits in the longest known context; a byte not seen there
first pays the escape, -log2(distinct / (total + distinct)), and is then coded in the context
one byte shorter, down to one in 256.  The counts are frozen after learning, so the cost of a
byte depends on itself and the three before it alone: it is worked out once for each distinct
four bytes of a run of texts, for all languages at once, and added up over the texts.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rosterkit.llm.text import per_text, text_runs

UNKNOWN = "und"
#: Bytes of whole texts that are looked up at a time in a task.
RUN_BYTES = 1 << 18


@dataclass(frozen=True)
class Level:
    """What was seen after contexts of one length, with a column for each language.

    `strings` are the contexts with the byte that followed, as sorted numbers, and `bits` the code
    lengths of these bytes, NaN in languages without them.  `escapes` are the bits to leave each of
    the sorted `contexts`, 0 in languages that do not know it.
    """

    strings: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass(frozen=True)
class ContextTrees:
    """Frozen code lengths: a level for contexts of no byte, of one, two and three."""

    languages: list[str]
    levels: list[Level]

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each gram after the three before it, under every language."""
        bits = np.full((len(grams), len(self.languages)), 8, dtype=np.float32)
        for length, level in enumerate(self.levels):
            strings = grams & np.uint32((1 << 8 * (length + 1)) - 1)
            at, known = _find(level.contexts, strings >> np.uint32(8))
            bits[known] += level.escapes[at]
            at, known = _find(level.strings, strings)
            own = level.bits[at]
            bits[known] = np.where(np.isnan(own), bits[known], own)
        return bits


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted `known` of those wanted values that it has, and which these are."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    found = np.flatnonzero(known[at] == wanted)
    return at[found], found


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in its text; zero bytes stand before the first."""
    at = np.arange(len(data)) + 3 * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    padded = np.zeros(len(data) + 3 * len(bounds), dtype=np.uint32)
    padded[at] = data
    grams = padded.copy()
    for back in (1, 2, 3):
        grams[back:] |= padded[:-back] << np.uint32(8 * back)
    return grams[at]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch.column("lang").dictionary_encode()
        for first, last, data, bounds in text_runs(batch.column("text"), RUN_BYTES):
            grams = _grams(data, bounds).astype(np.int64)
            lang = np.repeat(codes.indices.to_numpy(zero_copy_only=False)[first:last].astype(np.int64), np.diff(bounds))
            keys, counts = np.unique(lang << 32 | grams, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [codes.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF), pa.array(counts)],
                names=["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, texts_per_language: int = 1500) -> ContextTrees:
    """Learn from columns `text` and `lang`; rows with a null in either are left out.

    About `texts_per_language` whole texts of each language are learned from, picked by a hash
    of the text.  The trees keep every context seen there.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {lang: n for lang, n in rows.groupBy("lang").count().collect()}
    if not sizes:
        return ContextTrees([], [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, texts_per_language / n)])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30))
    counts = (picked.mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return _trees(sorted(sizes), counts)


def _trees(languages: list[str], counts: pd.DataFrame) -> ContextTrees:
    """Trees from how often (`n`) each language has each `gram` of a byte and the three before it."""
    gram = counts["gram"].to_numpy(np.uint32)
    lang = np.searchsorted(languages, counts["lang"].to_numpy(str)) if len(counts) else np.zeros(0, np.int64)
    levels = []
    for length in range(4):
        strings, where = np.unique(gram & np.uint32((1 << 8 * (length + 1)) - 1), return_inverse=True)
        seen = np.bincount(where * len(languages) + lang, counts["n"], len(strings) * len(languages)).reshape(-1, len(languages))
        contexts, first, of = np.unique(strings >> np.uint32(8), return_index=True, return_inverse=True)
        if len(contexts):
            total, distinct = np.add.reduceat(seen, first), np.add.reduceat(seen > 0, first, dtype=np.int64)
        else:
            total = distinct = np.zeros((0, len(languages)))
        with np.errstate(divide="ignore", invalid="ignore"):
            bits = np.where(seen > 0, -np.log2(seen / (total + distinct)[of]), np.nan)
            escapes = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0)
        levels.append(Level(strings, bits.astype(np.float32), contexts, escapes.astype(np.float32)))
    return ContextTrees(languages, levels)


def code_lengths(trees: ContextTrees, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits of every text under every language."""
    grams, where = np.unique(_grams(data, bounds), return_inverse=True)
    return per_text(trees.code_lengths(grams)[where], bounds)


def identify_language(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` to every row.

    `score` is the probability of the language given the text, all languages being as likely
    beforehand.  A null text or one without a letter, and every text if no language was
    learned, gives `und`, 0.0 and null.  Ties go to the first language in alphabetical order.
    Columns of these names in the input are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = shared.value
        for batch in batches:
            bits = np.zeros((len(batch), len(trees.languages)))
            sizes = np.ones(len(batch))
            for first, last, data, bounds in text_runs(batch, RUN_BYTES):
                bits[first:last] = code_lengths(trees, data, bounds)
                sizes[first:last] = np.maximum(1, np.diff(bounds))
            best = bits.argmin(1)
            least = bits[np.arange(len(batch)), best]
            share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
            yield pa.StructArray.from_arrays(
                [pa.array(trees.languages).take(pa.array(best)), pa.array(share), pa.array(least / sizes)],
                names=["lang", "score", "bits"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not trees.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "bits_per_byte": F.lit(None).cast("double")})
    # Filters on the new columns would otherwise be moved below the prediction and repeat it.
    guess = F.arrow_udf(predict, "lang string, score double, bits double").asNondeterministic()(F.col(text))
    scored = docs.withColumn("_guess", guess)

    def known(field: str, other: Column) -> Column:
        return F.when(has_letter, F.col(f"_guess.{field}")).otherwise(other)

    return scored.withColumns({
        "lang_pred": known("lang", F.lit(UNKNOWN)), "score": known("score", F.lit(0.0)),
        "bits_per_byte": known("bits", F.lit(None).cast("double"))}).drop("_guess")
