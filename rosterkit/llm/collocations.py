"""Collocations: phrases whose words stand together more often than apart, by language.

A phrase a counts, cut anywhere into a first part l and a rest r, scores 2 a / (l + r) at the worst
cut.  Every longer phrase that begins with a phrase p is at most as frequent as p, and cutting it
after p's first word shows that it scores at most 2 p / (p + first word); the same holds from the
other end.  So phrases grow best first: starting from pairs of words, only those are extended that
this bound still lets reach a floor, which comes from the best pairs' scores.  What scores above
the floor is then complete, and so are the longer phrases that may cover it.  A language whose
floor leaves too few phrases gets a lower one and grows further, down to all phrases.

Words and phrases are counted by 64-bit hashes; tables of bits, whose size never depends on the
data, tell tasks which phrases to count, and the counts themselves are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from rosterkit.llm.store import bit_filter, stored
from rosterkit.llm.text import LOWER, SpanHasher, mix, text_runs, word_spans

#: Bytes that end a piece of text; phrases never cross them.
ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[[32, 9]] = False
FILTER_BITS = 1 << 24
RUN_BYTES = 2 << 20
#: A language's rows are ranked in so many parts before its best are put together.
PARTS = 64


def _turned(words: np.ndarray, by: int) -> np.ndarray:
    return words << np.uint64(by) | words >> np.uint64(64 - by) if by else words


def _codes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code for the `size` words from each position on."""
    n = max(0, len(words) - size + 1)
    return reduce(np.bitwise_xor, (_turned(words[k:k + n], 7 * k) for k in range(size)))


def _code(phrase: str, size: int) -> Column:
    """The code of an array column, as `_codes` has it."""
    def turned(k: int) -> Column:
        word = F.col(phrase)[k]
        return F.shiftleft(word, 7 * k).bitwiseOR(F.shiftrightunsigned(word, 64 - 7 * k)) if k else word

    return reduce(Column.bitwiseXOR, map(turned, range(size)))


def _ratio(count: Column, others: Column) -> Column:
    """2,000,000 count / others, rounded down; decimals, as the product may pass 64 bits."""
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * count.cast("decimal(20,0)"), others.cast("decimal(20,0)"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, starts and ends of words, the words' ids, which differ by language, and the piece each stands in."""
    for batch in batches:
        languages = batch.column("language").to_numpy().view(np.uint64)
        for first, last, data, bounds in text_runs(batch.column("text"), RUN_BYTES):
            data = LOWER[data]
            starts, ends, before = word_spans(data, bounds, IN_WORD)
            text = np.repeat(np.arange(last - first), np.diff(before))
            pieces = np.concatenate([[0], np.cumsum(ENDS_PIECE[data])])[starts] + text
            yield data, starts, ends, mix(SpanHasher(data)(starts, ends) + languages[first:last][text]), pieces


def count_words(texts: DataFrame) -> DataFrame:
    """`language`, `word` (id), `spelled` and `n` for every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("language")
            for row in pc.unique(languages):
                own = batch.filter(pc.equal(languages, row))
                for data, starts, ends, words, _ in _runs([own]):
                    words, at, times = np.unique(words, return_index=True, return_counts=True)
                    lengths = ends[at] - starts[at]
                    offsets = np.concatenate([[0], np.cumsum(lengths)])
                    spelled = data[np.arange(offsets[-1]) + np.repeat(starts[at] - offsets[:-1], lengths)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(row, len(words)), pa.array(words.view(np.int64)),
                         pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(spelled)), pa.array(times)],
                        names=["language", "word", "spelled", "n"])

    return (texts.mapInArrow(count, "language long, word long, spelled string, n long")
            .groupBy("language", "word", "spelled").agg(F.sum("n").alias("n")))


def count_phrases(texts: DataFrame, size: int, least: int, frequent: np.ndarray, begins: np.ndarray | None = None, ends: np.ndarray | None = None) -> DataFrame:
    """`phrase` (word ids) and `n` of phrases of `size` words that occur at least `least` times.

    All words of a pair, and all pairs of a longer phrase, must be in the table `frequent`.  A longer phrase
    must also have its words but the last in `begins` or its words but the first in `ends`.
    """
    shared = texts.sparkSession.sparkContext.broadcast((frequent, begins, ends))
    names = [f"w{k}" for k in range(size)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, begins, ends = (None if table is None else np.unpackbits(table).view(bool) for table in shared.value)

        def among(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
            return table[codes & np.uint64(FILTER_BITS - 1)]

        for *_, words, pieces in _runs(batches):
            n = max(0, len(words) - size + 1)
            kept = pieces[:n] == pieces[len(pieces) - n:]
            part = min(size - 1, 2)
            known = among(frequent, _codes(words, part))
            for k in range(size - part + 1):
                kept &= known[k:k + n]
            if begins is not None:
                shorter = _codes(words, size - 1)
                kept &= among(begins, shorter[:n]) | among(ends, shorter[1:n + 1])
            at = np.flatnonzero(kept)
            _, first, times = np.unique(_codes(words, size)[at], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(words[at[first] + k].view(np.int64)) for k in range(size)), pa.array(times)], names=[*names, "n"])

    counted = texts.mapInArrow(count, ", ".join(f"{name} long" for name in names) + ", n long")
    return counted.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(F.array(*names).alias("phrase"), "n")


def _scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """`phrases` of two words or more with the lowest-scoring cut's `k`, `l`, `r` and `score`; `known` counts their parts."""
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
            .withColumns({"left": F.slice("phrase", F.lit(1), F.col("k")), "right": F.slice("phrase", F.col("k") + 1, F.size("phrase"))}))
    parts = known.select("phrase", "n")
    both = (cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right")
            .withColumn("score", _ratio(F.col("n"), F.col("l") + F.col("r"))))
    worst = both.groupBy("phrase").agg(F.first("language").alias("language"), F.first("n").alias("n"), F.min(F.struct("score", "k", "l", "r")).alias("cut"),
                                       F.count("*").alias("cuts"))
    return worst.where("cuts = size(phrase) - 1").select("language", "phrase", "n", "cut.score", "cut.l", "cut.r")


def _floors(scored: DataFrame, languages: DataFrame, rank: int) -> DataFrame:
    """`language` and `floor`, the score of its phrase of that rank, or 0 with fewer phrases; from counts by score."""
    above = F.sum("n").over(Window.partitionBy("language").orderBy(F.desc("score")))
    reached = scored.groupBy("language", "score").agg(F.count("*").alias("n")).withColumn("above", above).where(F.col("above") >= rank)
    return languages.select("language").join(reached.groupBy("language").agg(F.max("score").alias("floor")), "language", "left").fillna(0, ["floor"])


def _covered(scored: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The phrases that one a word longer covers: `percent` % of their occurrences stand in it."""
    longer = known.where("size(phrase) > 2").withColumnRenamed("n", "longer")
    inner = longer.select(F.slice("phrase", 1, F.size("phrase") - 1).alias("phrase"), "longer").union(
        longer.select(F.slice("phrase", F.lit(2), F.size("phrase")).alias("phrase"), "longer"))
    most = inner.groupBy("phrase").agg(F.max("longer").alias("longer"))
    whole = "decimal(20,0)"
    return scored.join(most, "phrase").where(100 * F.col("longer").cast(whole) >= percent * F.col("n").cast(whole)).select("phrase")


def find_collocations(docs: DataFrame, top: int = 2000, least: int = 30, longest: int = 4, covered: int = 80, first_rank: int | None = None) -> DataFrame:
    """The `top` phrases of two to `longest` words of each `lang` in the column `text`.

    Returns `lang` (a null one is `und`), `rank` from 1, `phrase`, its occurrences `a`, those of the two
    parts at its lowest-scoring cut, `l` and `r`, all words of the language, `n`, and `score`, which is
    2,000,000 a / (l + r), rounded down.  Words end at spaces, tabs and the signs that end a piece;
    A-Z count as a-z, and null texts have no words.  Phrases of fewer than `least` occurrences don't count, nor
    do those of which `covered` % stand within a longer phrase that does.  Equal scores rank by
    occurrences, then by the phrase's bytes.  The first floor is the score of the pair of rank
    `first_rank`, by default four times `top`; each further one takes four times as many.
    """
    names = docs.select(F.coalesce("lang", F.lit("und")).alias("lang")).distinct().select("lang", F.xxhash64("lang").alias("language"))
    texts = docs.select(F.xxhash64(F.coalesce("lang", F.lit("und"))).alias("language"), "text")
    spelled = stored(count_words(texts), "word-counts")
    totals = stored(names.join(spelled.groupBy("language").agg(F.sum("n").alias("total")), "language"), "languages")
    words = spelled.where(F.col("n") >= least)

    def placed(phrases: DataFrame) -> DataFrame:
        """With the phrase's language and how often its first and last words occur."""
        first = words.select(F.col("word").alias("first_word"), F.col("n").alias("first"), "language")
        last = words.select(F.col("word").alias("last_word"), F.col("n").alias("last"))
        return (phrases.join(first, phrases["phrase"][0] == F.col("first_word")).join(last, F.element_at("phrase", -1) == F.col("last_word"))
                .select("language", "phrase", "n", "first", "last"))

    single = words.select("language", F.array("word").alias("phrase"), "n", F.col("n").alias("first"), F.col("n").alias("last"))
    pairs = stored(placed(count_phrases(texts, 2, least, bit_filter(words.select("word"), FILTER_BITS))), "pairs")
    frequent = bit_filter(pairs.select(_code("phrase", 2)), FILTER_BITS)
    scored_pairs = stored(_scored(pairs, single.union(pairs)), "scored-pairs")
    open_ones, rank, done = totals.select("language"), first_rank or 4 * top, []
    while not open_ones.isEmpty():
        floors = stored(_floors(scored_pairs, open_ones, rank), "floors")
        known, grown = single.union(pairs), pairs
        for size in range(3, longest + 1):
            grown = grown.join(floors, "language")
            begins = grown.where(_ratio(F.col("n"), F.col("first") + F.col("n")) >= F.col("floor")).select(_code("phrase", size - 1))
            ends = grown.where(_ratio(F.col("n"), F.col("last") + F.col("n")) >= F.col("floor")).select(_code("phrase", size - 1))
            grown = stored(placed(count_phrases(texts, size, least, frequent, bit_filter(begins, FILTER_BITS), bit_filter(ends, FILTER_BITS))), f"phrases-of-{size}")
            known = known.union(grown)
        longer = known.where("size(phrase) > 2").join(floors.select("language"), "language", "left_semi")
        scored = _scored(longer, known).union(scored_pairs).join(floors, "language").where("score >= floor")
        left = stored(scored.join(_covered(scored, known, covered), "phrase", "left_anti"), "uncovered")
        full = left.groupBy("language", "floor").agg(F.count("*").alias("found"))
        settled = stored(floors.join(full.select("language", "found"), "language", "left").where((F.col("found") >= top) | (F.col("floor") == 0))
                         .select("language"), "settled")
        done.append(left.join(settled, "language", "left_semi"))
        open_ones = stored(floors.join(settled, "language", "left_anti").select("language"), "open-languages")
        rank *= 4
    return _ranked(done, words, totals, top) if done else _ranked([scored_pairs.withColumn("floor", F.lit(0).cast("long"))], words, totals, top)


def _ranked(found: list[DataFrame], words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language in words; each language's are ranked in parts first."""
    phrases = reduce(DataFrame.union, found)
    best = phrases.join(_floors(phrases, totals, top).withColumnRenamed("floor", "lowest"), "language").where("score >= lowest")
    spelled = (best.select("*", F.posexplode("phrase").alias("place", "word")).join(words.select("word", "spelled"), "word")
               .groupBy("phrase").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "spelled"))), lambda x: x["spelled"]), " ").alias("text")))
    order = [F.desc("score"), F.desc("n"), "text"]
    part = Window.partitionBy("language", F.pmod(F.xxhash64("text"), F.lit(PARTS))).orderBy(*order)
    parts = best.join(spelled, "phrase").withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    rows = parts.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order))).where(F.col("rank") <= top)
    return rows.join(totals, "language").select("lang", "rank", F.col("text").alias("phrase"), F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
