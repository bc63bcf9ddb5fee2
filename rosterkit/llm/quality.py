"""Quality rules: plain text statistics, and robust multivariate outliers among them.

Every text gets word, symbol, repeated-line and repeated-phrase counts.  Four of their ratios,
transformed so that ordinary texts spread roughly evenly, form a vector.  For each language and
source the minimum-covariance-determinant estimate finds the centre and covariance of the most
compact three quarters of the texts: starting from medians and quartiles, each step keeps the
nearest three quarters and re-estimates from them.  A text far from the centre by Mahalanobis
distance is rejected.  All of it runs as DataFrame expressions and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rosterkit.llm.store import stored, using

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Letters in a word (log), symbols (cube root of the share), repeated lines, words in repeated phrases.
MEASURES = ["x0", "x1", "x2", "x3"]
#: Spread added to that of each measure, so that a group of nearly equal texts does not reject slight departures.
LEAST_SPREAD = [0.1, 0.1, 0.2, 0.2]
_PAIRS = [(i, j) for i in range(4) for j in range(i + 1)]


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a null text has none of anything.

    `n_repeat_words` counts the words inside three-word windows that occur twice or more.  Each
    window's hash is shifted to make room for its position, so that sorting plain numbers puts
    equal windows side by side.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    plain = F.translate(whole, SYMBOLS, "")
    return {"_words": words, "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": (F.length(whole) - F.length(plain)).cast("long"),
            "n_lines": F.size(lines).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of `text` as columns."""
    counted = docs.withColumns(text_statistics(F.col("text")))
    room = F.expr("cast(ceil(log2(n_words + 2)) as int)")
    windows = F.expr("""sort_array(transform(
        if(n_words > 2, slice(_words, 1, int(n_words) - 2), array()),
        (w, i) -> shiftleft(xxhash64(w, _words[i + 1], _words[i + 2]), _bits) + i))""")
    repeated = F.expr("""transform(
        filter(_windows, (x, i) -> (i > 0 and shiftright(x, _bits) = shiftright(_windows[i - 1], _bits))
            or (i + 1 < size(_windows) and shiftright(x, _bits) = shiftright(_windows[i + 1], _bits))),
        x -> x - shiftleft(shiftright(x, _bits), _bits))""")
    covered = F.expr("size(array_distinct(flatten(array(_repeated, transform(_repeated, x -> x + 1), transform(_repeated, x -> x + 2)))))")
    return (counted.withColumn("_bits", room).withColumn("_windows", windows).withColumn("_repeated", repeated)
            .withColumn("n_repeat_words", covered.cast("long")).drop("_words", "_bits", "_windows", "_repeated"))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _vector() -> dict[str, Column]:
    words, letters, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return {"x0": F.log(letters / words), "x1": F.cbrt(F.col("n_symbols") / letters),
            "x2": F.col("n_dup_lines") / lines, "x3": F.col("n_repeat_words") / words}


def _distance() -> Column:
    """Squared Mahalanobis distance from the centre m, by the covariance's lower triangular root l."""
    solved: list[Column] = []
    for i, x in enumerate(MEASURES):
        rest = F.col(x) - F.col(f"m{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * z
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _roots(moments: DataFrame) -> DataFrame:
    """Cholesky factor of each group's covariance c, after adding the least variance to its diagonal."""
    for i, j in _PAIRS:
        rest = F.col(f"c{i}{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return moments.drop(*[f"c{i}{j}" for i, j in _PAIRS])


@using("text", "lang", "source")
def judge_quality(docs: DataFrame, cutoff: float = 14.0, smallest_group: int = 50, steps: int = 4) -> DataFrame:
    """Add the statistics, `base_failed`, `distance` and `kept` to every row with columns text, lang and source.

    A row is kept if it passes the base rules and its squared distance is at most `cutoff`.  The
    base rules' failures take no part in the estimates.  Sources with fewer than `smallest_group`
    texts of a language are estimated together; null languages and sources form groups of their
    own.  Repeated rows are judged alike.  Columns of the added names in the input are replaced.
    """
    rows = stored(with_statistics(docs).withColumn("base_failed", base_failed()).withColumns(_vector())
                  .withColumn("_lang", F.coalesce("lang", F.lit(""))).withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("none"))), "text-statistics")
    good = rows.where("not base_failed")
    sizes = stored(good.groupBy("_lang", "_source").count().where(F.col("count") >= smallest_group)
                   .select("_lang", "_source", F.col("_source").alias("_group")), "quality-groups")

    def grouped(frame: DataFrame) -> DataFrame:
        return frame.join(sizes, ["_lang", "_source"], "left").fillna("several", "_group")

    key = ["_lang", "_group"]
    first = grouped(good).groupBy(key).agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in MEASURES])
    moments = first.select(*key, *[F.col(x)[1].alias(f"m{i}") for i, x in enumerate(MEASURES)], *[
        (((F.col(MEASURES[i])[2] - F.col(MEASURES[i])[0]) / 1.349) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in _PAIRS])
    shape = stored(_roots(moments), "quality-shape")
    widen = 1.485  # makes the covariance of the nearest three quarters that of all, for four normal measures
    for _ in range(steps):
        placed = grouped(good).join(shape, key).withColumn("_d", _distance())
        near = stored(placed.groupBy(key).agg(F.percentile_approx("_d", 0.75, 1000).alias("_near")), "quality-near")
        kept = placed.join(near, key).where(F.col("_d") <= F.col("_near"))
        moments = kept.groupBy(key).agg(
            *[F.avg(x).alias(f"m{i}") for i, x in enumerate(MEASURES)],
            *[(widen * F.covar_pop(MEASURES[i], MEASURES[j])).alias(f"c{i}{j}") for i, j in _PAIRS])
        shape = stored(_roots(moments), "quality-shape")
    judged = grouped(rows).join(shape, key, "left").withColumn("distance", _distance())
    verdict = ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    return judged.withColumn("kept", verdict).select(
        *docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")
