"""Personal data by bootstrapped contextual extraction.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers; these are
the seeds.  The words around known identifiers of a kind form lexical patterns.  A pattern is
worth the share of its distinct instances that are known, if enough of them are; other tokens
with many digits or an @ that stand in trusted patterns become known in turn, and the patterns
are scored again.  Everything runs as DataFrame expressions, joins and grouped counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rosterkit.llm.store import stored, using

#: Kinds in the order in which spans are listed.
KINDS = ["email", "ip", "card", "phone"]
#: Possessive forms, which match the same strings without deep recursion on long ones.  E-mail and IP
#: addresses start where a run of their signs does or where the last match ended; from any later sign
#: they would fail as they did from the first, which would cost the square of a long run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Neighbouring groups of digits, such as (030) 555 1234, are one token.
    "token": r"(?<!\S)[^\s0-9@]*+(?:[0-9]{1,8}+\)?(?:[\x20/-]\(?[0-9]{1,8}+\)?){1,7}(?=[.,;:!?)]*+(?:\s|$))|[0-9@]\S*+)",
}
#: A text without a match of this cannot hold an identifier of the kind.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9 -]{11}", "phone": r"\+[0-9]", "token": "[0-9@]"}


def _pieces(text: Column, kind: str) -> Column:
    """For each match: the match, how much text stands before it since the last one, and the words there."""
    may = text.rlike(NEEDS[kind])
    matches = F.when(may, F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)))
    gaps = F.when(F.size(matches) > 0, F.split(text, PATTERNS[kind], -1))
    around = F.transform(gaps, lambda gap: F.struct(
        F.length(gap).alias("size"), F.lower(F.right(gap, F.lit(60))).alias("tail"), F.lower(F.left(gap, F.lit(60))).alias("head")))
    return F.struct(F.lit(kind).alias("kind"), F.arrays_zip(matches.alias("match"), around.alias("gap")).alias("pieces"))


def _valid() -> Column:
    """Whether a match of a strict pattern is an identifier of its kind."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    parts = F.transform(F.split("match", r"\."), lambda x: x.cast("double"))
    luhn = F.aggregate(
        F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
                    lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda total, x: total + x) % 10 == 0
    return (F.when(F.col("kind") == "ip", F.forall(parts, lambda x: x <= 255))
            .when(F.col("kind") == "card", F.length(digits).between(13, 19) & luhn)
            .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
            .otherwise(F.lit(True)))


def _spans(rows: DataFrame) -> DataFrame:
    """All matches with start, end (code points from 0, end exclusive), and the words before and after.

    Matches with no word between them share the words around them all.
    """
    pieces = (rows.select("_row", F.explode("_found").alias("f"))
              .select("_row", "f.kind", F.posexplode("f.pieces").alias("place", "piece"))
              .select("_row", "kind", "place", "piece.match", "piece.gap"))
    order = Window.partitionBy("_row", "kind").orderBy("place")
    back = Window.partitionBy("_row", "kind").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    end = F.sum(F.col("gap.size") + F.coalesce(F.length("match"), F.lit(0))).over(order)
    worded = (F.col("gap.size") > 60) | F.col("gap.tail").rlike(r"[\p{L}\p{N}]")
    return (pieces.withColumn("end", end.cast("int"))
            .withColumn("ahead", F.last(F.when(worded, F.col("gap.tail")), ignorenulls=True).over(order))
            .withColumn("behind", F.last(F.when(worded, F.col("gap.head")), ignorenulls=True).over(back))
            .where("match is not null")
            .select("_row", "kind", "match", (F.col("end") - F.length("match")).alias("start"), "end",
                    F.regexp_extract("ahead", r"(\S+\s+\S+)\s*$", 1).alias("two"),
                    F.regexp_extract("ahead", r"(\S+)\s*$", 1).alias("before"),
                    F.regexp_extract("behind", r"^\s*(\S+)", 1).alias("after"),
                    F.regexp_extract("behind", r"^\s*(\S+\s+\S+)", 1).alias("next_two")))


def _discover(known: DataFrame, tokens: DataFrame, least_known: int, trust: float) -> DataFrame:
    """Tokens that trusted patterns give a kind, one row for each token and kind.

    What is found only ever grows, so it is complete once a round adds nothing.
    """

    def instances(frame: DataFrame) -> DataFrame:
        """Distinct pairs of a lexical pattern and an identifier in it; each pattern needs its own words only."""
        contexts = F.array(F.when(F.col("two") != "", F.concat(F.lit("two words before: "), "two")),
                           F.when((F.col("before") != "") & (F.col("after") != ""), F.concat_ws(" _ ", "before", "after")),
                           F.when(F.col("next_two") != "", F.concat(F.lit("two words after: "), "next_two")))
        return frame.select("kind", "match", F.explode(contexts).alias("pattern")).where("pattern is not null").distinct()

    seeds = stored(instances(known), "identifier-seeds")
    others = stored(instances(tokens).drop("kind"), "identifier-tokens")
    every = stored(seeds.select("match", "pattern").union(others.select("match", "pattern")).distinct().groupBy("pattern").agg(F.count("*").alias("all")), "pattern-sizes")
    found, size, grown = seeds.select("kind", "match").limit(0), 0, True
    while grown:
        learned = seeds.unionByName(others.join(found, "match").select("kind", "match", "pattern")).distinct()
        support = learned.groupBy("pattern", "kind").agg(F.count("*").alias("known")).where(F.col("known") >= least_known)
        trusted = support.join(every, "pattern").where(F.col("known") >= trust * F.col("all")).select("pattern", "kind")
        found = stored(others.join(trusted, "pattern").select("kind", "match").distinct(), "identifiers")
        before, size = size, found.count()
        grown = size > before
    return found


@using("text")
def find_personal_data(docs: DataFrame, least_known: int = 5, trust: float = 0.5) -> DataFrame:
    """Add `base_spans` and `spans` to every row: arrays of (kind, start, end), by kind and start.

    Positions count code points from 0, the end is exclusive.  `base_spans` are the strict
    patterns' identifiers, `spans` also those discovered in context, which never overlap a base
    one.  A pattern is trusted if it stands around at least `least_known` different known
    identifiers of the kind and these are at least the share `trust` of all in it.  A null text
    has no spans; repeated rows each keep theirs.  Columns of these names in the input are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.withColumns({
        "_row": F.monotonically_increasing_id(),
        "_found": F.filter(F.array(*[_pieces(text, k) for k in PATTERNS]), lambda f: F.size(f["pieces"]) > 0)}), "text-matches")
    spans = stored(_spans(rows).where(_valid()), "text-spans")
    known = spans.where("kind <> 'token'")
    shaped = (F.length(F.regexp_replace("match", "[^0-9]", "")) >= 6) | F.col("match").contains("@")
    free = (spans.where("kind = 'token'").where(shaped).alias("t")
            .join(known.select("_row", F.col("start").alias("s"), F.col("end").alias("e")).alias("k"),
                  F.expr("t._row = k._row and t.start < k.e and k.s < t.end"), "left_anti"))
    tokens = stored(free, "text-tokens")
    kinds = _discover(known, tokens, least_known, trust).groupBy("match").agg(F.min("kind").alias("kind"))
    added = tokens.drop("kind").join(kinds, "match")
    listed = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("place"), "start", "end", "kind", "base")
    lists = (known.withColumn("base", F.lit(True)).unionByName(added.withColumn("base", F.lit(False)))
             .groupBy("_row").agg(F.array_sort(F.collect_list(listed)).alias("_all")))

    def plain(spans: Column) -> Column:
        return F.transform(F.coalesce(spans, F.array()), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))

    return rows.join(lists, "_row", "left").select(
        *docs.columns, plain(F.filter("_all", lambda x: x["base"])).alias("base_spans"), plain(F.col("_all")).alias("spans"))


def mask_personal_data(found: DataFrame) -> DataFrame:
    """Replace every span in `text` by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform("spans", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(before, F.concat(F.lit("<"), span["kind"], F.lit(">")))).alias("parts")))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(F.col("text"), state["at"] + 1, F.length("text")))

    masked = F.when(F.size("spans") > 0, F.aggregate(ordered, start, step, finish)).otherwise(F.col("text"))
    return found.withColumn("text", masked)
