"""Repair of role spells, and measures of who was there on which days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions.dates import as_date
from rosterkit.operators.roles import hire_dates
from rosterkit.operators.sequence import sequence_within
from rosterkit.functions.status import is_active
from rosterkit.schema import CONTRACTOR, DEFAULT_AS_OF, FORMER, FULL_TIME, LEADER_TITLE_IDS, LEAVE, TEAM_ROLES

ROLE_COLUMNS = tuple(f.name for f in TEAM_ROLES.fields)

# Spellings that stand for a known type once case, outer spaces and hyphens are set aside.
TYPE_SPELLINGS = {"contractor": CONTRACTOR, "full time": FULL_TIME, "leave": LEAVE, "on leave": LEAVE, "former": FORMER}


def standard_type(employee_type: Column) -> Column:
    """The known type that a spelling stands for; any other value stays as it is."""
    plain = F.translate(F.lower(F.trim(employee_type)), "-", " ")
    spelled = F.create_map(*[F.lit(x) for pair in TYPE_SPELLINGS.items() for x in pair])
    return F.coalesce(spelled[plain], employee_type)


def spell_faults(roles: DataFrame) -> DataFrame:
    """Every role row with ``reason``: why it cannot be placed in a person's history, or null."""
    return roles.withColumn("reason", F.when(F.col("system_id").isNull(), "null_person")
                            .when(F.col("start_date").isNull(), "null_start_date")
                            .when(F.col("end_date") < F.col("start_date"), "end_before_start"))


def repair_role_history(roles: DataFrame) -> DataFrame:
    """Standard types, no repeated rows, and no spell that outlasts the start of the person's next one.

    Rows with a fault (see ``spell_faults``) are left out.  A person's rows follow each other by start,
    end (open ones last) and then all other columns; each ends when the next one starts, if it has no
    end or a later one.  Repairing a repaired history changes nothing.  The next row is the
    previous one in reverse order, so one person's rows need not fit one task.
    """
    sound = (spell_faults(roles).filter(F.col("reason").isNull())
             .withColumn("employee_type", standard_type(F.col("employee_type"))).select(*ROLE_COLUMNS).distinct())
    backwards = [F.col("start_date").desc(), F.col("end_date").desc_nulls_first(),
                 *[F.col(c).desc_nulls_last() for c in ("team_id", "title_id", "employee_type", "employee_id")]]
    chained = sequence_within(sound, "system_id", backwards, ["start_date"], number="_n")
    following = F.col("previous_start_date")
    end = F.when(F.col("end_date").isNull() | (F.col("end_date") > following), F.coalesce(following, F.col("end_date"))) \
        .otherwise(F.col("end_date"))
    return chained.withColumn("end_date", end).select(*ROLE_COLUMNS).distinct()


def _merged(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans ``[first, last)`` of each key, overlapping and touching ones joined."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("_reach").isNull() | (F.col("first") > F.col("_reach"))
    return (spans.withColumn("_reach", reach).withColumn("_island", F.sum(starts.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_island").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_island"))


def leader_turnover(roles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per leader and team: days led, member days and exits on these days, and exits per member year.

    A person leads a team on the days on which they work in it under a leadership title, and is a
    member on those with any other title; days after ``as_of`` don't count.  Member days and exits
    are summed up along each team's calendar once, at most one row for each day, and a leader's are the
    difference between the end and the start of each span led.  No leader ever meets each member.
    """
    leads = F.col("title_id").isin(*LEADER_TITLE_IDS)
    after = F.date_add(as_date(as_of), 1)
    spans = (roles.filter(is_active(F.col("employee_type")) & F.col("system_id").isNotNull() & F.col("team_id").isNotNull() & F.col("title_id").isNotNull())
             .select("team_id", "system_id", leads.alias("leads"), F.col("start_date").alias("first"), F.least(F.coalesce("end_date", after), after).alias("last"))
             .filter(F.col("first") < F.col("last")))
    there = _merged(spans, ["team_id", "system_id", "leads"])

    def edges(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.select(*keys, F.explode(F.array(
            F.struct(F.col("first").alias("day"), F.lit(1).alias("step")), F.struct(F.col("last").alias("day"), F.lit(-1).alias("step")))).alias("edge")) \
            .select(*keys, "edge.*")

    led = edges(there.filter("leads"), "team_id", "system_id")
    present = edges(there.filter("not leads"), "team_id").withColumn("gone", F.lit(0))
    gone = (roles.filter((F.col("employee_type") == FORMER) & F.col("title_id").isNotNull() & ~leads
                         & F.col("team_id").isNotNull() & F.col("system_id").isNotNull() & F.col("start_date").isNotNull())
            .select("team_id", "system_id", "start_date").distinct()
            .select("team_id", F.date_add("start_date", 1).alias("day"), F.lit(0).alias("step"), F.lit(1).alias("gone")))
    asked = led.select("team_id", "day", F.lit(0).alias("step"), F.lit(0).alias("gone"))
    days = present.unionByName(gone).unionByName(asked).groupBy("team_id", "day").agg(F.sum("step").alias("step"), F.sum("gone").alias("gone"))
    calendar = Window.partitionBy("team_id").orderBy("day")
    so_far = calendar.rowsBetween(Window.unboundedPreceding, 0)
    counted = (days.withColumns({"members": F.sum("step").over(so_far), "exits": F.sum("gone").over(so_far), "_before": F.lag("day").over(calendar)})
               .withColumn("worked", F.coalesce(F.lag("members").over(calendar) * F.datediff("day", "_before"), F.lit(0)))
               .select("team_id", "day", F.sum("worked").over(so_far).alias("member_days"), "exits"))
    since = F.datediff("day", F.lit("1970-01-01").cast("date"))
    totals = led.join(counted, ["team_id", "day"]).groupBy(F.col("system_id").alias("leader_system_id"), "team_id").agg(
        *[(-F.sum(F.col("step") * value)).cast("bigint").alias(name)
          for name, value in (("days_led", since), ("member_days", F.col("member_days")), ("exits", F.col("exits")))])
    return totals.withColumn("exits_per_member_year", F.when(F.col("member_days") > 0, 365 * F.col("exits") / F.col("member_days")).cast("double"))


def retention_by_hire_cohort(roles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each year's hires who were still with the company one, two and more years after.

    An anniversary of 29 February is 28 February where a year lacks the day.  Someone is retained if
    any spell but one of type Former covers the anniversary, so leave and a return count.  Everyone
    has one row with the number of anniversaries so far, and each spell names those it covers.
    """
    day = as_date(as_of)
    years = F.year(day) - F.year("hire_start_date")
    reached = years - (F.add_months("hire_start_date", 12 * years) > day).cast("int")
    hired = (hire_dates(roles).filter(F.col("hire_start_date").isNotNull())
             .select("system_id", "hire_start_date", F.year("hire_start_date").alias("hire_year"), reached.alias("reached")).filter(F.col("reached") >= 1))
    after = F.explode(F.sequence(F.lit(1), F.col("reached"))).alias("years_after")
    people = (hired.groupBy("hire_year", "reached").agg(F.count(F.lit(1)).alias("n")).select("hire_year", after, "n")
              .groupBy("hire_year", "years_after").agg(F.sum("n").alias("people")))
    spells = (roles.filter(F.col("employee_type").isNotNull() & (F.col("employee_type") != FORMER) & F.col("start_date").isNotNull())
              .select("system_id", "start_date", "end_date"))
    anniversary = F.add_months("hire_start_date", 12 * F.col("years_after"))
    stayed = (spells.join(hired, "system_id").select("*", after)
              .filter((F.col("start_date") <= anniversary) & (F.col("end_date").isNull() | (F.col("end_date") > anniversary)))
              .select("system_id", "hire_year", "years_after").distinct().groupBy("hire_year", "years_after").agg(F.count(F.lit(1)).alias("retained")))
    return people.join(stayed, ["hire_year", "years_after"], "left").select(
        "hire_year", "years_after", F.col("people").cast("bigint").alias("people"), F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
        (F.coalesce("retained", F.lit(0)) / F.col("people")).cast("double").alias("retention_rate"))
