"""The five reports: current roster, leavers, hierarchy, hierarchy summary, monthly series.

Each returns a lazy DataFrame; nothing reaches the driver until the caller
writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.functions.dates import as_date, month_diff, month_spine, tenure_years
from rosterkit.functions.state import state_value, try_date
from rosterkit.model import Workforce
from rosterkit.operators.history import career_events, event_counts, role_history_with_previous
from rosterkit.operators.org import (
    team_edge_rows,
    team_leaders,
    team_managers,
    team_members,
    team_names,
    team_stats,
)
from rosterkit.operators.roles import active_roles, former_roles, hire_dates
from rosterkit.schema import DEFAULT_AS_OF, DEFAULT_START, FORMER

SNAPSHOT_COLUMNS = ("employee_id", "system_id", "first_name", "last_name", "title_id",
                    "current_title", "team_id", "current_team", "employee_type",
                    "hire_start_date", "current_role_start_date", "tenure_years")


def current_snapshot(db: Workforce, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People in an active role with title, team, first hire date and tenure.

    All lookups are inner joins.  The roles, the names and the hire dates all
    join on ``system_id``, so Spark hash-partitions each of them once on that
    key; titles are broadcast behind a size check, teams by adaptive execution.
    """
    roles = active_roles(db.team_roles).select(
        "system_id", "team_id", "title_id", "employee_id", "employee_type",
        F.col("start_date").alias("current_role_start_date"))
    months = month_diff(as_date(as_of), F.col("hire_start_date"))
    return (roles
            .join(db.employees.select("system_id", "first_name", "last_name"), "system_id")
            .join(hire_dates(db.team_roles), "system_id")
            .join(db.titles.select(
                "title_id", F.col("title_name").alias("current_title")), "title_id")
            .join(db.teams_hierarchy.select(
                "team_id", F.col("team_name").alias("current_team")), "team_id")
            .select(*SNAPSHOT_COLUMNS[:-1], tenure_years(months).alias("tenure_years"))
            .orderBy(F.col("current_team").asc_nulls_first(), F.col("title_id").asc_nulls_first()))


LEAVER_COLUMNS = ("system_id", "first_name", "last_name", "employee_type", "hire_start_date",
                  "last_change_date", "change_type", "last_team", "last_title", "tenure_years")


# Bits that mark people in `_perhaps_among`; its broadcast holds one row for 64 of them at most.
PERSON_BITS = 1 << 26


def _perhaps_among(rows: DataFrame, people: DataFrame) -> DataFrame:
    """``rows`` without most of those whose person is not in ``people`` (system_id).

    Every person sets one of a fixed number of bits, which all tasks get, so a large table
    loses rows before it is exchanged for an exact join.
    """
    slot = F.xxhash64("system_id").bitwiseAND(F.lit(PERSON_BITS - 1))
    marks = (people.select(F.shiftright(slot, 6).alias("_word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("_bit"))
             .groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks")))
    return (rows.withColumn("_word", F.shiftright(slot, 6)).join(F.broadcast(marks), "_word")
            .filter(F.bit_get("_marks", slot.bitwiseAND(F.lit(63)).cast("int")) == 1).select(rows.columns))


def _latest_state_hits(log: DataFrame, people: DataFrame | None = None) -> DataFrame:
    """Pairs (log row, new_state entry equal to the person's latest effective date).

    ``people`` (distinct system_id) first narrows the log to the people a report can
    show.  A person's latest date is found along their own rows, so the log is
    exchanged by person once.
    """
    if people is not None:
        # A semi join would be moved before the narrowing, and exchange the whole log.
        log = _perhaps_among(log, people).join(people, "system_id")
    starts = F.transform(F.filter("new_state", lambda e: e["name"] == "start_date"), lambda e: e["value"])
    latest = F.max(F.array_max(starts)).over(Window.partitionBy("system_id"))
    hits = F.filter("new_state", lambda e: e["value"] == F.col("last_change_date"))
    return (log.filter(F.col("system_id").isNotNull()).withColumn("last_change_date", latest)
            .select("system_id", "change_date", "change_type", "old_state", "new_state",
                    "last_change_date", F.explode(hits).alias("_hit"))
            .drop("_hit"))


def former_employees(db: Workforce) -> DataFrame:
    """Leavers with hire date, latest logged effective date, change type, last team and title.

    Every combination of matching rows gives a row, as in the original report:
    a person with several log rows on their latest date appears once per
    combination.  A person's change types and old team and title ids are
    gathered in one row first, so the log is read and exchanged once.
    """
    leavers = former_roles(db.team_roles).select("system_id", "employee_type")
    people = leavers.select("system_id").distinct()
    hits = _latest_state_hits(db.change_log, people)
    teams = db.teams_hierarchy.select(F.col("team_id").cast("string").alias("_id"),
                                      F.col("team_name").alias("_name"))
    titles = db.titles.select(F.col("title_id").cast("string").alias("_id"),
                                         F.col("title_name").alias("_name"))

    def old_ids(entry: str) -> Column:
        named = F.filter("old_state", lambda e: e["name"] == entry)
        return F.flatten(F.collect_list(F.transform(named, lambda e: e["value"])))

    # A change type may be null, which a list of plain values would leave out.
    last = hits.groupBy("system_id").agg(
        F.max("last_change_date").alias("last_change_date"), F.collect_list(F.struct("change_type")).alias("_types"),
        old_ids("team_id").alias("_teams"), old_ids("title_id").alias("_titles"))
    last = last.withColumn("_team", F.explode("_teams")).join(
        teams.select(F.col("_id").alias("_team"), F.col("_name").alias("last_team")), "_team")
    last = last.withColumn("_title", F.explode("_titles")).join(
        titles.select(F.col("_id").alias("_title"), F.col("_name").alias("last_title")), "_title")
    last = last.select("system_id", "last_change_date", F.inline("_types"), "last_team", "last_title")
    months = month_diff(try_date(F.col("last_change_date")), F.col("hire_start_date"))
    return (_perhaps_among(db.employees.select("system_id", "first_name", "last_name"), people)
            .join(hire_dates(_perhaps_among(db.team_roles, people)), "system_id")
            .join(leavers, "system_id")
            .join(last, "system_id")
            .select(*LEAVER_COLUMNS[:-1], tenure_years(months).alias("tenure_years")))


def former_employees_latest(db: Workforce) -> DataFrame:
    """Leavers report with exactly one row per leaver.

    Among the person's log rows holding the latest effective date, one is
    chosen: an exit row first, then the latest recording day, then the least
    change type.  The choice is a grouped ``min`` over a struct, which
    aggregates partially and so copes with people who have very many rows.
    """
    leavers = former_roles(db.team_roles).select("system_id").distinct()
    hits = _latest_state_hits(db.change_log, leavers)
    new_type = state_value(F.col("new_state"), "employee_type")
    choice = F.struct(
        (~F.coalesce(new_type == FORMER, F.lit(False))).alias("not_exit"),
        (-F.datediff("change_date", F.lit("1970-01-01"))).alias("newest"),
        F.col("change_type").alias("change_type"),
        state_value(F.col("old_state"), "team_id").alias("team_text"),
        state_value(F.col("old_state"), "title_id").alias("title_text"),
    )
    chosen = (hits.groupBy("system_id", "last_change_date")
              .agg(F.min(choice).alias("c"))
              .select("system_id", "last_change_date", "c.change_type", "c.team_text",
                      "c.title_text"))
    team_name = (db.teams_hierarchy.groupBy(F.col("team_id").cast("string").alias("team_text"))
                 .agg(F.min("team_name").alias("last_team")))
    title_name = (db.titles.groupBy(F.col("title_id").cast("string").alias("title_text"))
                  .agg(F.min("title_name").alias("last_title")))
    names = (db.employees.filter(F.col("system_id").isNotNull())
             .groupBy("system_id")
             .agg(F.min(F.struct("first_name", "last_name")).alias("n"))
             .select("system_id", "n.first_name", "n.last_name"))
    months = month_diff(try_date(F.col("last_change_date")), F.col("hire_start_date"))
    return (names
            .join(leavers, "system_id")
            .join(hire_dates(db.team_roles), "system_id")
            .join(chosen, "system_id")
            .join(team_name, "team_text", "left")
            .join(title_name, "title_text", "left")
            .select("system_id", "first_name", "last_name",
                    F.lit(FORMER).alias("employee_type"), "hire_start_date",
                    "last_change_date", "change_type", "last_team", "last_title",
                    tenure_years(months).alias("tenure_years")))


HIERARCHY_HEAD = ("team_id", "team_level", "team_name", "system_id", "first_name", "title_id",
                  "title_name", "sub_teams", "sub_team_name", "team_manager")
MEMBER_COLUMNS = ("sub_team_system_id", "sub_team_employee_name", "sub_team_employee_title",
                  "employee_type", "start_date")


def _edges_with_leaders(db: Workforce, active_only: bool) -> DataFrame:
    """Each edge with its parent's leaders, the child's name rows and managers.

    Left joins give an empty side one all-null entry, so an edge always keeps
    at least one row.
    """
    edges = team_edge_rows(db.teams_hierarchy).withColumnRenamed("sub_team_id", "sub_teams")
    leaders = team_leaders(db.team_roles, db.employees, db.titles, active_only)
    names = team_names(db.teams_hierarchy, "sub_teams", "sub_team_name")
    managers = (team_managers(db.team_roles, db.employees, active_only)
                .select(F.col("team_id").alias("sub_teams"),
                        F.col("first_name").alias("team_manager")))
    return (edges.join(leaders, "team_id", "left")
            .join(names, "sub_teams", "left")
            .join(managers, "sub_teams", "left")
            .select(*HIERARCHY_HEAD))


def hierarchy(db: Workforce, active_only: bool = False) -> DataFrame:
    """Each edge with the parent's leader, the child's managers and each child member.

    Members are the large side and may crowd into one team (a shared pool),
    so the edge-to-member fan-out is an inner join, which adaptive execution
    can split on skew, plus the edges that have no member at all.
    """
    head = _edges_with_leaders(db, active_only)
    members = team_members(db.team_roles, db.employees, db.titles, active_only).select(
        F.col("team_id").alias("sub_teams"),
        F.col("system_id").alias("sub_team_system_id"),
        F.col("first_name").alias("sub_team_employee_name"),
        F.col("title_name").alias("sub_team_employee_title"),
        "employee_type", "start_date")
    with_members = head.join(members, "sub_teams").select(*HIERARCHY_HEAD, *MEMBER_COLUMNS)
    without = head.join(members.select("sub_teams").distinct(), "sub_teams", "left_anti") \
        .select(*HIERARCHY_HEAD, *[F.lit(None).cast(t).alias(c) for c, t in zip(
            MEMBER_COLUMNS, ("bigint", "string", "string", "string", "date"))])
    return with_members.unionByName(without).orderBy(F.col("team_id").asc_nulls_first())


def hierarchy_summary(db: Workforce, active_only: bool = False) -> DataFrame:
    """Each edge with the parent's leader, child managers and the child's head counts.

    Counts describe the child team and are shown by the parent's level:
    directors under a VP, managers and members under a Director.
    """
    stats = team_stats(db.team_roles, active_only).withColumnRenamed("team_id", "sub_teams")
    level = F.col("team_level")
    return (_edges_with_leaders(db, active_only)
            .join(stats, "sub_teams", "left")
            .select(*HIERARCHY_HEAD,
                    F.when(level == "VP", F.col("count_directors")).alias("count_directors"),
                    F.when(level == "Director", F.col("count_managers")).alias("count_managers"),
                    F.when(level == "Director", F.col("count_team_members"))
                    .alias("count_team_members"))
            .orderBy(F.col("team_id").asc_nulls_first()))


MONTHLY_COLUMNS = ("dt", "net_employee_count", "new_hires", "promotions", "team_changes",
                   "contract_conversions", "exits")


def monthly_report(spark: SparkSession, db: Workforce, as_of=DEFAULT_AS_OF,
                   start=DEFAULT_START, cumulative_exits: bool = False) -> DataFrame:
    """Gap-free monthly series of net head count and the five career events.

    Events are counted per month before meeting the calendar, so only one row
    per month crosses the final join; the running totals then run over months,
    a few hundred rows, never over detail rows.
    """
    spine = month_spine(spark, start, as_of)
    # Badges only order rows that are equal otherwise, which no event depends on, so they stay behind.
    roles = db.team_roles.withColumn("employee_id", F.lit(None).cast("string"))
    events = career_events(role_history_with_previous(roles, db.titles))
    first, last = F.trunc(as_date(start), "MM"), F.trunc(as_date(as_of), "MM")
    month = F.trunc("start_date", "MM")
    counts = (events.filter(F.col("start_date").isNotNull()
                            & (month >= first) & (month <= last))
              .groupBy(month.alias("dt"))
              .agg(*event_counts(events)))
    filled = spine.join(counts, "dt", "left").select(
        "dt", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in MONTHLY_COLUMNS[2:]])
    running = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hires = F.sum("new_hires").over(running)
    gone = F.sum("exits").over(running) if cumulative_exits else F.col("exits")
    return filled.select("dt", (hires - gone).cast("bigint").alias("net_employee_count"),
                         *MONTHLY_COLUMNS[2:]).orderBy("dt")
