"""Fault finding in the stored tables; faults are reported beside the data, never fixed in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.operators.history import role_order
from rosterkit.operators.sequence import sequence_within
from rosterkit.operators.tree import tree_edges, reachability
from rosterkit.schema import KNOWN_TYPES, TEAM_LEVELS

ROLE_COLUMNS = ("system_id", "team_id", "title_id", "employee_id", "employee_type",
                "start_date", "end_date")


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def role_faults(roles: DataFrame, employees: DataFrame, teams: DataFrame,
                titles: DataFrame) -> DataFrame:
    """Every team_roles row with the list of checks it fails (empty when clean).

    Per-person checks use one window pass over non-null persons; rows without
    a person skip it, so a mass of null ids never lands in one window task.
    """
    title_names = titles.groupBy("title_id").agg(F.min("title_name").alias("title_name"))
    person = (roles.filter(F.col("system_id").isNotNull()).join(title_names, "title_id", "left")
              .select(*ROLE_COLUMNS, "title_name"))
    ordered = sequence_within(person, "system_id", role_order(), ["end_date"], number="_n") \
        .withColumnRenamed("previous_end_date", "_prev_end").drop("title_name", "_n")
    open_rows = (roles.filter(F.col("system_id").isNotNull() & F.col("end_date").isNull())
                 .groupBy("system_id").agg(F.count(F.lit(1)).alias("_open")))
    nobody = roles.filter(F.col("system_id").isNull()).select(
        *ROLE_COLUMNS, F.lit(None).cast("date").alias("_prev_end"))
    rows = ordered.unionByName(nobody).join(open_rows, "system_id", "left") \
        .withColumn("_row_key", F.struct(*ROLE_COLUMNS))
    rows = (sequence_within(rows, "_row_key", [F.col("_row_key")], [], number="_copy")
            .join(_known(employees, "system_id", "_person_known"), "system_id", "left")
            .join(_known(teams, "team_id", "_team_known"), "team_id", "left")
            .join(_known(titles, "title_id", "_title_known"), "title_id", "left"))
    start, end, prev = F.col("start_date"), F.col("end_date"), F.col("_prev_end")

    def check(name: str, cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    checks = F.array_compact(F.array(
        check("null_person", F.col("system_id").isNull()),
        check("null_start", start.isNull()),
        check("end_before_start", end < start),
        check("several_open", end.isNull() & (F.col("_open") > 1)),
        check("overlap", prev.isNotNull() & (start < prev)),
        check("gap", prev.isNotNull() & (start > prev)),
        check("repeated_row", F.col("_copy") > 1),
        check("bad_type", ~F.coalesce(F.col("employee_type").isin(*KNOWN_TYPES), F.lit(False))),
        check("unknown_person", F.col("_person_known").isNull()),
        check("unknown_team", F.col("_team_known").isNull()),
        check("unknown_title", F.col("_title_known").isNull()),
    ))
    return rows.select(*ROLE_COLUMNS, checks.alias("checks"))


def role_history_checks(roles: DataFrame, employees: DataFrame, teams: DataFrame,
                        titles: DataFrame) -> DataFrame:
    """Number of faulty rows per check and person."""
    faults = role_faults(roles, employees, teams, titles)
    return (faults.select("system_id", F.explode("checks").alias("check"))
            .groupBy("check", "system_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def dedupe_employees(employees: DataFrame) -> DataFrame:
    """One row per person id with its row count and number of distinct name versions."""
    name = F.struct("first_name", "last_name")
    return (employees.filter(F.col("system_id").isNotNull())
            .groupBy("system_id")
            .agg(F.min(name).alias("n"),
                 F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_distinct(name).cast("bigint").alias("versions"))
            .select("system_id", "n.first_name", "n.last_name", "rows", "versions"))


def team_tree_checks(teams: DataFrame) -> DataFrame:
    """Structural faults of the team tree as (check, team_id, other_id) rows."""
    none = F.lit(None).cast("bigint")
    listed = teams.select("team_id", F.posexplode("sub_teams").alias("pos", "child"))
    known = teams.select(F.col("team_id").alias("child")).filter(F.col("child").isNotNull()) \
        .distinct().withColumn("_known", F.lit(True))
    parts = [
        teams.filter(F.col("team_id").isNotNull()).groupBy("team_id").count()
        .filter(F.col("count") > 1).select(F.lit("repeated_team").alias("check"), "team_id",
                                           none.alias("other_id")),
        teams.filter(F.col("team_id").isNull()).select(
            F.lit("null_team").alias("check"), "team_id", none.alias("other_id")),
        teams.filter(~F.coalesce(F.col("team_level").isin(*TEAM_LEVELS), F.lit(False))).select(
            F.lit("bad_level").alias("check"), "team_id", none.alias("other_id")),
        listed.filter(F.col("child") == F.col("team_id")).select(
            F.lit("self_child").alias("check"), "team_id", none.alias("other_id")),
        # Repeats within one array are found row by row, without a shuffle.
        teams.select("team_id", F.explode(F.filter(
            F.array_distinct("sub_teams"),
            lambda c: c.isNotNull() & (F.size(F.filter("sub_teams", lambda x: x == c)) > 1),
        )).alias("child"))
        .select(F.lit("repeated_child").alias("check"), "team_id", F.col("child").alias("other_id")),
        listed.filter(F.col("child").isNotNull()).join(known, "child", "left")
        .filter(F.col("_known").isNull())
        .select(F.lit("dangling_child").alias("check"), "team_id", F.col("child").alias("other_id")),
        listed.filter(F.col("child").isNotNull())
        .select("team_id", "child").distinct()
        .withColumn("_parents", F.count(F.lit(1)).over(Window.partitionBy("child")))
        .filter(F.col("_parents") > 1)
        .select(F.lit("several_parents").alias("check"), "team_id", F.col("child").alias("other_id")),
        listed.filter(F.col("child").isNull()).select(
            F.lit("null_child").alias("check"), "team_id", none.alias("other_id")),
        reachability(tree_edges(teams)).filter(
            (F.col("ancestor") == F.col("descendant")) & (F.col("distance") > 0))
        .select(F.lit("cycle").alias("check"), F.col("ancestor").alias("team_id"),
                none.alias("other_id")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()
