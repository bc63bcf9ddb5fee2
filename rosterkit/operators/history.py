"""Role history in time order and the career events read from it.

Role numbering and the previous role's values come from one ordered pass per
person (``operators/sequence.py``): Spark shuffles the roles once by
``system_id`` and sorts them once, and a person with very many rows is spread
over many tasks instead.  The event operators are narrow filters and
projections on that result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions.dates import month_diff
from rosterkit.operators.sequence import HOT_KEY_ROWS, ROWS_PER_TASK, sequence_within
from rosterkit.schema import CONTRACTOR, FORMER, FULL_TIME

EVENT_COLUMNS = ("start_date", "system_id", "title_id", "team_id")


ORDER_COLUMNS = ("start_date", "end_date", "team_id", "title_id", "employee_type", "title_name",
                 "employee_id")


def role_order() -> list[Column]:
    """Time order of a person's roles, with a full tie-break on the row's values."""
    return [
        F.col("start_date").asc_nulls_first(),
        F.col("end_date").asc_nulls_last(),
        F.col("team_id").asc_nulls_first(),
        F.col("title_id").asc_nulls_first(),
        F.col("employee_type").asc_nulls_first(),
        F.col("title_name").asc_nulls_first(),
        F.col("employee_id").asc_nulls_first(),
    ]


def person_order() -> Window:
    """Each person's roles in time order."""
    return Window.partitionBy("system_id").orderBy(*role_order())


def role_history_with_previous(roles: DataFrame, titles: DataFrame,
                               hot_rows: int = HOT_KEY_ROWS,
                               rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Number each person's roles and attach the previous role's title name, team and type.

    Rows without a person are left out.  The title join is a left join, so a
    role with an unknown title keeps one row with a null name.  Numbering is
    one window pass per person, except for people with more than
    ``hot_rows`` rows, whose rows are spread over many tasks.
    """
    named = (roles.filter(F.col("system_id").isNotNull())
             .join(titles.select("title_id", "title_name"), "title_id", "left")
             .select("system_id", "team_id", "title_id", "title_name", "employee_id",
                     "employee_type", "start_date", "end_date"))
    return sequence_within(named, "system_id", role_order(),
                           ["title_name", "team_id", "employee_type", "start_date", "end_date"],
                           number="role_number", hot_rows=hot_rows,
                           rows_per_task=rows_per_task)


def history_columns(history: DataFrame) -> DataFrame:
    """The published columns of role history, without the extra previous dates."""
    return history.select(
        "system_id", "team_id", "title_id", "title_name", "employee_id", "employee_type",
        "start_date", "end_date", "role_number", "previous_title_name", "previous_team_id",
        "previous_employee_type")


def hire_flag() -> Column:
    return F.col("role_number") == 1


def promotion_flag() -> Column:
    """A change of title name, demotions included; exact text, nulls never count."""
    return (F.col("role_number") > 1) & F.coalesce(
        F.col("title_name") != F.col("previous_title_name"), F.lit(False))


def team_change_flag() -> Column:
    return (F.col("role_number") > 1) & F.coalesce(
        F.col("team_id") != F.col("previous_team_id"), F.lit(False))


def conversion_flag() -> Column:
    """A contractor directly followed by a full-time role."""
    return (F.col("role_number") > 1) & F.coalesce(
        (F.col("employee_type") == FULL_TIME) & (F.col("previous_employee_type") == CONTRACTOR),
        F.lit(False))


def exit_flag() -> Column:
    """Every row of type Former, open or closed."""
    return F.coalesce(F.col("employee_type") == FORMER, F.lit(False))


def _events(history: DataFrame, flag: Column) -> DataFrame:
    return history.filter(flag).select(*EVENT_COLUMNS)


def new_hires(history: DataFrame) -> DataFrame:
    """A person's first role; a rehire is not a hire."""
    return _events(history, hire_flag())


def promotions(history: DataFrame) -> DataFrame:
    return _events(history, promotion_flag())


def team_changes(history: DataFrame) -> DataFrame:
    return _events(history, team_change_flag())


def contract_conversions(history: DataFrame) -> DataFrame:
    return _events(history, conversion_flag())


def exits(history: DataFrame) -> DataFrame:
    return _events(history, exit_flag())


def career_events(history: DataFrame) -> DataFrame:
    """Every role with five independent event flags, each role flagged once."""
    return history.select(
        "system_id", "start_date", "team_id", "title_id", "role_number",
        hire_flag().alias("is_hire"),
        promotion_flag().alias("is_promotion"),
        team_change_flag().alias("is_team_change"),
        conversion_flag().alias("is_conversion"),
        exit_flag().alias("is_exit"),
    )


def _count(flag: str) -> Column:
    return F.count_if(F.col(flag)).cast("bigint")


EVENT_COUNTS = (
    ("is_hire", "new_hires"),
    ("is_promotion", "promotions"),
    ("is_team_change", "team_changes"),
    ("is_conversion", "contract_conversions"),
    ("is_exit", "exits"),
)


def event_counts(events: DataFrame, *keys: str) -> list[Column]:
    return [_count(flag).alias(name) for flag, name in EVENT_COUNTS]


def monthly_events_by_team(events: DataFrame) -> DataFrame:
    """Counts of each event per month and team, over all months of the data.

    Grouped with partial aggregation, so the hot shared team costs no more in
    the shuffle than any other team.
    """
    any_flag = (F.col("is_hire") | F.col("is_promotion") | F.col("is_team_change")
                | F.col("is_conversion") | F.col("is_exit"))
    return (events.filter(F.col("start_date").isNotNull() & any_flag)
            .groupBy(F.trunc("start_date", "MM").alias("dt"), "team_id")
            .agg(*event_counts(events)))


def time_to_promotion(history: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Months each promoted person spent under the title name they left.

    Consecutive rows with one title name form a run: numbering each person's
    rows within their title gives a number that, subtracted from the role
    number, is constant along a run.  The run's first start is an aggregate,
    and the run a promotion leaves is the one of the previous title that ends
    on the row just before it, so the match is an equi-join.  No step keeps a
    person's rows in one task.
    """
    keyed = history.withColumn("_who", F.struct("system_id", "title_name"))
    numbered = sequence_within(keyed, "_who", [F.col("role_number")], [], number="_n",
                               hot_rows=hot_rows)
    runs = (numbered.groupBy("system_id", "title_name", (F.col("role_number") - F.col("_n")).alias("_run"))
            .agg(F.max("role_number").alias("_last"),
                 F.min_by(F.struct(F.col("start_date").alias("d")), F.col("role_number"))
                 .alias("_first"))
            .select(F.col("system_id").alias("_sid"), F.col("title_name").alias("_title"),
                    (F.col("_last") + 1).alias("_after"), F.col("_first")["d"].alias("title_start")))
    promoted = history.filter(promotion_flag())
    joined = promoted.join(runs, (F.col("system_id") == F.col("_sid"))
                           & (F.col("previous_title_name") == F.col("_title"))
                           & (F.col("role_number") == F.col("_after")), "left")
    return joined.select(
        "system_id", "start_date", "role_number", "title_name", "previous_title_name",
        "title_start",
        month_diff(F.col("start_date"), F.col("title_start")).alias("months_in_title"),
    )


def rehires(history: DataFrame) -> DataFrame:
    """People who came back after leaving: the row after a Former row, itself not Former."""
    back = (F.col("previous_employee_type") == FORMER) & F.coalesce(
        F.col("employee_type") != FORMER, F.lit(True))
    return history.filter(back).select(
        "system_id", F.col("previous_start_date").alias("exit_date"),
        F.col("start_date").alias("rehire_date"),
        F.datediff("start_date", "previous_start_date").alias("gap_days"),
        "team_id", "title_id", "employee_type",
    )
