"""Role changes and erasures applied to role history and the audit log.

Requests arrive as a DataFrame.  Several requests of one person are ordered by
``seq`` (nulls first), ``change_date`` and ``request_id``; the result equals
applying them one at a time in that order: the first closes the stored open
role, each new role ends when the next request takes effect, and each later
before-image is the previous request's after-image.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.dates import as_date
from rosterkit.functions.state import encode_state
from rosterkit.model import Workforce
from rosterkit.operators.roles import open_roles
from rosterkit.operators.sequence import sequence_within
from rosterkit.schema import CHANGE_LOG, DEFAULT_AS_OF, TEAM_ROLES

REQUEST_COLUMNS = ("request_id", "system_id", "change_date", "change_type", "new_team_id",
                   "new_title_id", "new_employee_type", "seq", "requested_at")


class SeveralOpenRolesError(RuntimeError):
    """A requested person holds more than one open role, so the change is ambiguous."""


def distinct_requests(changes: DataFrame) -> DataFrame:
    """One row per request id; copies of a request sent twice are equal rows."""
    return changes.dropDuplicates(["request_id"]) if "request_id" in changes.columns else changes


def request_order() -> list[Column]:
    """Each person's requests in application order."""
    return [F.col("seq").asc_nulls_first(), F.col("change_date").asc_nulls_first(),
            F.col("request_id").asc_nulls_first()]


def chained_requests(changes: DataFrame) -> DataFrame:
    """Distinct requests numbered per person in application order, with their chain.

    Adds ``request_number``, the after-image ``new_state``, the previous
    request's after-image and the next request's date.  Numbering spreads a
    person with very many requests over many tasks; the next date comes from
    an equi-join on (person, number + 1), whose keys are unique.
    """
    new_state = encode_state(F.col("new_title_id"), F.col("new_team_id"),
                             F.col("new_employee_type"), F.col("change_date"))
    reqs = distinct_requests(changes).withColumn("new_state", new_state)
    forward = sequence_within(reqs, "system_id", request_order(), ["new_state"],
                              number="request_number")
    following = forward.select(F.col("system_id").alias("_sid"),
                               (F.col("request_number") - 1).alias("_number"),
                               F.col("change_date").alias("next_change_date"))
    return forward.join(following, F.col("system_id").eqNullSafe(F.col("_sid"))
                        & (F.col("request_number") == F.col("_number")), "left") \
        .drop("_sid", "_number")


def open_role_summary(roles: DataFrame) -> DataFrame:
    """Per person: number of open rows, and the open row itself when there is exactly one."""
    row = F.struct("team_id", "title_id", "employee_id", "employee_type", "start_date")
    return (open_roles(roles).filter(F.col("system_id").isNotNull())
            .groupBy("system_id")
            .agg(F.count(F.lit(1)).alias("open_rows"), F.min(row).alias("open_row")))


def _fail_on_several(open_rows: Column) -> Column:
    return F.when(open_rows > 1, F.raise_error(F.concat(
        F.lit("person holds several open roles: "), F.col("system_id").cast("string"))))


def _state_of(row: Column) -> Column:
    return encode_state(row["title_id"], row["team_id"], row["employee_type"], row["start_date"])


def capture_old_state(changes: DataFrame, roles: DataFrame) -> DataFrame:
    """Each requested person's open role as a before-image; several open rows fail the job.

    The check runs before the plan is returned (it reads one emptiness bit),
    and the state expression also raises if it ever meets such a person.
    """
    if not people_with_several_open(changes, roles).isEmpty():
        raise SeveralOpenRolesError("a requested person holds several open roles")
    people = changes.select("system_id").filter(F.col("system_id").isNotNull()).distinct()
    summary = people.join(open_role_summary(roles), "system_id", "left")
    return summary.select(
        "system_id",
        F.coalesce(_fail_on_several(F.col("open_rows")),
                   F.when(F.col("open_rows") == 1, _state_of(F.col("open_row"))))
        .alias("old_state"))


def first_change_dates(changes: DataFrame) -> DataFrame:
    """Per person, the date of their first request in application order.

    A grouped ``min`` over the ordering struct: partial aggregation, no window.
    """
    key = F.struct(F.col("seq").isNotNull().alias("_s0"), "seq", "change_date", "request_id")
    return (distinct_requests(changes).filter(F.col("system_id").isNotNull())
            .groupBy("system_id")
            .agg(F.min(key).alias("_first"))
            .select("system_id", F.col("_first.change_date").alias("_close_on")))


def close_open_roles(changes: DataFrame, roles: DataFrame) -> DataFrame:
    """All role rows; each requested person's open rows end on their first change date."""
    closing = first_change_dates(changes)
    return (roles.join(closing, "system_id", "left")
            .withColumn("end_date", F.when(F.col("end_date").isNull() & F.col("_close_on").isNotNull(),
                                           F.col("_close_on")).otherwise(F.col("end_date")))
            .select([f.name for f in TEAM_ROLES.fields]))


def new_roles_from(chained: DataFrame, badges: DataFrame | None = None) -> DataFrame:
    """The role each chained request opens, ending when the next one takes effect."""
    rows = chained.select(
        "request_id", "system_id",
        F.col("new_team_id").alias("team_id"), F.col("new_title_id").alias("title_id"),
        F.col("new_employee_type").alias("employee_type"),
        F.col("change_date").alias("start_date"),
        F.col("next_change_date").alias("end_date"))
    if badges is None:
        rows = rows.withColumn("employee_id", F.lit(None).cast("string"))
    else:
        rows = rows.join(badges, "system_id", "left")
    return rows.select("request_id", *[f.name for f in TEAM_ROLES.fields])


def open_new_roles(changes: DataFrame, badges: DataFrame | None = None) -> DataFrame:
    """One new role per request, ending when the person's next request takes effect.

    ``badges`` (system_id, employee_id) carries each person's badge forward;
    without it new roles have no badge.
    """
    return new_roles_from(chained_requests(changes), badges)


def log_rows_from(chained: DataFrame, roles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The audit row of each chained request."""
    summary = open_role_summary(roles)
    # With several open rows there is no single before-image; it stays null here,
    # and apply_role_changes refuses such people before building anything.
    first_old = F.when(F.col("open_rows") == 1, _state_of(F.col("open_row")))
    return (chained.join(summary, "system_id", "left")
            .select("request_id", as_date(as_of).alias("change_date"), "change_type", "system_id",
                    F.when(F.col("request_number") == 1, first_old)
                    .otherwise(F.col("previous_new_state")).alias("old_state"),
                    "new_state"))


def append_change_log(changes: DataFrame, roles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One audit row per request: after-image of the request, before-image of the state it replaces."""
    return log_rows_from(chained_requests(changes), roles, as_of)


def people_with_several_open(changes: DataFrame, roles: DataFrame) -> DataFrame:
    """Requested people who hold more than one open role."""
    people = changes.select("system_id").filter(F.col("system_id").isNotNull()).distinct()
    return people.join(open_role_summary(roles).filter(F.col("open_rows") > 1), "system_id") \
        .select("system_id")


def apply_role_changes(db: Workforce, changes: DataFrame, as_of=DEFAULT_AS_OF,
                       carry_badge: bool = False) -> Workforce:
    """New role history and audit log with every request applied.

    Raises ``SeveralOpenRolesError`` before anything is built when a requested
    person holds several open roles.  The check reads only an emptiness bit.
    """
    if not people_with_several_open(changes, db.team_roles).isEmpty():
        raise SeveralOpenRolesError("a requested person holds several open roles")
    badges = None
    if carry_badge:
        badges = (open_role_summary(db.team_roles).filter(F.col("open_rows") == 1)
                  .select("system_id", F.col("open_row.employee_id").alias("employee_id")))
    chained = chained_requests(changes)
    closed = close_open_roles(changes, db.team_roles)
    opened = new_roles_from(chained, badges).drop("request_id")
    log_rows = log_rows_from(chained, db.team_roles, as_of).drop("request_id")
    return db.replace(
        team_roles=closed.unionByName(opened),
        change_log=db.change_log.unionByName(log_rows.select([f.name for f in CHANGE_LOG.fields])))


def validate_role_changes(changes: DataFrame, roles: DataFrame) -> DataFrame:
    """Every distinct request with status 'ok' or 'quarantined' and the first reason that applies."""
    reqs = distinct_requests(changes)
    per_person = (roles.filter(F.col("system_id").isNotNull()).groupBy("system_id").agg(
        F.lit(True).alias("_known"),
        F.count_if(F.col("end_date").isNull()).alias("_open"),
        F.min(F.when(F.col("end_date").isNull(), F.col("start_date"))).alias("_open_start")))
    # Request counts per person and per (person, seq), null keys grouped as keys.
    same_seq = reqs.groupBy(F.col("system_id").alias("_sid"), F.col("seq").alias("_seq")).agg(
        F.count(F.lit(1)).alias("_same_seq"))
    per_req = reqs.groupBy(F.col("system_id").alias("_pid")).agg(F.count(F.lit(1)).alias("_reqs"))
    checked = (reqs
               .join(same_seq, F.col("system_id").eqNullSafe(F.col("_sid"))
                     & F.col("seq").eqNullSafe(F.col("_seq")), "left")
               .join(per_req, F.col("system_id").eqNullSafe(F.col("_pid")), "left")
               .join(per_person, "system_id", "left"))
    reason = (F.when(F.col("system_id").isNull(), "null_person")
              .when(F.col("_known").isNull(), "unknown_person")
              .when(F.col("_open") > 1, "several_open_roles")
              .when((F.col("seq").isNotNull() & (F.col("_same_seq") > 1))
                    | (F.col("seq").isNull() & (F.col("_reqs") > 1)), "duplicate_seq")
              .when((F.col("_open") == 1) & (F.col("change_date") < F.col("_open_start")),
                    "back_dated"))
    return checked.select(
        *REQUEST_COLUMNS,
        F.when(reason.isNull(), "ok").otherwise("quarantined").alias("status"),
        reason.alias("reason"))


def delete_employees(db: Workforce, requests: DataFrame) -> tuple[Workforce, DataFrame]:
    """Erase requested people from the three person tables and count what went.

    Each table meets the requested ids in one left anti join; the removal
    report counts the removed rows per id with grouped aggregates.  Rows
    without a person are never removed.
    """
    ids = requests.select("system_id").filter(F.col("system_id").isNotNull()).distinct()

    def removed(df: DataFrame, name: str) -> DataFrame:
        return df.join(ids, "system_id", "left_semi").groupBy("system_id").agg(
            F.count(F.lit(1)).alias(name))

    report = ids
    for df, name in ((db.employees, "employees_removed"), (db.team_roles, "roles_removed"),
                     (db.change_log, "log_rows_removed")):
        report = report.join(removed(df, name), "system_id", "left")
    report = report.select("system_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                          ("employees_removed", "roles_removed", "log_rows_removed")])
    kept = db.replace(
        employees=db.employees.join(ids, "system_id", "left_anti"),
        team_roles=db.team_roles.join(ids, "system_id", "left_anti"),
        change_log=db.change_log.join(ids, "system_id", "left_anti"))
    return kept, report
