"""Named jobs over a folder of stored tables.

Each function takes a Spark session and the root folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame.  Jobs that write
new table versions or exports put them in a fresh folder under the session's
shared checkpoint folder unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.model import load_workforce
from rosterkit.operators import audit, changes, history, hires, metrics, org, quality, roles, spells, tree
from rosterkit.plans import jobs, reports
from rosterkit.schema import DEFAULT_AS_OF, DEFAULT_START
from rosterkit.session import scratch_path
from rosterkit.sources import hire_files
from rosterkit.sources.tables import scan_table, scan_tables_typed as _scan_tables_typed, table_path, write_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return history.role_history_with_previous(_t(spark, root, "team_roles"), _t(spark, root, "titles"))


# Reports ------------------------------------------------------------------

def current_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Roster of people in an active role with title, team, first hire and tenure, by team."""
    return reports.current_snapshot(load_workforce(spark, root), as_of)


def former_employees(spark: SparkSession, root: str) -> DataFrame:
    """Leavers with last logged change, last team and title; tied log rows multiply rows."""
    return reports.former_employees(load_workforce(spark, root))


def former_employees_latest(spark: SparkSession, root: str) -> DataFrame:
    """Leavers report with one row per leaver, choosing one latest log row."""
    return reports.former_employees_latest(load_workforce(spark, root))


def hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Each team edge with the parent's leaders, the child's managers and every child member."""
    return reports.hierarchy(load_workforce(spark, root))


def hierarchy_active(spark: SparkSession, root: str) -> DataFrame:
    """The hierarchy report counting only people in an active role."""
    return reports.hierarchy(load_workforce(spark, root), active_only=True)


def hierarchy_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each team edge with the parent's leaders, child managers and child head counts."""
    return reports.hierarchy_summary(load_workforce(spark, root))


def hierarchy_summary_active(spark: SparkSession, root: str) -> DataFrame:
    """The hierarchy summary over people in an active role only."""
    return reports.hierarchy_summary(load_workforce(spark, root), active_only=True)


def monthly_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                   start=DEFAULT_START) -> DataFrame:
    """Gap-free monthly head count, hires, promotions, moves, conversions and exits."""
    return reports.monthly_report(spark, load_workforce(spark, root), as_of, start)


def monthly_report_cumulative_exits(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                    start=DEFAULT_START) -> DataFrame:
    """The monthly series with all exits to date subtracted from the head count."""
    return reports.monthly_report(spark, load_workforce(spark, root), as_of, start,
                                  cumulative_exits=True)


# Role history -------------------------------------------------------------

def open_roles(spark: SparkSession, root: str) -> DataFrame:
    """Every current role row (no end date), leavers and people on leave included."""
    return roles.open_roles(_t(spark, root, "team_roles"))


def active_roles(spark: SparkSession, root: str) -> DataFrame:
    """Open roles of people who are working: neither left nor on leave."""
    return roles.active_roles(_t(spark, root, "team_roles"))


def former_roles(spark: SparkSession, root: str) -> DataFrame:
    """Open roles that mark their person as having left."""
    return roles.former_roles(_t(spark, root, "team_roles"))


def roster_as_of(spark: SparkSession, root: str, on_date=DEFAULT_AS_OF) -> DataFrame:
    """Roles actively held on one day (spells are half-open)."""
    return roles.roster_as_of(_t(spark, root, "team_roles"), on_date)


def hire_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each person's first hire date over all their roles."""
    return roles.hire_dates(_t(spark, root, "team_roles"))


def tenure_by_person(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Months and years from first hire to a day, for every person."""
    return roles.tenure_by_person(_t(spark, root, "team_roles"), as_of)


def role_history_with_previous(spark: SparkSession, root: str) -> DataFrame:
    """Each person's roles numbered in time order with the previous role's title, team and type."""
    return history.history_columns(_history(spark, root))


def new_hires(spark: SparkSession, root: str) -> DataFrame:
    """Hire events: each person's first role."""
    return history.new_hires(_history(spark, root))


def promotions(spark: SparkSession, root: str) -> DataFrame:
    """Roles whose title name differs from the previous role's."""
    return history.promotions(_history(spark, root))


def team_changes(spark: SparkSession, root: str) -> DataFrame:
    """Roles whose team differs from the previous role's."""
    return history.team_changes(_history(spark, root))


def contract_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Roles where a contractor directly becomes full time."""
    return history.contract_conversions(_history(spark, root))


def exits(spark: SparkSession, root: str) -> DataFrame:
    """Every Former row as an exit event."""
    return history.exits(_history(spark, root))


def career_events(spark: SparkSession, root: str) -> DataFrame:
    """Every role with its five independent event flags."""
    return history.career_events(_history(spark, root))


def monthly_events_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Monthly event counts per team over every month of the data."""
    return history.monthly_events_by_team(history.career_events(_history(spark, root)))


def time_to_promotion(spark: SparkSession, root: str) -> DataFrame:
    """For each promotion, the months spent under the title left behind."""
    return history.time_to_promotion(_history(spark, root))


def rehires(spark: SparkSession, root: str) -> DataFrame:
    """People who came back after leaving, with exit day, return day and gap."""
    return history.rehires(_history(spark, root))


def headcount_by_team_month(spark: SparkSession, root: str, start=DEFAULT_START,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct working people per team at every month end of the calendar."""
    return metrics.headcount_by_team_month(_t(spark, root, "team_roles"), start, as_of)


def attrition_by_month(spark: SparkSession, root: str, start=DEFAULT_START,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly exits against the head count on the day before the month."""
    return metrics.attrition_by_month(spark, _history(spark, root), _t(spark, root, "team_roles"),
                                      start, as_of)


def approx_tenure_quantiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile tenure of working people per team."""
    return metrics.approx_tenure_quantiles(_t(spark, root, "team_roles"), as_of)


def role_history_checks(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Faulty role rows per check and person; clean and faulty rows are written side by side."""
    return quarantine_role_faults(spark, root, out_root)


def quarantine_role_faults(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write clean and faulty role rows side by side; return the per-check summary."""
    db = load_workforce(spark, root)
    out_root = out_root or scratch_path(spark, "role_faults")
    faults = quality.role_faults(db.team_roles, db.employees, db.teams_hierarchy, db.titles)
    faults.write.parquet(f"{out_root}/team_roles_checked.parquet")
    checked = spark.read.parquet(f"{out_root}/team_roles_checked.parquet")
    checked.filter(F.size("checks") == 0).drop("checks").write.parquet(
        f"{out_root}/team_roles_clean.parquet")
    checked.filter(F.size("checks") > 0).write.parquet(f"{out_root}/team_roles_faulty.parquet")
    return (checked.select("system_id", F.explode("checks").alias("check"))
            .groupBy("check", "system_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def repair_role_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """A corrected role history: standard types, no repeats, no overlaps, one open role at most."""
    return jobs.repair_role_history(spark, _t(spark, root, "team_roles"), out_root or scratch_path(spark, "repair_role_history"))


def leader_turnover(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many members left while a leader led the team, against the time members worked there."""
    return spells.leader_turnover(_t(spark, root, "team_roles"), as_of)


def retention_by_hire_cohort(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each year's hires still with the company at every anniversary."""
    return spells.retention_by_hire_cohort(_t(spark, root, "team_roles"), as_of)


# People -------------------------------------------------------------------

def dedupe_employees(spark: SparkSession, root: str) -> DataFrame:
    """One row per person id with its row count and name versions."""
    return quality.dedupe_employees(_t(spark, root, "employees"))


def person_history(spark: SparkSession, root: str, system_id: int | None = None) -> DataFrame:
    """One person's record; without an id, the person with the least id in employees."""
    people = _t(spark, root, "employees")
    if system_id is None:
        system_id = people.agg(F.min("system_id")).first()[0]
    return audit.person_history(people, _t(spark, root, "team_roles"),
                                _t(spark, root, "change_log"), system_id)


def next_system_id(spark: SparkSession, root: str) -> DataFrame:
    """The next free person id."""
    return hires.next_system_id(_t(spark, root, "employees"))


# Team tree ----------------------------------------------------------------

def team_edges(spark: SparkSession, root: str) -> DataFrame:
    """Parent-to-child team edges with the child's name."""
    return org.team_edges(_t(spark, root, "teams_hierarchy"))


def team_managers(spark: SparkSession, root: str) -> DataFrame:
    """First names of people in an open director or manager role, per team."""
    return org.team_managers(_t(spark, root, "team_roles"), _t(spark, root, "employees"))


def team_members(spark: SparkSession, root: str) -> DataFrame:
    """Open non-leader roles with first name and title name."""
    return org.team_members(_t(spark, root, "team_roles"), _t(spark, root, "employees"),
                            _t(spark, root, "titles"))


def team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Open director, manager and member roles per team."""
    return org.team_stats(_t(spark, root, "team_roles"))


def org_tree_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every root-to-team path of the team tree, at any depth."""
    return tree.org_tree_paths(_t(spark, root, "teams_hierarchy"))


def org_rollup_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Working people in each team and in its whole subtree."""
    return tree.org_rollup_headcount(_t(spark, root, "teams_hierarchy"), _t(spark, root, "team_roles"))


def reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    """The leaders above each working person, up to the top of the tree."""
    return tree.reporting_chain(_t(spark, root, "teams_hierarchy"), _t(spark, root, "team_roles"),
                                _t(spark, root, "employees"))


def span_of_control(spark: SparkSession, root: str) -> DataFrame:
    """Leaders, direct members and child teams of each team with leaders."""
    return tree.span_of_control(_t(spark, root, "teams_hierarchy"), _t(spark, root, "team_roles"))


def team_tree_checks(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Structural faults of the team tree, written to a table of their own."""
    out_root = out_root or scratch_path(spark, "team_tree_checks")
    write_table(quality.team_tree_checks(_t(spark, root, "teams_hierarchy")), out_root, "team_tree_faults")
    return spark.read.parquet(table_path(out_root, "team_tree_faults"))


def headcount_by_title_level(spark: SparkSession, root: str) -> DataFrame:
    """Working people per canonical team level and title."""
    return metrics.headcount_by_title_level(_t(spark, root, "team_roles"),
                                            _t(spark, root, "teams_hierarchy"),
                                            _t(spark, root, "titles"))


# Audit log ----------------------------------------------------------------

def unnest_change_states(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of the audit log's state arrays."""
    return audit.unnest_change_states(_t(spark, root, "change_log"))


def change_log_flat(spark: SparkSession, root: str) -> DataFrame:
    """The audit log with both states decoded into typed columns."""
    return audit.change_log_flat(_t(spark, root, "change_log"))


def last_change_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each person's latest logged effective date, as text."""
    return audit.last_change_dates(_t(spark, root, "change_log"))


def latest_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each person's log rows holding their latest effective date."""
    return audit.latest_changes(_t(spark, root, "change_log"))


def resolve_state_ids(spark: SparkSession, root: str) -> DataFrame:
    """Names of the team and title ids held as text in audit states."""
    return audit.resolve_state_ids(_t(spark, root, "change_log"), _t(spark, root, "teams_hierarchy"),
                                   _t(spark, root, "titles"))


def change_log_vs_roles(spark: SparkSession, root: str) -> DataFrame:
    """Roles never logged and log entries that match no role."""
    return audit.change_log_vs_roles(_t(spark, root, "change_log"), _t(spark, root, "team_roles"))


def rebuild_roles_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Role spells rebuilt from the audit log alone."""
    return audit.rebuild_roles_from_log(_t(spark, root, "change_log"))


def backfill_change_log(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """The audit rows that role history implies but the log lacks, appended to a new log."""
    return jobs.backfill_change_log(spark, load_workforce(spark, root), out_root or scratch_path(spark, "backfill_change_log"), as_of)


def late_log_entries(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Audit rows recorded long after they took effect."""
    return audit.late_log_entries(_t(spark, root, "change_log"), days)


def approx_people_changed_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct people with audit rows recorded in each month."""
    return metrics.approx_people_changed_by_month(_t(spark, root, "change_log"))


def encode_state(spark: SparkSession, root: str) -> DataFrame:
    """Every role as the four-entry state array of the audit log."""
    from rosterkit.functions.state import encode_state as encode
    r = _t(spark, root, "team_roles")
    return r.select("system_id", "start_date",
                    encode(F.col("title_id"), F.col("team_id"), F.col("employee_type"),
                           F.col("start_date")).alias("state"))


def scan_tables_typed(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the stored tables, failing on schema drift."""
    return _scan_tables_typed(spark, root)


# Role changes -------------------------------------------------------------

def validate_role_changes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Change requests with status and the first reason that quarantines them; those are also written apart."""
    out_root = out_root or scratch_path(spark, "validate_role_changes")
    write_table(changes.validate_role_changes(_t(spark, root, "role_changes"), _t(spark, root, "team_roles")), out_root, "judged_role_changes")
    judged = spark.read.parquet(table_path(out_root, "judged_role_changes"))
    write_table(judged.filter(F.col("status") != "ok"), out_root, "quarantined_role_changes")
    return judged


def capture_old_state(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Before-images of the requested people; people with several open roles are set aside."""
    out_root = out_root or scratch_path(spark, "capture_old_state")
    reqs = _applicable_requests(spark, root, out_root)
    return changes.capture_old_state(reqs, _t(spark, root, "team_roles"))


def close_open_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role history with each requested person's open role ended on their first change."""
    return changes.close_open_roles(_t(spark, root, "role_changes"), _t(spark, root, "team_roles"))


def open_new_roles(spark: SparkSession, root: str) -> DataFrame:
    """The role each change request opens, chained so each ends when the next begins."""
    return changes.open_new_roles(_t(spark, root, "role_changes"))


def append_change_log(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One audit row per change request with before and after states."""
    return changes.append_change_log(_t(spark, root, "role_changes"), _t(spark, root, "team_roles"),
                                     as_of)


def _applicable_requests(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Requests minus those of people holding several open roles, which are set aside."""
    reqs = _t(spark, root, "role_changes")
    blocked = changes.people_with_several_open(reqs, _t(spark, root, "team_roles"))
    write_table(changes.distinct_requests(reqs).join(blocked, "system_id", "left_semi"), out_root, "quarantined_role_changes")
    return reqs.join(blocked, "system_id", "left_anti")


def apply_role_changes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                             carry_badge: bool = False, out_root: str | None = None) -> DataFrame:
    """Role history after applying the change requests (ambiguous people set aside)."""
    out_root = out_root or scratch_path(spark, "apply_role_changes")
    db = load_workforce(spark, root)
    reqs = _applicable_requests(spark, root, out_root)
    return jobs.apply_changes_job(db, reqs, out_root, as_of, carry_badge).team_roles


def apply_role_changes_carry_badge(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                         out_root: str | None = None) -> DataFrame:
    """As apply_role_changes, carrying each person's badge into the new roles."""
    return apply_role_changes(spark, root, as_of, carry_badge=True, out_root=out_root)


def delete_employees(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Erase requested people from the person tables and report what was removed."""
    out_root = out_root or scratch_path(spark, "delete_employees")
    return jobs.delete_employees_job(spark, load_workforce(spark, root),
                                     _t(spark, root, "erasure_requests"), out_root)


# Hiring -------------------------------------------------------------------

def normalize_staged_hires(spark: SparkSession, root: str) -> DataFrame:
    """Staged hires with their browser date text parsed."""
    return hires.normalize_staged_hires(_t(spark, root, "staged_hires"))


def allocate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Staged hires numbered after the greatest person id in a fixed order."""
    return hires.allocate_ids(_t(spark, root, "staged_hires"), _t(spark, root, "employees"))


def append_rows_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Role history followed by the staged hires, matched by column name."""
    return hires.append_rows_by_name(
        _t(spark, root, "team_roles"), hires.normalize_staged_hires(_t(spark, root, "staged_hires")))


def bulk_hire(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
              out_root: str | None = None) -> DataFrame:
    """Hire every staged row under consecutive new ids into new table versions."""
    out_root = out_root or scratch_path(spark, "bulk_hire")
    return jobs.bulk_hire(spark, load_workforce(spark, root), _t(spark, root, "staged_hires"),
                          out_root, as_of)


def hire_employee(spark: SparkSession, root: str, first_name=None, last_name=None, team_id=None,
                  title_id=None, employee_id=None, employee_type=None, start_date=None,
                  as_of=DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Hire one person under the next free id into new table versions."""
    out_root = out_root or scratch_path(spark, "hire_employee")
    return jobs.hire_employee(spark, load_workforce(spark, root), out_root, first_name, last_name,
                              team_id, title_id, employee_id, employee_type, start_date, as_of)


def read_hire_csv(spark: SparkSession, root: str) -> DataFrame:
    """Upload lines parsed into the six staging fields, bad lines rejected with a reason."""
    return hire_files.parse_hire_lines(_t(spark, root, "hire_uploads"))


def stage_hires(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Copy the staging table to a new version and append the accepted upload lines."""
    out_root = out_root or scratch_path(spark, "stage_hires")
    accepted = hire_files.accepted_hires(hire_files.parse_hire_lines(_t(spark, root, "hire_uploads")))
    existing = hire_files.scan_staging(spark, root)
    hire_files.write_staging(hire_files.stage_hires(existing, accepted), out_root)
    return hire_files.scan_staging(spark, out_root)


def clear_staging(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """A new, empty staging version with the six staging columns."""
    hire_files.scan_staging(spark, root)
    return hire_files.clear_staging(spark, out_root or scratch_path(spark, "clear_staging"))


def ingest_and_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                       out_root: str | None = None) -> DataFrame:
    """Parse uploads, stage, hire, clear staging and export the roster and monthly series."""
    out_root = out_root or scratch_path(spark, "ingest_and_refresh")
    return jobs.ingest_and_refresh(spark, load_workforce(spark, root),
                                   _t(spark, root, "hire_uploads"), out_root, as_of)


def nightly_update(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_root: str | None = None,
                   exports: str | None = None) -> DataFrame:
    """Role history after all pending hires, role changes and erasures; renews the report exports."""
    store = out_root or scratch_path(spark, "nightly_update")
    return jobs.nightly_update(spark, load_workforce(spark, root), _t(spark, root, "staged_hires"), _t(spark, root, "role_changes"),
                               _t(spark, root, "erasure_requests"), store, exports or f"{store}/exports", as_of).team_roles


def refresh_report_exports(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                           out_root: str | None = None) -> DataFrame:
    """Export the menu reports as CSV and report rows and columns written."""
    out_root = out_root or scratch_path(spark, "report_exports")
    return jobs.refresh_report_exports(spark, load_workforce(spark, root), out_root, as_of)


def monthly_roster_snapshots(spark: SparkSession, root: str, start=DEFAULT_START,
                             as_of=DEFAULT_AS_OF, out_path: str | None = None) -> DataFrame:
    """The working roster at every month end, written one partition per month."""
    out_path = out_path or scratch_path(spark, "monthly_roster")
    return jobs.monthly_roster_snapshots(spark, _t(spark, root, "team_roles"), out_path, start, as_of)


# Streams and models live in their own modules; listed here so every named
# job can be found in one place.
from rosterkit.plans.risk import exit_risk_model_job


def exit_risk_model(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Write and return each working person's probability of leaving within a year."""
    out_root = out_root or scratch_path(spark, "exit_risk_model")
    write_table(exit_risk_model_job(spark, root, as_of), out_root, "exit_risk")
    return spark.read.parquet(table_path(out_root, "exit_risk"))


def exit_risk_backtest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Train two years back, score one year back, compare with the exits that followed."""
    from rosterkit.plans.risk import exit_risk_backtest as backtest

    return backtest(_t(spark, root, "team_roles"), as_of)


from rosterkit.streaming.jobs import (
    change_request_stream,
    current_state_from_log_stream,
    erasure_request_stream,
    hire_upload_stream,
    hire_upload_stream_rejects,
)

__all__ = [name for name in dir() if not name.startswith("_")]
