"""Whole jobs: batch writes that produce new table versions, loads and exports.

A job reads its input tables from one root folder and writes every table it
changes as a new version under a fresh output root, never over a folder it
reads.  A failed job leaves the input root as it was, and the new versions
only become visible to callers once every write has succeeded.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.model import Workforce, load_workforce
from rosterkit.operators.changes import REQUEST_COLUMNS, apply_role_changes, delete_employees, validate_role_changes
from rosterkit.operators import spells
from rosterkit.operators.audit import missing_log_rows
from rosterkit.operators.hires import HIRE_ORDER, greatest_id, hire_rows, number_in_order
from rosterkit.operators.metrics import month_end_presence
from rosterkit.functions.dates import month_spine, parse_browser_date
from rosterkit.plans import reports
from rosterkit.schema import CHANGE_LOG, CORE_TABLES, DEFAULT_AS_OF, DEFAULT_START, TEAM_ROLES
from rosterkit.sources.exports import export_report, read_export
from rosterkit.sources.hire_files import (
    STAGED_COLUMNS,
    accepted_hires,
    clear_staging,
    parse_hire_lines,
    write_staging,
)
from rosterkit.sources.tables import scan_table, table_path, write_table
from rosterkit.sources.versions import new_version, publish

HIRED_COLUMNS = ("system_id", "first_name", "last_name", "team_id", "title_id", "employee_type",
                 "start_date", "start_date_raw")


def write_all(tables: dict[str, DataFrame], out_root: str) -> None:
    """Write independent tables under ``out_root`` as concurrent Spark jobs.

    Spark's scheduler runs jobs submitted from several threads side by side,
    so tables whose writes would each leave executors idle finish together.
    Any failure is raised after all writes have stopped.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = [pool.submit(write_table, df, out_root, name) for name, df in tables.items()]
        for future in futures:
            future.result()


def write_workforce(db: Workforce, out_root: str, names=CORE_TABLES) -> Workforce:
    """Write the named tables of ``db`` under ``out_root`` and return them read back.

    Tables not named are carried over as they are (still read from their
    original location).
    """
    spark = db.employees.sparkSession
    write_all({name: getattr(db, name) for name in names}, out_root)
    return db.replace(**{name: scan_table(spark, out_root, name) for name in names})


def add_hires(db: Workforce, numbered: DataFrame, as_of=DEFAULT_AS_OF) -> Workforce:
    """``db`` with the person, open role and New hire log rows of numbered hires appended."""
    rows = hire_rows(numbered, as_of)
    return db.replace(
        employees=db.employees.unionByName(rows["employees"]),
        team_roles=db.team_roles.unionByName(rows["team_roles"]),
        change_log=db.change_log.unionByName(rows["change_log"]))


def number_staged_hires(staged: DataFrame, employees: DataFrame) -> DataFrame:
    """Staged rows with consecutive new ids, the parsed start day and the raw text.

    Ids are allocated once, in the fixed hire order on the raw text, and the
    numbered rows are checkpointed, so all three tables see the same ids.
    """
    order = [F.col(c).asc_nulls_first() for c in HIRE_ORDER]
    numbered = number_in_order(staged, order, greatest_id(employees))
    return numbered.select(
        "*", parse_browser_date(F.col("start_date")).alias("_parsed")
    ).withColumnRenamed("start_date", "start_date_raw").withColumnRenamed("_parsed", "start_date")


def bulk_hire(spark: SparkSession, db: Workforce, staged: DataFrame, out_root: str,
              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hire every staged row: new ids, three new table versions, then an empty staging table.

    Staging is cleared only after the three tables are written.  Returns the
    hired rows, read back from the written ``hires`` table.
    """
    hired = number_staged_hires(staged.select(*STAGED_COLUMNS), db.employees)
    write_table(hired.select(*HIRED_COLUMNS), out_root, "hires")
    hired = spark.read.parquet(table_path(out_root, "hires"))
    write_workforce(add_hires(db, hired, as_of), out_root, ("employees", "team_roles", "change_log"))
    clear_staging(spark, out_root)
    return hired


def hire_employee(spark: SparkSession, db: Workforce, out_root: str, first_name=None,
                  last_name=None, team_id=None, title_id=None, employee_id=None,
                  employee_type=None, start_date=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hire one person under the next free id, through the same path as a bulk hire."""
    next_id = greatest_id(db.employees) + 1
    one = spark.createDataFrame(
        [(next_id, first_name, last_name, team_id, title_id, employee_id, employee_type, start_date)],
        "system_id BIGINT, first_name STRING, last_name STRING, team_id BIGINT, title_id BIGINT, "
        "employee_id STRING, employee_type STRING, start_date STRING",
    ).withColumn("start_date", F.col("start_date").cast("date"))
    write_table(one, out_root, "hires")
    hired = spark.read.parquet(table_path(out_root, "hires"))
    write_workforce(add_hires(db, hired, as_of), out_root, ("employees", "team_roles", "change_log"))
    return hired


def apply_changes_job(db: Workforce, changes: DataFrame, out_root: str, as_of=DEFAULT_AS_OF,
                      carry_badge: bool = False) -> Workforce:
    """Apply role changes and write the new role history and audit log."""
    new = apply_role_changes(db, changes, as_of, carry_badge)
    return write_workforce(new, out_root, ("team_roles", "change_log"))


def delete_employees_job(spark: SparkSession, db: Workforce, requests: DataFrame,
                         out_root: str) -> DataFrame:
    """Erase people into new table versions and return the removal report (read back)."""
    kept, report = delete_employees(db, requests)
    write_all({"erasure_report": report, "employees": kept.employees,
               "team_roles": kept.team_roles, "change_log": kept.change_log}, out_root)
    return spark.read.parquet(table_path(out_root, "erasure_report"))


# Reports reachable by name, as a menu entry or a view name asks for them.
MENU_REPORTS = ("current_snapshot", "former_employees", "monthly_report")


def report_by_name(spark: SparkSession, db: Workforce, name: str, as_of=DEFAULT_AS_OF,
                   start=DEFAULT_START) -> DataFrame:
    """Look a report up by its view name."""
    builders = {
        "current_snapshot": lambda: reports.current_snapshot(db, as_of),
        "former_employees": lambda: reports.former_employees(db),
        "former_employees_latest": lambda: reports.former_employees_latest(db),
        "hierarchy": lambda: reports.hierarchy(db),
        "hierarchy_summary": lambda: reports.hierarchy_summary(db),
        "monthly_report": lambda: reports.monthly_report(spark, db, as_of, start),
    }
    if name not in builders:
        raise KeyError(f"no report named {name!r}")
    return builders[name]()


def register_report_views(spark: SparkSession, db: Workforce, as_of=DEFAULT_AS_OF,
                          names=MENU_REPORTS) -> None:
    """Make reports queryable by name with ``spark.sql`` / ``spark.table``."""
    for name in names:
        report_by_name(spark, db, name, as_of).createOrReplaceTempView(name)


def refresh_report_exports(spark: SparkSession, db: Workforce, out_root: str,
                           as_of=DEFAULT_AS_OF, names=MENU_REPORTS) -> DataFrame:
    """Export each menu report to ``out_root/<name>`` as CSV and report rows and columns written.

    Readers of an earlier export see the new one from then on (see ``read_export``).
    """
    counts = []
    for name in names:
        df = report_by_name(spark, db, name, as_of)
        path = f"{out_root.rstrip('/')}/{name}"
        export_report(df, path)
        written = read_export(spark, path)
        counts.append(written.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), F.col("row_count").cast("bigint"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def ingest_and_refresh(spark: SparkSession, db: Workforce, uploads: DataFrame, out_root: str,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whole hire load: parse upload lines, quarantine rejects, stage, hire, clear, export.

    Returns one row per hired line with its batch and line number.
    """
    parsed = parse_hire_lines(uploads)
    write_table(parsed.filter(F.col("status") != "ok"), out_root, "rejected_hire_lines")
    accepted = parsed.filter(F.col("status") == "ok")
    write_staging(accepted_hires(accepted), f"{out_root.rstrip('/')}/loading")
    order = [F.col(c).asc_nulls_first() for c in (*HIRE_ORDER, "batch_id", "line_no")]
    numbered = number_in_order(accepted.select("batch_id", "line_no", *STAGED_COLUMNS), order,
                               greatest_id(db.employees))
    hired = numbered.select(
        "batch_id", "line_no", "system_id", "first_name", "last_name", "team_id", "title_id",
        "employee_type", parse_browser_date(F.col("start_date")).alias("start_date"),
        F.col("start_date").alias("start_date_raw"))
    write_table(hired, out_root, "hires")
    hired = spark.read.parquet(table_path(out_root, "hires"))
    new = write_workforce(add_hires(db, hired, as_of), out_root,
                          ("employees", "team_roles", "change_log"))
    clear_staging(spark, out_root)
    exports = f"{out_root.rstrip('/')}/exports"
    export_report(reports.current_snapshot(new, as_of), f"{exports}/current_snapshot")
    export_report(reports.monthly_report(spark, new, as_of), f"{exports}/monthly_report")
    return hired


def nightly_update(spark: SparkSession, db: Workforce, staged: DataFrame, requests: DataFrame,
                   erasures: DataFrame, store: str, exports: str, as_of=DEFAULT_AS_OF) -> Workforce:
    """Hire all staged people, apply the fit role changes, erase people on request and export the reports.

    Each stage works on the tables as the one before left them.  Role changes that are unfit then are
    written apart with their reason.  All tables and an empty staging table go into a new version under
    ``store``, which is published, and the exports in ``exports`` renewed, once everything is written;
    a failure at any point leaves the published version, its staging and the exports as they were.
    """
    version = new_version(store)
    write_table(number_staged_hires(staged.select(*STAGED_COLUMNS), db.employees).select(*HIRED_COLUMNS), version, "hires")
    db = add_hires(db, spark.read.parquet(table_path(version, "hires")), as_of)
    write_table(validate_role_changes(requests, db.team_roles), version, "judged_role_changes")
    judged = spark.read.parquet(table_path(version, "judged_role_changes"))
    write_table(judged.filter(F.col("status") != "ok"), version, "quarantined_role_changes")
    db = apply_role_changes(db, judged.filter(F.col("status") == "ok").select(*REQUEST_COLUMNS), as_of)
    db, report = delete_employees(db, erasures)
    write_all({"erasure_report": report, **db.tables()}, version)
    clear_staging(spark, version)
    new = load_workforce(spark, version)
    built = {name: report_by_name(spark, new, name, as_of) for name in MENU_REPORTS}
    write_all({f"report_{name}": df for name, df in built.items()}, version)
    publish(spark, store, version)
    for name in built:
        export_report(spark.read.parquet(table_path(version, f"report_{name}")), f"{exports.rstrip('/')}/{name}")
    return new


def backfill_change_log(spark: SparkSession, db: Workforce, out_root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write a new audit log with the rows it lacked; returns these rows, read back from beside it."""
    write_table(missing_log_rows(db.change_log, db.team_roles, as_of), out_root, "missing_log_rows")
    missing = spark.read.schema(CHANGE_LOG).parquet(table_path(out_root, "missing_log_rows"))
    write_table(db.change_log.unionByName(missing), out_root, "change_log")
    return missing


def repair_role_history(spark: SparkSession, roles: DataFrame, out_root: str) -> DataFrame:
    """Write a corrected role history, and the rows that have no place in it with their reason."""
    write_all({"team_roles": spells.repair_role_history(roles),
               "quarantined_team_roles": spells.spell_faults(roles).filter(F.col("reason").isNotNull())}, out_root)
    return scan_table(spark, out_root, "team_roles")


ROSTER_COLUMNS = tuple(f.name for f in TEAM_ROLES.fields)


def monthly_roster_snapshots(spark: SparkSession, roles: DataFrame, out_path: str,
                             start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the roster at every month end into ``out_path``, one partition per month.

    Each run appends its months under its own run number and then records which months it wrote,
    also empty ones, in ``<out_path>-runs``; reading takes, per month, the latest recorded run.
    Rerunning one month therefore replaces that month only, and no earlier file is touched.
    """
    run = F.lit(time.time_ns()).cast("bigint").alias("run")
    present = month_end_presence(roles, start, as_of, columns=ROSTER_COLUMNS)
    (present.select("dt", *ROSTER_COLUMNS, run)
     .write.mode("append").partitionBy("dt", "run").parquet(out_path))
    month_spine(spark, start, as_of).select("dt", run).coalesce(1).write.mode("append").parquet(_runs_path(out_path))
    return read_roster_snapshots(spark, out_path)


def _runs_path(path: str) -> str:
    return f"{path.rstrip('/')}-runs"


def read_roster_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The latest written roster of every month in ``path``."""
    schema = T.StructType(TEAM_ROLES.fields + [T.StructField("dt", T.DateType()),
                                               T.StructField("run", T.LongType())])
    rows = spark.read.schema(schema).parquet(path)
    # One row per month: bounded by the calendar.
    latest = (spark.read.schema("dt DATE, run BIGINT").parquet(_runs_path(path))
              .groupBy("dt").agg(F.max("run").alias("run")))
    return rows.join(F.broadcast(latest), ["dt", "run"]).select("dt", *ROSTER_COLUMNS)
