"""Hires, role changes and erasures that rewrite only the buckets of the people concerned.

They do what the jobs on whole tables do.  Hires and audit rows are added beside the existing
rows; role history is rewritten in the buckets of people with a change, and all three person tables
in those of people to erase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.model import Workforce, load_workforce
from rosterkit.operators.changes import REQUEST_COLUMNS, apply_role_changes, delete_employees, validate_role_changes
from rosterkit.operators.hires import hire_rows
from rosterkit.plans.jobs import HIRED_COLUMNS, number_staged_hires
from rosterkit.schema import DEFAULT_AS_OF, TABLE_SCHEMAS
from rosterkit.session import cut_lineage, scratch_path
from rosterkit.sources.hire_files import STAGED_COLUMNS
from rosterkit.sources.person_store import PERSON_TABLES, PersonStore
from rosterkit.sources.tables import scan_table


def _people(store: PersonStore, touched: DataFrame, *names: str) -> Workforce:
    """The named tables in the touched buckets; the others are empty."""
    empty = {name: store.spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in ("titles", "teams_hierarchy", *PERSON_TABLES)}
    return Workforce(**{**empty, **{name: store.read(name, touched) for name in names}})


def hire(store: PersonStore, staged: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hire all staged people under new ids; reads no more than the ids of `employees`."""
    hired = cut_lineage(number_staged_hires(staged.select(*STAGED_COLUMNS), store.read("employees")).select(*HIRED_COLUMNS))
    rows = hire_rows(hired, as_of)
    store.write("hire", added={name: rows[name] for name in PERSON_TABLES})
    return hired


def change_roles(store: PersonStore, requests: DataFrame, as_of=DEFAULT_AS_OF, carry_badge: bool = False) -> DataFrame:
    """Apply the fit requests; returns all requests with their status and the reason against unfit ones."""
    asked = cut_lineage(store.buckets_of(requests))
    db = _people(store, asked, "team_roles")
    judged = cut_lineage(validate_role_changes(requests, db.team_roles))
    fit = judged.filter(F.col("status") == "ok").select(*REQUEST_COLUMNS)
    touched = cut_lineage(store.buckets_of(fit))
    new = apply_role_changes(_people(store, touched, "team_roles"), fit, as_of, carry_badge)
    store.write("change roles", added={"change_log": new.change_log}, replaced={"team_roles": new.team_roles}, touched=touched)
    return judged


def erase(store: PersonStore, requests: DataFrame) -> DataFrame:
    """Take the requested people out of all person tables; returns how many rows each had.

    The folders written before still hold their rows; remove those under the retention rule of the
    storage once no reader needs them.
    """
    touched = cut_lineage(store.buckets_of(requests))
    kept, report = delete_employees(_people(store, touched, *PERSON_TABLES), requests)
    report = cut_lineage(report)
    store.write("erase", replaced={name: getattr(kept, name) for name in PERSON_TABLES}, touched=touched)
    return report


def update_in_buckets(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_root: str | None = None, buckets: int | None = None) -> DataFrame:
    """Put the tables into buckets, work through all pending hires, role changes and erasures there, and report what each job wrote.

    One row per job and table: how many buckets it wrote out of all, whether it replaced their rows
    or added to them, and the rows written.
    """
    db = load_workforce(spark, root)
    store = PersonStore.create(spark, out_root or scratch_path(spark, "people"), {name: getattr(db, name) for name in PERSON_TABLES}, buckets)
    hire(store, scan_table(spark, root, "staged_hires"), as_of)
    change_roles(store, scan_table(spark, root, "role_changes"), as_of)
    erase(store, scan_table(spark, root, "erasure_requests"))
    return (store.commits().groupBy("number", "job", "table_name", "replaces", "buckets")
            .agg(F.count(F.lit(1)).alias("buckets_written"), F.sum("row_count").alias("rows_written"))
            .orderBy("number", "table_name").select("job", "table_name", "replaces", "buckets_written", "buckets", "rows_written"))
