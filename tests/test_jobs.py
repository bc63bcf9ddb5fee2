"""Whole jobs leave the tables and files their steps promise, and never touch their inputs."""

import glob

from pyspark.sql import functions as F

from rosterkit.plans import catalog
from rosterkit.sources.tables import scan_table

from tests.conftest import data_dir

ROOT = str(data_dir() / "sf0.001")


def count(spark, root, name):
    return scan_table(spark, root, name).count()


def test_delete_employees_job_writes_new_versions(spark, workdir):
    report = catalog.delete_employees(spark, ROOT, out_root=workdir)
    ids = [r.system_id for r in report.collect()]
    for name in ("employees", "team_roles", "change_log"):
        kept = scan_table(spark, workdir, name)
        assert kept.filter(F.col("system_id").isin(ids)).count() == 0
        removed = scan_table(spark, ROOT, name).filter(F.col("system_id").isin(ids)).count()
        assert kept.count() == count(spark, ROOT, name) - removed
    assert scan_table(spark, workdir, "change_log").count() <= count(spark, ROOT, "change_log")


def test_apply_role_changes_sets_aside_ambiguous_people(spark, workdir):
    root = str(data_dir() / "sf0.01")
    roles = catalog.apply_role_changes(spark, root, out_root=workdir)
    aside = spark.read.parquet(f"{workdir}/quarantined_role_changes.parquet")
    requests = scan_table(spark, root, "role_changes").dropDuplicates(["request_id"])
    applied = requests.join(aside.select("request_id"), "request_id", "left_anti").count()
    assert aside.count() > 0
    assert roles.count() == count(spark, root, "team_roles") + applied
    log = scan_table(spark, workdir, "change_log")
    assert log.count() == count(spark, root, "change_log") + applied


def test_quarantine_splits_every_role_row(spark, workdir):
    catalog.quarantine_role_faults(spark, ROOT, out_root=workdir)
    clean = spark.read.parquet(f"{workdir}/team_roles_clean.parquet").count()
    faulty = spark.read.parquet(f"{workdir}/team_roles_faulty.parquet")
    assert clean + faulty.count() == count(spark, ROOT, "team_roles")
    assert faulty.filter(F.size("checks") == 0).count() == 0


def test_concurrent_writes_raise_when_one_fails(spark, workdir):
    import pytest

    from rosterkit.plans.jobs import write_all

    people = spark.createDataFrame([(1, "a", None)], "system_id BIGINT, first_name STRING, last_name STRING")
    write_all({"employees": people}, workdir)
    titles = spark.createDataFrame([(1, "t")], "title_id BIGINT, title_name STRING")
    with pytest.raises(Exception):
        write_all({"titles": titles, "employees": people}, workdir)
    assert scan_table(spark, workdir, "titles").count() == 1
    assert scan_table(spark, workdir, "employees").count() == 1
