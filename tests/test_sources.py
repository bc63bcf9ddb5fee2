"""Typed scans, hire files, staging and exports."""

import glob

import pytest
from pyspark.sql import functions as F

from rosterkit.plans import catalog, jobs
from rosterkit.schema import TABLE_SCHEMAS
from rosterkit.sources.tables import SchemaDriftError, scan_table

from tests.conftest import data_dir


def test_schema_drift_fails_naming_the_table(spark, workdir):
    spark.createDataFrame([(1, "a")], "title_id INT, title_name STRING").write.parquet(
        f"{workdir}/titles.parquet")
    with pytest.raises(SchemaDriftError, match="titles"):
        scan_table(spark, workdir, "titles")
    spark.createDataFrame([(1,)], "system_id BIGINT").write.parquet(f"{workdir}/employees.parquet")
    with pytest.raises(SchemaDriftError, match="employees"):
        catalog.scan_tables_typed(spark, workdir)


@pytest.mark.parametrize("later", ["1L AS title_id", "1L AS title_id, 2 AS title_name", "1L AS title_id, 'a' AS title_name, 1 AS more"])
def test_drift_in_a_later_file_fails(spark, workdir, later):
    path = f"{workdir}/titles.parquet"
    for name in ("employees", "teams_hierarchy", "team_roles", "change_log", "staged_hires"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{workdir}/{name}.parquet")
    spark.sql("SELECT 1L AS title_id, 'a' AS title_name").write.parquet(path)
    spark.sql("SELECT 2L AS title_id, CAST(NULL AS STRING) AS title_name").write.mode("append").parquet(path)
    rows = {r.table_name: r.rows for r in catalog.scan_tables_typed(spark, workdir).collect()}
    assert rows["titles"] == 2 and rows["employees"] == 0
    spark.sql(f"SELECT {later}").write.mode("append").parquet(path)
    with pytest.raises(SchemaDriftError, match="titles"):
        catalog.scan_tables_typed(spark, workdir)


def test_monthly_roster_rerun_replaces_only_its_months(spark, workdir):
    root = str(data_dir() / "sf0.001")
    roles = scan_table(spark, root, "team_roles")
    out = f"{workdir}/roster"
    full = jobs.monthly_roster_snapshots(spark, roles, out, "2020-01-01", "2020-06-30")
    before = {r.dt: r["count"] for r in full.groupBy("dt").count().collect()}
    rerun = roles.filter(F.col("system_id") % 2 == 0)
    after = jobs.monthly_roster_snapshots(spark, rerun, out, "2020-03-01", "2020-03-31")
    counts = {r.dt: r["count"] for r in after.groupBy("dt").count().collect()}
    march = [d for d in before if d.month == 3][0]
    assert len(before) == 6 and set(counts) == set(before)
    assert counts[march] == jobs.monthly_roster_snapshots(
        spark, rerun, f"{workdir}/alone", "2020-03-01", "2020-03-31").count()
    assert all(counts[d] == before[d] for d in before if d != march)


def test_create_empty_tables_with_comments(spark, workdir):
    from rosterkit.sources.tables import create_tables

    create_tables(spark, workdir)
    for name in ("employees", "titles", "teams_hierarchy", "team_roles", "change_log"):
        df = scan_table(spark, workdir, name)
        assert df.count() == 0
    written = spark.read.parquet(f"{workdir}/team_roles.parquet").schema
    assert written["end_date"].metadata.get("comment") == "Day after the spell; null while open"


def test_reports_by_view_name(spark, sample):
    from tests.conftest import AS_OF

    jobs.register_report_views(spark, sample, AS_OF)
    assert spark.sql("SELECT count(*) FROM current_snapshot").first()[0] == 11
    assert spark.table("monthly_report").count() == 61
    with pytest.raises(KeyError):
        jobs.report_by_name(spark, sample, "no_such_report")
