"""How often reports read and exchange their tables, on small tables made up for the tests."""

import datetime as dt
from rosterkit.operators.sequence import hot_keys
from rosterkit.plans import reports
from rosterkit.plans.risk import snapshot_features
from rosterkit.sources.tables import scan_table, write_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_leavers_report_reads_the_log_once(spark, sample, workdir):
    write_table(sample.change_log, workdir, "change_log")
    db = sample.replace(change_log=scan_table(spark, workdir, "change_log"))
    assert _plan(reports.former_employees(db)).count("change_log.parquet") == 1


def test_leavers_report_drops_other_people_before_exchanges(spark, sample):
    assert _plan(reports.former_employees(sample)).count("bit_get(") >= 3
    log = spark.range(2000).selectExpr("id as system_id", "'x' as note")
    few = reports._perhaps_among(log, spark.sql("select explode(array(5L, 70L, 1999L, 5000L, null)) as system_id"))
    assert "hashpartitioning(system_id" not in _plan(few)
    left = [r.system_id for r in few.collect()]
    assert {5, 70, 1999} <= set(left) and len(left) < 20


def test_monthly_report_leaves_badges_behind(spark, sample, workdir):
    write_table(sample.team_roles, workdir, "team_roles")
    db = sample.replace(team_roles=scan_table(spark, workdir, "team_roles"))
    assert "employee_id:string" not in _plan(reports.monthly_report(spark, db)).split("ReadSchema", 1)[1]


def test_frequent_keys_are_sought_by_groups_of_keys(spark):
    rows = spark.createDataFrame([(k,) for k in [1, 1, 1, None, None, None, 2, 2, 3]], "k long")
    hot = hot_keys(rows, "k", 2)
    assert "HashAggregate(keys=[_group" in _plan(hot)
    assert {(r.k, r["_rows"]) for r in hot.collect()} == {(1, 3), (None, 3)}


def test_risk_features_exchange_only_role_rows(sample):
    days = [dt.date(2018, 6, 1), dt.date(2019, 6, 1)]
    assert _plan(snapshot_features(sample.team_roles, days, with_label=True)).count("Exchange ") == 1
