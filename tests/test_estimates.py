"""Approximate and learned results stay within their stated tolerances."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterkit.operators.roles import active_roles, hire_dates
from rosterkit.plans import catalog
from rosterkit.sources.tables import scan_table

from tests.conftest import data_dir


def test_tenure_quantiles_are_present_values_of_near_rank(spark):
    root = str(data_dir() / "sf0.01")
    roles = scan_table(spark, root, "team_roles")
    people = (active_roles(roles).filter("system_id IS NOT NULL").select("team_id", "system_id")
              .distinct().join(hire_dates(roles), "system_id")
              .select("team_id", F.datediff(F.lit("2026-09-30").cast("date"), "hire_start_date").alias("d"))
              .filter("d IS NOT NULL"))
    ranked = people.withColumn("rank", F.row_number().over(Window.partitionBy("team_id").orderBy("d")))
    got = catalog.approx_tenure_quantiles(spark, root).collect()
    values = {}
    for r in ranked.collect():
        values.setdefault(r.team_id, {}).setdefault(r.d, []).append(r["rank"])
    for row in got:
        n = row.people
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, row.p50_tenure_days), (0.9, row.p90_tenure_days)):
            ranks = values[row.team_id][v]
            assert any(abs(k - q * n) <= slack + 1 for k in ranks), (row, q)


def test_people_changed_estimate_within_two_percent(spark):
    root = str(data_dir() / "sf0.01")
    log = scan_table(spark, root, "change_log")
    exact = {r.dt: r.n for r in log.groupBy(F.trunc("change_date", "MM").alias("dt"))
             .agg(F.count_distinct("system_id").alias("n")).collect()}
    for r in catalog.approx_people_changed_by_month(spark, root).collect():
        n = exact[r.dt]
        assert abs(r.people_estimate - n) <= (0 if n <= 100 else 0.02 * n)


def test_exit_risk_is_calibrated_on_the_year_after_training(spark):
    root = str(data_dir() / "sf0.01")
    row = catalog.exit_risk_backtest(spark, root).first()
    assert row.gap <= 0.05
    scores = catalog.exit_risk_model(spark, root)
    assert scores.filter("exit_probability < 0 OR exit_probability > 1").count() == 0
    working = catalog.roster_as_of(spark, root).select("system_id").distinct()
    assert scores.select("system_id").distinct().count() == working.count() == scores.count()
