"""Properties that must hold whatever the data: numbering, partitioning, round trips."""

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterkit.model import Workforce
from rosterkit.operators.changes import delete_employees
from rosterkit.plans import catalog, jobs, reports
from rosterkit.sources.tables import load_rows, scan_table

from tests import oracle
from tests.conftest import AS_OF, data_dir

names = st.one_of(st.none(), st.text(alphabet="abcAB é林", max_size=3))


def test_results_do_not_depend_on_partition_count(spark):
    root = str(data_dir() / "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        results.append([oracle.spark_rows(getattr(catalog, q)(spark, root)) for q in
                        ("monthly_report", "headcount_by_team_month", "former_employees_latest",
                         "role_history_checks", "allocate_ids")])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    for a, b in zip(*results):
        assert sorted(a, key=str) == sorted(b, key=str)


def test_hire_then_erase_restores_the_tables(spark, sample, workdir):
    hired = jobs.hire_employee(spark, sample, workdir, first_name="Ann", team_id=7, title_id=4,
                               employee_type="Full time", start_date="2020-01-02", as_of=AS_OF)
    new_id = hired.first().system_id
    grown = sample.replace(**{n: scan_table(spark, workdir, n)
                              for n in ("employees", "team_roles", "change_log")})
    erasure = spark.createDataFrame([(new_id, None)], "system_id BIGINT, requested_at TIMESTAMP_NTZ")
    back, report = delete_employees(grown, erasure)
    assert [tuple(r) for r in report.collect()] == [(new_id, 1, 1, 1)]
    for name in ("employees", "team_roles", "change_log"):
        assert sorted(map(str, getattr(back, name).collect())) == \
            sorted(map(str, getattr(sample, name).collect()))


def test_one_open_role_per_person_after_changes(spark):
    root = str(data_dir() / "sf0.01")
    roles = catalog.change_request_stream(spark, root)
    before = scan_table(spark, root, "team_roles").filter("end_date IS NULL").groupBy("system_id") \
        .count().filter("count > 1").select("system_id")
    after = roles.filter("end_date IS NULL AND system_id IS NOT NULL").groupBy("system_id").count() \
        .filter("count > 1").select("system_id")
    assert after.subtract(before).count() == 0


def test_empty_tables_give_empty_reports(spark):
    empty = Workforce(**{n: load_rows(spark, n, []) for n in
                         ("employees", "titles", "teams_hierarchy", "team_roles", "change_log")})
    assert reports.current_snapshot(empty, AS_OF).count() == 0
    assert reports.former_employees(empty).count() == 0
    assert reports.hierarchy(empty).count() == 0
    series = reports.monthly_report(spark, empty, AS_OF, start="2019-11-01").collect()
    assert [(r.dt, r.net_employee_count) for r in series] == [
        (dt.date(2019, 11, 1), 0), (dt.date(2019, 12, 1), 0), (dt.date(2020, 1, 1), 0)]


def test_one_huge_person_spread_over_many_tasks(spark):
    from rosterkit.operators.sequence import sequence_within

    rows = [(7 if i % 5 else 8, i % 3, dt.date(2000, 1, 1) + dt.timedelta(days=i)) for i in range(60)]
    df = spark.createDataFrame(rows, "system_id BIGINT, team_id BIGINT, start_date DATE")
    order = [F.col("start_date").asc_nulls_first()]
    spread = sequence_within(df, "system_id", order, ["team_id", "start_date"], number="n",
                             hot_rows=10, rows_per_task=7)
    w = Window.partitionBy("system_id").orderBy(*order)
    plain = df.select("*", F.row_number().over(w).alias("n"),
                      F.lag("team_id").over(w).alias("previous_team_id"),
                      F.lag("start_date").over(w).alias("previous_start_date"))
    assert sorted(map(tuple, spread.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_time_to_promotion_with_every_run_spread(spark):
    from rosterkit.operators.history import role_history_with_previous, time_to_promotion
    from rosterkit.plans.reference_sql import reference_sql

    root = str(data_dir() / "odd")
    history = role_history_with_previous(scan_table(spark, root, "team_roles"),
                                         scan_table(spark, root, "titles"))
    spread = time_to_promotion(history, hot_rows=1)
    problem = oracle.diff(spread, oracle.duck(root), reference_sql()["time_to_promotion"])
    assert problem is None, problem
