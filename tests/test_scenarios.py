"""Write workflows on the sample company, each checked through the reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterkit.model import Workforce
from rosterkit.operators.changes import SeveralOpenRolesError, apply_role_changes, delete_employees
from rosterkit.plans import jobs, reports
from rosterkit.sources.tables import load_rows, scan_table

from tests.conftest import AS_OF, change_rows

D = dt.date


def month(spark, db, day, cumulative=False):
    rows = reports.monthly_report(spark, db, AS_OF, cumulative_exits=cumulative).collect()
    return {r.dt: r for r in rows}[day]


def states(row):
    return ([e.value for e in row.old_state] if row.old_state is not None else None,
            [e.value for e in row.new_state])


def test_promotion(spark, sample):
    changes = change_rows(spark, [(6, D(2019, 9, 10), "Promotion", 2, 2, "Full time")])
    db = apply_role_changes(sample, changes, AS_OF)
    roles = db.team_roles.filter("system_id = 6").orderBy("start_date").collect()
    assert db.team_roles.count() == 16
    assert roles[0].end_date == D(2019, 9, 10) and roles[1].employee_id is None
    assert roles[1].end_date is None and roles[1].team_id == 2
    log = db.change_log.collect()
    assert len(log) == 1 and log[0].change_date == D(2020, 1, 15) and log[0].change_type == "Promotion"
    assert states(log[0]) == (["5", "7", "Contractor", "2019-06-01"], ["2", "2", "Full time", "2019-09-10"])
    sept = month(spark, db, D(2019, 9, 1))
    assert (sept.promotions, sept.team_changes, sept.contract_conversions) == (1, 1, 1)
    assert reports.hierarchy(db).count() == 14
    assert reports.hierarchy_summary(db).count() == 12
    carried = apply_role_changes(sample, changes, AS_OF, carry_badge=True)
    badges = [r.employee_id for r in carried.team_roles.filter("system_id = 6").collect()]
    assert badges == ["X004", "X004"]


def test_exit(spark, sample):
    changes = change_rows(spark, [(5, D(2019, 10, 15), "Voluntary Exit", 10, 4, "Former")])
    db = apply_role_changes(sample, changes, AS_OF)
    assert reports.current_snapshot(db, AS_OF).count() == 10
    leavers = [tuple(r) for r in reports.former_employees(db).collect()]
    assert leavers == [(5, "Steve", None, "Former", D(2019, 5, 1), "2019-10-15", "Voluntary Exit",
                        "Operations - Squad 2", "Developer", 0.4)]
    assert month(spark, db, D(2019, 10, 1)).net_employee_count == 10
    assert month(spark, db, D(2019, 11, 1)).net_employee_count == 11
    assert month(spark, db, D(2019, 11, 1), cumulative=True).net_employee_count == 10
    assert reports.hierarchy(db).count() == 11
    assert reports.hierarchy(db, active_only=True).count() == 10


def test_two_changes_on_one_day(spark, sample):
    changes = change_rows(spark, [(5, D(2019, 10, 15), "Team Change", 9, 4, "Contractor"),
                                  (5, D(2019, 10, 15), "Termination", 9, 4, "Former")])
    db = apply_role_changes(sample, changes, AS_OF)
    assert reports.former_employees(db).count() == 8
    latest = reports.former_employees_latest(db).collect()
    assert [(r.change_type, r.last_team, r.last_title) for r in latest] == [
        ("Termination", "Operations - Squad 1", "Developer")]
    october = month(spark, db, D(2019, 10, 1))
    assert (october.team_changes, october.exits) == (1, 1)


def test_leave(spark, sample):
    before = {r.dt: tuple(r) for r in reports.monthly_report(spark, sample, AS_OF).collect()}
    changes = change_rows(spark, [(8, D(2019, 11, 1), "Team Change", 8, 7, "Leave")])
    db = apply_role_changes(sample, changes, AS_OF)
    assert reports.current_snapshot(db, AS_OF).filter("system_id = 8").count() == 0
    assert reports.former_employees(db).count() == 0
    after = {r.dt: tuple(r) for r in reports.monthly_report(spark, db, AS_OF).collect()}
    assert after == before


def test_promotion_then_erasure(spark, sample):
    changes = change_rows(spark, [(6, D(2019, 9, 10), "Promotion", 2, 2, "Full time")])
    db = apply_role_changes(sample, changes, AS_OF)
    kept, report = delete_employees(db, spark.createDataFrame([(6, None)], "system_id BIGINT, requested_at TIMESTAMP_NTZ"))
    assert (kept.employees.count(), kept.team_roles.count(), kept.change_log.count()) == (10, 14, 0)
    assert [tuple(r) for r in report.collect()] == [(6, 1, 2, 1)]


def test_single_hire_and_empty_tables(spark, sample, workdir):
    hired = jobs.hire_employee(spark, sample, workdir + "/one", first_name="Ann", start_date=AS_OF,
                               employee_type="Full time", as_of=AS_OF)
    assert [r.system_id for r in hired.collect()] == [12]
    new = sample.replace(**{n: scan_table(spark, workdir + "/one", n)
                            for n in ("employees", "team_roles", "change_log")})
    assert new.team_roles.filter("system_id = 12 AND end_date IS NULL").count() == 1
    assert new.change_log.filter("system_id = 12 AND change_type = 'New hire'").count() == 1
    assert reports.current_snapshot(new, AS_OF).filter("system_id = 12").count() == 0
    assert month(spark, new, D(2020, 1, 1)).new_hires == 1
    empty = Workforce(**{n: load_rows(spark, n, []) for n in
                         ("employees", "titles", "teams_hierarchy", "team_roles", "change_log")})
    first = jobs.hire_employee(spark, empty, workdir + "/empty", first_name="Ann", as_of=AS_OF)
    assert [r.system_id for r in first.collect()] == [1]


def test_change_for_unknown_person(spark, sample):
    changes = change_rows(spark, [(99, D(2019, 12, 1), "Promotion", 7, 4, "Full time")])
    db = apply_role_changes(sample, changes, AS_OF)
    assert db.team_roles.filter("system_id = 99").count() == 1
    assert db.change_log.filter("system_id = 99 AND old_state IS NULL").count() == 1
    assert reports.current_snapshot(db, AS_OF).count() == 11
    assert month(spark, db, D(2019, 12, 1)).new_hires == 1


def test_change_for_person_with_two_open_roles_fails(spark, sample):
    extra = load_rows(spark, "team_roles", [(4, 8, 3, "T004", "Full time", D(2019, 1, 1), None)])
    db = sample.replace(team_roles=sample.team_roles.unionByName(extra))
    changes = change_rows(spark, [(4, D(2019, 12, 1), "Promotion", 7, 2, "Full time")])
    with pytest.raises(SeveralOpenRolesError):
        apply_role_changes(db, changes, AS_OF)
    from rosterkit.operators.changes import capture_old_state
    with pytest.raises(SeveralOpenRolesError):
        capture_old_state(changes, db.team_roles)
    assert db.team_roles.count() == 16


def test_batch_equals_one_at_a_time(spark, sample):
    one = [(6, D(2019, 9, 10), "Promotion", 2, 2, "Full time")]
    two = [(6, D(2019, 11, 1), "Team Change", 8, 2, "Full time")]
    both = apply_role_changes(sample, change_rows(spark, one + two), AS_OF)
    step = apply_role_changes(sample, change_rows(spark, one), AS_OF)
    step = apply_role_changes(step, change_rows(spark, two).withColumn("request_id", F.lit(2).cast("bigint")),
                              AS_OF)
    assert sorted(map(tuple, both.team_roles.collect()), key=str) == \
        sorted(map(tuple, step.team_roles.collect()), key=str)
    assert sorted(map(str, both.change_log.collect())) == sorted(map(str, step.change_log.collect()))
