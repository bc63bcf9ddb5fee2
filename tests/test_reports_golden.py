"""Reports on the small sample company, against results worked out by hand."""

import datetime as dt

from rosterkit.plans import reports

from tests.conftest import AS_OF

D = dt.date


def test_current_snapshot_rows_and_order(sample):
    rows = reports.current_snapshot(sample, AS_OF).collect()
    got = [(r.system_id, r.current_team, r.title_id, r.hire_start_date, r.current_role_start_date,
            r.tenure_years) for r in rows]
    assert got == [
        (1, "Leadership Team", 1, D(2015, 1, 1), D(2018, 1, 1), 5.0),
        (2, "Marketing", 2, D(2016, 2, 1), D(2018, 2, 1), 3.9),
        (4, "Marketing - Squad 1", 3, D(2018, 4, 1), D(2018, 4, 1), 1.8),
        (6, "Marketing - Squad 1", 5, D(2019, 6, 1), D(2019, 6, 1), 0.6),
        (7, "Marketing - Squad 2", 3, D(2019, 6, 1), D(2019, 6, 1), 0.6),
        (8, "Marketing - Squad 2", 7, D(2019, 6, 1), D(2019, 6, 1), 0.6),
        (3, "Operations", 2, D(2017, 3, 1), D(2019, 3, 1), 2.8),
        (9, "Operations - Squad 2", 3, D(2019, 6, 1), D(2019, 6, 1), 0.6),
        (5, "Operations - Squad 2", 4, D(2019, 5, 1), D(2019, 5, 1), 0.7),
        (10, "Operations - Squad 2", 5, D(2019, 6, 1), D(2019, 6, 1), 0.6),
        (11, "Operations - Squad 2", 6, D(2019, 6, 1), D(2019, 6, 1), 0.6),
    ]
    assert rows[0].current_title == "Vice President" and rows[0].employee_id == "T001"


def test_former_employees_empty_without_leavers(sample):
    assert reports.former_employees(sample).count() == 0
    assert reports.former_employees_latest(sample).count() == 0


def _edges(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_hierarchy_rows(sample):
    df = reports.hierarchy(sample)
    assert df.count() == 11
    got = _edges(df, "team_id", "first_name", "sub_teams", "team_manager", "sub_team_employee_name")
    assert (3, "Aron", 10, "Trevor", "Harry") in got
    assert (3, "Aron", 10, "Trevor", "Monty") in got
    assert (3, "Aron", 10, "Trevor", "Steve") in got
    assert (1, "Aamna", 4, None, None) in got
    assert (2, "Robin", 7, "Matt", "Dinesh") in got
    team_ids = [r.team_id for r in df.collect()]
    assert team_ids == sorted(team_ids)


def test_hierarchy_summary_rows(sample):
    got = _edges(reports.hierarchy_summary(sample), "team_id", "first_name", "sub_teams",
                 "team_manager", "count_directors", "count_managers", "count_team_members")
    assert got == sorted([
        (1, "Aamna", 2, "Robin", 1, None, None),
        (1, "Aamna", 3, "Aron", 1, None, None),
        (1, "Aamna", 4, None, None, None, None),
        (1, "Aamna", 5, None, None, None, None),
        (1, "Aamna", 6, None, None, None, None),
        (2, "Robin", 7, "Matt", None, 1, 1),
        (2, "Robin", 8, "Steph", None, 1, 1),
        (3, "Aron", 9, None, None, None, None),
        (3, "Aron", 10, "Trevor", None, 1, 3),
    ], key=lambda t: tuple((x is None, x) for x in t))


def test_monthly_report_series(spark, sample):
    rows = reports.monthly_report(spark, sample, AS_OF).collect()
    assert len(rows) == 61
    assert rows[0].dt == D(2015, 1, 1) and rows[-1].dt == D(2020, 1, 1)
    by_month = {r.dt: tuple(r)[1:] for r in rows}
    assert by_month[D(2015, 1, 1)] == (1, 1, 0, 0, 0, 0)
    assert by_month[D(2017, 1, 1)] == (2, 0, 1, 0, 1, 0)
    assert by_month[D(2018, 1, 1)] == (3, 0, 1, 1, 0, 0)
    assert by_month[D(2019, 3, 1)] == (4, 0, 1, 0, 1, 0)
    assert by_month[D(2019, 6, 1)] == (11, 6, 0, 0, 0, 0)
    assert by_month[D(2019, 7, 1)] == (11, 0, 0, 0, 0, 0)
    assert by_month[D(2016, 3, 1)] == (2, 0, 0, 0, 0, 0)


def test_monthly_report_empty_when_start_after_as_of(spark, sample):
    assert reports.monthly_report(spark, sample, "2014-01-01", start="2015-01-01").count() == 0
