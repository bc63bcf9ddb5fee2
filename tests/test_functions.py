"""Column functions: date text, month arithmetic, tenure rounding, state arrays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterkit.functions.dates import month_diff, month_spine, parse_browser_date, tenure_years
from rosterkit.functions.state import encode_state, state_value

D = dt.date


@pytest.mark.parametrize("text, expected", [
    ("Mon Feb 03 2020 00:00:00 GMT-0500 (EST)", D(2020, 2, 3)),
    ("Mon Feb 03 2020", D(2020, 2, 3)),
    ("Mon Feb 3 2020", D(2020, 2, 3)),
    ("Fri Feb 03 2020", D(2020, 2, 3)),
    ("mon FEB 03 2020", D(2020, 2, 3)),
    ("Mon Feb 03 2020 03:00:00 GMT-0500 (EST)", None),
    ("2020-02-03", None),
    ("Sun Feb 30 2020 00:00:00 GMT-0500 (EST)", None),
    ("Xyz Feb 03 2020", None),
    ("Mon Foo 03 2020", None),
    ("Mon  Feb 03 2020", None),
    ("n/a", None),
    ("", None),
    (None, None),
])
def test_parse_browser_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(parse_browser_date(F.col("t"))).first()[0] == expected


def test_month_diff_ignores_days_and_rounds_half_away(spark):
    df = spark.createDataFrame([(D(2020, 1, 31), D(2020, 2, 1)), (D(2019, 6, 1), D(2020, 1, 15)),
                                (D(2020, 10, 1), D(2020, 1, 15))], "s DATE, e DATE")
    got = df.select(month_diff(F.col("e"), F.col("s")).alias("m")).select(
        "m", tenure_years(F.col("m")).alias("y")).collect()
    assert [(r.m, r.y) for r in got] == [(1, 0.1), (7, 0.6), (-9, -0.8)]
    halves = spark.range(-30, 31).select(tenure_years(F.col("id") * 3).alias("y"), (F.col("id") * 3).alias("m"))
    for row in halves.collect():
        exact = row.m / 12
        expected = (1 if exact >= 0 else -1) * int(abs(exact) * 10 + 0.5 + 1e-9) / 10
        assert row.y == pytest.approx(expected)


def test_month_spine(spark):
    months = [r.dt for r in month_spine(spark, "2019-11-20", "2020-02-01").collect()]
    assert months == [D(2019, 11, 1), D(2019, 12, 1), D(2020, 1, 1), D(2020, 2, 1)]
    assert month_spine(spark, "2021-01-01", "2020-01-01").count() == 0


def test_state_round_trip(spark):
    df = spark.createDataFrame([(4, 10, None, D(2019, 5, 1))],
                               "title_id BIGINT, team_id BIGINT, employee_type STRING, start_date DATE")
    state = df.select(encode_state(F.col("title_id"), F.col("team_id"), F.col("employee_type"),
                                   F.col("start_date")).alias("s"))
    row = state.first()
    assert [(e.name, e.value) for e in row.s] == [
        ("title_id", "4"), ("team_id", "10"), ("employee_type", None), ("start_date", "2019-05-01")]
    picked = state.select(state_value(F.col("s"), "team_id"), state_value(F.col("s"), "missing")).first()
    assert tuple(picked) == ("10", None)
