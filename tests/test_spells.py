"""Spell repair, log backfill, retention and turnover on small hand-worked histories made up for the tests."""

import datetime as dt
from rosterkit.operators import spells
from rosterkit.plans import catalog
from rosterkit.sources.tables import load_rows, scan_table

from tests.conftest import data_dir

D = dt.date


def roles(spark, *rows):
    """Role rows of (person, team, title, type, start, end), without badges."""
    return load_rows(spark, "team_roles", [(p, team, title, None, kind, start, end) for p, team, title, kind, start, end in rows])


def found(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_repair_cuts_overlaps_and_spells_types_alike(spark):
    history = roles(
        spark,
        (1, 5, 4, " full-TIME", D(2020, 1, 1), None), (1, 5, 4, "Full time", D(2020, 1, 1), None),
        (1, 6, 4, "On-Leave ", D(2020, 3, 1), D(2021, 1, 1)), (1, 7, 4, "Vendor", D(2020, 6, 1), D(2020, 7, 1)),
        (1, 7, 4, "former", D(2022, 1, 1), None), (1, 8, 4, "Former", D(2022, 1, 1), None),
        (2, 5, 4, "- leave", D(2020, 1, 1), D(2020, 1, 1)),
        (None, 5, 4, "Leave", D(2020, 1, 1), None), (3, 5, 4, "Leave", None, None), (3, 5, 4, "Leave", D(2020, 1, 2), D(2020, 1, 1)))
    repaired = spells.repair_role_history(history)
    assert found(repaired, "system_id", "team_id", "employee_type", "start_date", "end_date") == sorted([
        (1, 5, "Full time", D(2020, 1, 1), D(2020, 3, 1)), (1, 6, "Leave", D(2020, 3, 1), D(2020, 6, 1)),
        (1, 7, "Vendor", D(2020, 6, 1), D(2020, 7, 1)), (1, 7, "Former", D(2022, 1, 1), D(2022, 1, 1)),
        (1, 8, "Former", D(2022, 1, 1), None), (2, 5, "- leave", D(2020, 1, 1), D(2020, 1, 1))], key=str)
    reasons = spells.spell_faults(history).filter("reason is not null")
    assert found(reasons, "reason") == [("end_before_start",), ("null_person",), ("null_start_date",)]


def test_repair_is_done_once(spark, workdir):
    root = str(data_dir() / "odd")
    once = catalog.repair_role_history(spark, root, out_root=f"{workdir}/once")
    aside = spark.read.parquet(f"{workdir}/once/quarantined_team_roles.parquet")
    assert aside.count() == spells.spell_faults(scan_table(spark, root, "team_roles")).filter("reason is not null").count() > 0
    twice = spells.repair_role_history(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert once.filter("end_date is null").groupBy("system_id").count().filter("count > 1").isEmpty()


def test_retention_counts_anniversaries_rehires_and_leave(spark):
    history = roles(
        spark,
        (1, 5, 4, "Full time", D(2016, 2, 29), D(2017, 2, 28)), (1, 5, 4, "Former", D(2017, 2, 28), D(2018, 1, 1)),
        (1, 5, 4, "Leave", D(2018, 1, 1), None),
        (2, 5, 4, "Contractor", D(2016, 5, 1), D(2017, 5, 2)), (2, 5, 4, "Contractor", D(2016, 5, 1), D(2017, 5, 2)),
        (3, 5, 4, "Full time", D(2018, 3, 1), None), (4, 5, 4, "Full time", None, None))
    by_year = spells.retention_by_hire_cohort(history, "2019-02-28")
    assert found(by_year, "hire_year", "years_after", "people", "retained", "retention_rate") == [
        (2016, 1, 2, 1, 0.5), (2016, 2, 2, 1, 0.5), (2016, 3, 1, 1, 1.0)]


def test_turnover_counts_days_with_leader_and_members(spark):
    history = roles(
        spark,
        (9, 5, 1, "Full time", D(2020, 1, 1), D(2020, 1, 11)), (9, 5, 2, "Full time", D(2020, 1, 6), D(2020, 1, 16)),
        (9, 5, 2, "Full time", D(2020, 2, 1), None), (8, 6, 3, "Full time", D(2020, 1, 1), D(2020, 1, 2)),
        (1, 5, 4, "Full time", D(2019, 1, 1), D(2020, 1, 5)), (1, 5, 7, "Full time", D(2020, 1, 1), D(2020, 1, 6)),
        (1, 5, 7, "Former", D(2020, 1, 6), None), (1, 5, 7, "Former", D(2020, 1, 6), None),
        (2, 5, 4, "Contractor", D(2020, 1, 15), D(2020, 2, 3)), (2, 5, 4, "Former", D(2020, 2, 3), None),
        (3, 5, None, "Full time", D(2020, 1, 1), None), (3, 5, 4, "Leave", D(2020, 1, 1), None))
    # Led: 15 days of January, then 1 and 2 February.  Members there: 5 days, 1 day and 2 days.
    assert found(spells.leader_turnover(history, "2020-02-02"), "leader_system_id", "team_id", "days_led", "member_days", "exits", "exits_per_member_year") == [
        (8, 6, 1, 0, 0, None), (9, 5, 17, 8, 1, 365 / 8)]
