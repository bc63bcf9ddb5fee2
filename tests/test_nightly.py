"""The nightly update shows all of its work or none of it, and renews the exports."""

import pytest

from rosterkit.model import load_workforce
from rosterkit.plans import jobs
from rosterkit.sources.tables import scan_table

from tests.conftest import data_dir

ROOT = str(data_dir() / "odd")


def test_nothing_pending_changes_nothing(spark, workdir):
    none = [scan_table(spark, ROOT, name).limit(0) for name in ("staged_hires", "role_changes", "erasure_requests")]
    old = load_workforce(spark, ROOT)
    new = jobs.nightly_update(spark, old, *none, workdir, f"{workdir}/exports")
    for name in ("employees", "team_roles", "change_log"):
        before, after = old.tables()[name], new.tables()[name]
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_a_rerun_month_can_become_empty(spark, workdir):
    history = scan_table(spark, ROOT, "team_roles")
    path = f"{workdir}/rosters"
    before = jobs.monthly_roster_snapshots(spark, history, path, "2020-01-01", "2020-03-31").groupBy("dt").count().count()
    after = jobs.monthly_roster_snapshots(spark, history.limit(0), path, "2020-02-01", "2020-02-29")
    assert before == 3 and sorted(str(row["dt"]) for row in after.select("dt").distinct().collect()) == ["2020-01-01", "2020-03-01"]
