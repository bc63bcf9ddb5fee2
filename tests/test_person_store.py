"""Updates of single buckets give the same tables as updates of whole ones, and leave other buckets alone."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterkit.model import load_workforce
from rosterkit.operators.changes import REQUEST_COLUMNS, apply_role_changes, delete_employees, validate_role_changes
from rosterkit.plans import partial
from rosterkit.sources.person_store import PERSON_TABLES, PersonStore
from rosterkit.sources.tables import scan_table

from tests.conftest import AS_OF, D, change_rows, data_dir

ROOT = str(data_dir() / "odd")


def same(a, b):
    return Counter(map(str, a.collect())) == Counter(map(str, b.select(a.columns).collect()))


def people(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "system_id BIGINT")


def buckets_in(df):
    return {int(re.search(r"person_bucket=(\d+)", f)[1]) for f in df.inputFiles()}


def test_same_tables_as_whole_table_jobs(spark, workdir):
    db = load_workforce(spark, ROOT)
    store = PersonStore.create(spark, workdir, {name: getattr(db, name) for name in PERSON_TABLES}, 16)
    for name in PERSON_TABLES:
        assert same(store.read(name), getattr(db, name))
    requests, erasures = (scan_table(spark, ROOT, name) for name in ("role_changes", "erasure_requests"))
    judged = partial.change_roles(store, requests)
    assert same(judged, validate_role_changes(requests, db.team_roles))
    db = apply_role_changes(db, judged.filter("status = 'ok'").select(*REQUEST_COLUMNS))
    report = partial.erase(store, erasures)
    db, expected = delete_employees(db, erasures)
    assert same(report, expected)
    for name in PERSON_TABLES:
        assert same(PersonStore(spark, workdir).read(name), getattr(db, name))


def test_only_buckets_with_a_requested_person_are_opened_and_written(spark, workdir, sample):
    store = PersonStore.create(spark, workdir, {name: getattr(sample, name) for name in PERSON_TABLES}, 8)
    own = store.buckets_of(people(spark, 4, None)).first()[0]
    assert buckets_in(store.read("team_roles", store.buckets_of(people(spark, 4)))) == {own} < buckets_in(store.read("team_roles"))
    partial.change_roles(store, change_rows(spark, [(4, D(2020, 1, 1), "Promotion", 7, 2, "Full time")]), AS_OF)
    partial.erase(store, people(spark, 4, 99))
    wrote = store.commits().filter("job <> 'create'")
    touched = {r[0] for r in store.buckets_of(people(spark, 4, 99)).collect()}
    assert {r.person_bucket for r in wrote.collect()} == touched
    assert same(store.read("team_roles"), sample.team_roles.filter("system_id <> 4"))
    assert store.read("change_log").isEmpty()


def test_hires_are_added_and_additions_merged(spark, workdir, sample):
    store = PersonStore.create(spark, workdir, {name: getattr(sample, name) for name in PERSON_TABLES}, 4)
    staged = spark.createDataFrame([("Ann", "Lee", 7, 4, "Full time", "Mon Feb 03 2020")],
                                   "first_name STRING, last_name STRING, team_id BIGINT, title_id BIGINT, employee_type STRING, start_date STRING")
    ids = [partial.hire(store, staged, AS_OF).first()["system_id"] for _ in range(3)]
    assert ids == [12, 13, 14]
    assert store.commits().filter("job = 'hire' and replaces").isEmpty()
    before = store.read("team_roles")
    assert before.count() == sample.team_roles.count() + 3
    store.merge_additions("team_roles", most=1)
    after = store.read("team_roles")
    assert same(before, after) and len(after.inputFiles()) < len(before.inputFiles())


def test_failed_job_and_empty_requests_change_nothing(spark, workdir, sample):
    store = PersonStore.create(spark, workdir, {name: getattr(sample, name) for name in PERSON_TABLES}, 4)
    broken = sample.team_roles.withColumn("system_id", F.raise_error(F.lit("made up for the test")).cast("bigint"))
    with pytest.raises(Exception, match="made up"):
        store.write("broken", added={"employees": sample.employees, "team_roles": broken})
    partial.change_roles(store, change_rows(spark, []), AS_OF)
    partial.erase(store, people(spark))
    for name in PERSON_TABLES:
        assert same(store.read(name), getattr(sample, name))
