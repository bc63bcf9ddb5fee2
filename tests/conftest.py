import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from rosterkit.model import Workforce
from rosterkit.sources.tables import load_rows


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("rosterkit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="rosterkit-tests-"))
    yield session


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


D = dt.date

# A small company: the eleven people, seven titles, ten teams and fifteen role
# spells of the sample data in FIXTURES.md, section 2, which also gives the
# reports expected for them.
SAMPLE_PEOPLE = [(1, "Aamna"), (2, "Robin"), (3, "Aron"), (4, "Matt"), (5, "Steve"), (6, "Dinesh"),
                 (7, "Steph"), (8, "Winnie"), (9, "Trevor"), (10, "Harry"), (11, "Monty")]
SAMPLE_TITLES = [(1, "Vice President"), (2, "Director"), (3, "Manager"), (4, "Developer"),
                 (5, "Analyst"), (6, "Designer"), (7, "Product Owner")]
SAMPLE_TEAMS = [
    (1, "VP", "Leadership Team", [2, 3, 4, 5, 6]),
    (2, "Director", "Marketing", [7, 8]),
    (3, "Director", "Operations", [9, 10]),
    (4, "Director", "Finance", []),
    (5, "Director", "Information Technology", []),
    (6, "Director", "Human Resources", []),
    (7, "Manager", "Marketing - Squad 1", []),
    (8, "Manager", "Marketing - Squad 2", []),
    (9, "Manager", "Operations - Squad 1", []),
    (10, "Manager", "Operations - Squad 2", []),
]
SAMPLE_ROLES = [
    (1, 2, 3, "X001", "Contractor", D(2015, 1, 1), D(2017, 1, 1)),
    (1, 2, 2, "T001", "Full time", D(2017, 1, 1), D(2018, 1, 1)),
    (1, 1, 1, "T001", "Full time", D(2018, 1, 1), None),
    (2, 2, 4, "T002", "Full time", D(2016, 2, 1), D(2018, 2, 1)),
    (2, 2, 2, "T002", "Full time", D(2018, 2, 1), None),
    (3, 3, 3, "X002", "Contractor", D(2017, 3, 1), D(2019, 3, 1)),
    (3, 3, 2, "T003", "Full time", D(2019, 3, 1), None),
    (4, 7, 3, "T004", "Full time", D(2018, 4, 1), None),
    (5, 10, 4, "X003", "Contractor", D(2019, 5, 1), None),
    (6, 7, 5, "X004", "Contractor", D(2019, 6, 1), None),
    (7, 8, 3, "T005", "Full time", D(2019, 6, 1), None),
    (8, 8, 7, "X005", "Contractor", D(2019, 6, 1), None),
    (9, 10, 3, "T006", "Full time", D(2019, 6, 1), None),
    (10, 10, 5, "X006", "Contractor", D(2019, 6, 1), None),
    (11, 10, 6, "X007", "Contractor", D(2019, 6, 1), None),
]
AS_OF = "2020-01-15"


@pytest.fixture(scope="session")
def sample(spark) -> Workforce:
    return Workforce(
        employees=load_rows(spark, "employees", [(i, n, None) for i, n in SAMPLE_PEOPLE]),
        titles=load_rows(spark, "titles", SAMPLE_TITLES),
        teams_hierarchy=load_rows(spark, "teams_hierarchy", SAMPLE_TEAMS),
        team_roles=load_rows(spark, "team_roles", SAMPLE_ROLES),
        change_log=load_rows(spark, "change_log", []),
    )


def change_rows(spark, rows):
    """Change requests (system_id, date, type, team, title, employee_type), ids and seq in order."""
    from rosterkit.schema import ROLE_CHANGES

    full = [(i + 1, sid, day, kind, team, title, etype, i + 1, dt.datetime(2020, 1, 15, 9, 0))
            for i, (sid, day, kind, team, title, etype) in enumerate(rows)]
    return spark.createDataFrame(full, ROLE_CHANGES)
