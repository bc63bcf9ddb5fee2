"""Team tree checks and walks on a small tree with every kind of fault."""

import datetime as dt

from pyspark.sql import functions as F

from rosterkit.operators.quality import team_tree_checks
from rosterkit.operators.tree import org_rollup_headcount, org_tree_paths, reporting_chain
from rosterkit.sources.tables import load_rows

# A made-up tree: 1 -> 2 -> 4, 1 -> 3 -> 4 (4 has two parents), 3 lists 4 twice,
# 5 lists itself and 99 (no such team), 6 <-> 7 form a cycle, 8 has a null child,
# 2 appears twice, one row has no id and 9 has a lower-case level.
TEAMS = [
    (1, "VP", "Top", [2, 3]),
    (2, "Director", "Left", [4]),
    (2, "Director", "Left", [4]),
    (3, "Director", "Right", [4, 4]),
    (4, "Manager", "Shared", None),
    (5, "Manager", "Odd", [5, 99]),
    (6, "Manager", "Loop A", [7]),
    (7, "Manager", "Loop B", [6]),
    (8, "Manager", "Holey", [None]),
    (None, "Manager", "Nobody", []),
    (9, "manager", "Lower", []),
]


def test_tree_checks(spark):
    teams = load_rows(spark, "teams_hierarchy", TEAMS)
    got = {tuple(r) for r in team_tree_checks(teams).collect()}
    assert got == {
        ("repeated_team", 2, None), ("null_team", None, None), ("bad_level", 9, None),
        ("self_child", 5, None), ("repeated_child", 3, 4), ("dangling_child", 5, 99),
        ("several_parents", 2, 4), ("several_parents", 3, 4), ("null_child", 8, None),
        ("cycle", 6, None), ("cycle", 7, None),
    }


def test_paths_and_rollup(spark):
    teams = load_rows(spark, "teams_hierarchy", TEAMS)
    paths = {tuple(r.path) for r in org_tree_paths(teams).collect()}
    assert paths == {(1,), (1, 2), (1, 3), (1, 2, 4), (1, 3, 4), (5,), (5, 99), (8,), (9,)}
    d = dt.date(2020, 1, 1)
    roles = load_rows(spark, "team_roles", [
        (10, 4, 5, None, "Full time", d, None), (11, 2, 2, None, "Full time", d, None),
        (12, 4, 5, None, "Former", d, None), (13, 6, 5, None, "Contractor", d, None),
        (10, 2, 5, None, "Full time", d, None),
    ])
    rollup = {r.team_id: (r.direct_headcount, r.subtree_headcount, r.subtree_teams)
              for r in org_rollup_headcount(teams, roles).collect()}
    assert rollup[1] == (0, 2, 4) and rollup[2] == (2, 2, 2) and rollup[4] == (1, 1, 1)
    assert rollup[6] == (1, 1, 2) and rollup[7] == (0, 1, 2)
    employees = load_rows(spark, "employees", [(10, "Ana", None), (11, "Ben", None)])
    chain = {(r.system_id, r.leader_system_id, r.levels_up)
             for r in reporting_chain(teams, roles, employees).filter(F.col("team_id") == 4).collect()}
    assert chain == {(10, 11, 1)}
