"""Walking the team tree at any depth: paths, subtrees, reporting chains, spans.

The tree is read only through its child arrays.  Walks are breadth-first
joins of a frontier against the edge list; each round is checkpointed to the
shared folder, so the plan does not grow with the depth and a lost executor
restarts from the last round.  The loop reads only whether a round came out
empty, never rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.status import is_active
from rosterkit.operators.roles import active_roles
from rosterkit.schema import LEADER_TITLE_IDS
from rosterkit.session import cut_lineage


def tree_edges(teams: DataFrame) -> DataFrame:
    """Distinct (team_id, child) pairs from non-null elements, without self-listing."""
    return (teams.select("team_id", F.explode("sub_teams").alias("child"))
            .filter(F.col("team_id").isNotNull() & F.col("child").isNotNull()
                    & (F.col("team_id") != F.col("child")))
            .distinct())


def reachability(edges: DataFrame) -> DataFrame:
    """(ancestor, descendant, distance) for every pair joined by a downward path.

    ``distance`` is the length of the shortest path (at least 1).  A team on a
    cycle reaches itself.  Rounds add only pairs not seen before, so the walk
    ends after as many rounds as the longest shortest path, cycles included.
    """
    step = edges.select(F.col("team_id").alias("_via"), F.col("child").alias("_next"))
    reach = cut_lineage(edges.select(F.col("team_id").alias("ancestor"),
                                     F.col("child").alias("descendant"),
                                     F.lit(1).alias("distance")))
    frontier = reach
    for depth in count(2):
        grown = (frontier.join(step, F.col("descendant") == F.col("_via"))
                 .select("ancestor", F.col("_next").alias("descendant"))
                 .distinct()
                 .join(reach, ["ancestor", "descendant"], "left_anti")
                 .withColumn("distance", F.lit(depth)))
        frontier = cut_lineage(grown)
        if frontier.isEmpty():
            return reach
        reach = cut_lineage(reach.unionByName(frontier))


def tree_roots(teams: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct non-null team ids that are no edge's child."""
    return (teams.select("team_id").filter(F.col("team_id").isNotNull()).distinct()
            .join(edges.select(F.col("child").alias("team_id")), "team_id", "left_anti"))


def org_tree_paths(teams: DataFrame) -> DataFrame:
    """Every path from a root down the tree, never visiting a team twice.

    Level by level: the paths ending at depth ``d`` meet the edge list, and
    each extension that does not revisit a team becomes a path of depth
    ``d + 1``.  Each level is checkpointed; the walk stops when a level is
    empty, so it needs no depth or row limit.
    """
    edges = tree_edges(teams).select(F.col("team_id").alias("_from"), F.col("child").alias("_to"))
    level = cut_lineage(tree_roots(teams, tree_edges(teams)).select(
        "team_id", F.col("team_id").alias("root_team_id"), F.lit(0).alias("depth"),
        F.array("team_id").alias("path")))
    levels = [level]
    for depth in count(1):
        level = cut_lineage(
            level.join(edges, F.col("team_id") == F.col("_from"))
            .filter(~F.array_contains("path", F.col("_to")))
            .select(F.col("_to").alias("team_id"), "root_team_id", F.lit(depth).alias("depth"),
                    F.concat("path", F.array("_to")).alias("path")))
        if level.isEmpty():
            break
        levels.append(level)
    out = levels[0]
    for more in levels[1:]:
        out = out.unionByName(more)
    return out.select("team_id", "root_team_id", F.col("depth").cast("int"), "path")


def subtree_pairs(teams: DataFrame) -> DataFrame:
    """(ancestor, descendant) for every team and each team in its subtree, itself included."""
    own = teams.select(F.col("team_id").alias("ancestor")).filter(
        F.col("ancestor").isNotNull()).distinct().withColumn("descendant", F.col("ancestor"))
    below = reachability(tree_edges(teams)).select("ancestor", "descendant")
    return own.unionByName(below.join(own.select("ancestor"), "ancestor")).distinct()


def org_rollup_headcount(teams: DataFrame, roles: DataFrame) -> DataFrame:
    """People actively working in each team and in its whole subtree, each counted once."""
    people = (active_roles(roles).filter(F.col("system_id").isNotNull())
              .select("team_id", "system_id").distinct())
    pairs = subtree_pairs(teams)
    direct = people.groupBy("team_id").agg(F.count(F.lit(1)).alias("direct_headcount"))
    rolled = (pairs.join(people.withColumnRenamed("team_id", "descendant"), "descendant")
              .select("ancestor", "system_id").distinct()
              .groupBy("ancestor").agg(F.count(F.lit(1)).alias("subtree_headcount")))
    size = pairs.groupBy("ancestor").agg(F.count(F.lit(1)).alias("subtree_teams"))
    return (size.join(rolled, "ancestor", "left")
            .join(direct.withColumnRenamed("team_id", "ancestor"), "ancestor", "left")
            .select(F.col("ancestor").alias("team_id"),
                    F.coalesce("direct_headcount", F.lit(0)).cast("bigint").alias("direct_headcount"),
                    F.coalesce("subtree_headcount", F.lit(0)).cast("bigint").alias("subtree_headcount"),
                    F.col("subtree_teams").cast("bigint")))


def span_of_control(teams: DataFrame, roles: DataFrame) -> DataFrame:
    """Per team with active leaders: leaders, direct members, child teams, members per leader."""
    working = active_roles(roles).filter(F.col("system_id").isNotNull())
    title = F.col("title_id")
    per_team = (working.groupBy("team_id").agg(
        F.count_distinct(F.when(title.isin(*LEADER_TITLE_IDS), F.col("system_id"))).alias("leaders"),
        F.count_distinct(F.when(title.isNotNull() & ~title.isin(*LEADER_TITLE_IDS),
                                F.col("system_id"))).alias("direct_members"))
        .filter(F.col("leaders") > 0))
    children = tree_edges(teams).groupBy("team_id").agg(F.count(F.lit(1)).alias("child_teams"))
    return (per_team.join(children, "team_id", "left")
            .select("team_id", F.col("leaders").cast("bigint"),
                    F.col("direct_members").cast("bigint"),
                    F.coalesce("child_teams", F.lit(0)).cast("bigint").alias("child_teams"),
                    (F.col("direct_members") / F.col("leaders")).cast("double")
                    .alias("members_per_leader")))


def reporting_chain(teams: DataFrame, roles: DataFrame, employees: DataFrame) -> DataFrame:
    """For each working person, the leaders of their team and of every team above it.

    ``levels_up`` is 0 for the person's own team and grows towards the roots
    (shortest route when a team hangs under several parents).  A team on a cycle
    is not listed above itself, nor a person as their own leader.
    """
    working = (active_roles(roles).filter(F.col("system_id").isNotNull())
               .select("system_id", "team_id").distinct())
    up = reachability(tree_edges(teams)).filter("ancestor <> descendant").select(
        F.col("descendant").alias("team_id"), F.col("ancestor").alias("leader_team_id"),
        F.col("distance").alias("levels_up"))
    own = working.select("team_id").distinct().select(
        "team_id", F.col("team_id").alias("leader_team_id"), F.lit(0).alias("levels_up"))
    chain_teams = own.unionByName(up)
    names = (employees.filter(F.col("system_id").isNotNull()).groupBy("system_id")
             .agg(F.min("first_name").alias("leader_first_name"))
             .withColumnRenamed("system_id", "leader_system_id"))
    leaders = (roles.filter(F.col("end_date").isNull() & is_active(F.col("employee_type"))
                            & F.col("system_id").isNotNull() & F.col("title_id").isin(*LEADER_TITLE_IDS))
               .select(F.col("team_id").alias("leader_team_id"),
                       F.col("system_id").alias("leader_system_id"),
                       F.col("title_id").alias("leader_title_id"))
               .distinct()
               .join(names, "leader_system_id", "left"))
    return (working.join(chain_teams, "team_id")
            .join(leaders, "leader_team_id")
            .filter(F.col("leader_system_id") != F.col("system_id"))
            .select("system_id", "team_id", F.col("levels_up").cast("int"), "leader_team_id",
                    "leader_system_id", "leader_first_name", "leader_title_id"))
