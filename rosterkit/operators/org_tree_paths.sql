-- Every path from a root team down the tree, never visiting a team twice.
WITH RECURSIVE edges AS (SELECT DISTINCT team_id, child FROM (SELECT team_id, unnest(sub_teams) AS child FROM teams_hierarchy)
  WHERE team_id IS NOT NULL AND child IS NOT NULL AND team_id <> child),
roots AS (
  SELECT DISTINCT team_id FROM teams_hierarchy
  WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT child FROM edges)
),
paths(team_id, root_team_id, depth, path) AS (
  SELECT team_id, team_id, 0, [team_id] FROM roots
  UNION ALL
  SELECT e.child, p.root_team_id, p.depth + 1, list_append(p.path, e.child)
  FROM paths p JOIN edges e ON e.team_id = p.team_id
  WHERE NOT list_contains(p.path, e.child)
)
SELECT team_id, root_team_id, CAST(depth AS INTEGER) AS depth, path FROM paths
