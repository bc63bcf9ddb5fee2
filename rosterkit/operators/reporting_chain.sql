-- Leaders of each working person's team and of every team above it, with the shortest distance up.
WITH RECURSIVE edges AS (
  SELECT DISTINCT team_id, child FROM (SELECT team_id, unnest(sub_teams) AS child FROM teams_hierarchy)
  WHERE team_id IS NOT NULL AND child IS NOT NULL AND team_id <> child
),
walk(ancestor, descendant, distance) AS (
  SELECT team_id, child, 1 FROM edges
  UNION
  SELECT w.ancestor, e.child, w.distance + 1 FROM walk w JOIN edges e ON e.team_id = w.descendant
  WHERE w.distance < (SELECT count(*) FROM edges)
),
up AS (SELECT ancestor, descendant, min(distance) AS distance FROM walk GROUP BY 1, 2),
working AS (
  SELECT DISTINCT system_id, team_id FROM team_roles
  WHERE end_date IS NULL AND employee_type IS NOT NULL AND employee_type NOT IN ('Former', 'Leave')
    AND system_id IS NOT NULL
),
chain AS (
  SELECT DISTINCT team_id, team_id AS leader_team_id, 0 AS levels_up FROM working
  UNION ALL
  SELECT descendant, ancestor, distance FROM up
),
names AS (SELECT system_id, min(first_name) AS first_name FROM employees WHERE system_id IS NOT NULL GROUP BY 1),
leaders AS (
  SELECT DISTINCT team_id AS leader_team_id, system_id AS leader_system_id, title_id AS leader_title_id
  FROM team_roles
  WHERE end_date IS NULL AND employee_type IS NOT NULL AND employee_type NOT IN ('Former', 'Leave')
    AND system_id IS NOT NULL AND title_id IN (1, 2, 3)
)
SELECT w.system_id, w.team_id, CAST(c.levels_up AS INTEGER) AS levels_up, c.leader_team_id,
       l.leader_system_id, n.first_name AS leader_first_name, l.leader_title_id
FROM working w JOIN chain c ON w.team_id = c.team_id
JOIN leaders l ON c.leader_team_id = l.leader_team_id
LEFT JOIN names n ON l.leader_system_id = n.system_id
WHERE l.leader_system_id <> w.system_id
