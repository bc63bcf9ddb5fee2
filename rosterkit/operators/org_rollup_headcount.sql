-- Working people in each team and in its whole subtree.
WITH RECURSIVE edges AS (SELECT DISTINCT team_id, child FROM (SELECT team_id, unnest(sub_teams) AS child FROM teams_hierarchy)
  WHERE team_id IS NOT NULL AND child IS NOT NULL AND team_id <> child),
teams AS (SELECT DISTINCT team_id FROM teams_hierarchy WHERE team_id IS NOT NULL),
reach(ancestor, descendant) AS (
  SELECT team_id, team_id FROM teams
  UNION
  SELECT r.ancestor, e.child FROM reach r JOIN edges e ON e.team_id = r.descendant
),
people AS (
  SELECT DISTINCT team_id, system_id FROM team_roles
  WHERE end_date IS NULL AND employee_type IS NOT NULL AND employee_type NOT IN ('Former', 'Leave')
    AND system_id IS NOT NULL
)
SELECT t.team_id,
       CAST((SELECT count(*) FROM people p WHERE p.team_id = t.team_id) AS BIGINT) AS direct_headcount,
       CAST((SELECT count(DISTINCT p.system_id) FROM reach r JOIN people p ON p.team_id = r.descendant
             WHERE r.ancestor = t.team_id) AS BIGINT) AS subtree_headcount,
       CAST((SELECT count(DISTINCT r.descendant) FROM reach r WHERE r.ancestor = t.team_id) AS BIGINT) AS subtree_teams
FROM teams t
