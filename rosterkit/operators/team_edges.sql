-- Parent-to-child team edges with the child's name.
WITH e AS (SELECT team_id, team_level, team_name, unnest(sub_teams) AS sub_team_id FROM teams_hierarchy)
SELECT e.team_id, e.team_level, e.team_name, e.sub_team_id, n.team_name AS sub_team_name
FROM e LEFT JOIN teams_hierarchy n ON e.sub_team_id = n.team_id
