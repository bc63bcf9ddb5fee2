-- The hierarchy report over people in an active role only.
WITH edges AS (
  SELECT team_id, team_level, team_name, unnest(sub_teams) AS sub_teams FROM teams_hierarchy
),
roles AS (SELECT * FROM team_roles WHERE end_date IS NULL AND (employee_type IS NOT NULL AND employee_type NOT IN ('Former', 'Leave'))),
leaders AS (
  SELECT r.team_id, r.system_id, e.first_name, r.title_id, t.title_name
  FROM roles r LEFT JOIN employees e ON r.system_id = e.system_id
  LEFT JOIN titles t ON r.title_id = t.title_id
  WHERE r.title_id IN (1, 2, 3)
),
managers AS (
  SELECT r.team_id, e.first_name FROM roles r JOIN employees e ON r.system_id = e.system_id
  WHERE r.title_id IN (2, 3)
),
members AS (
  SELECT r.team_id, r.system_id, e.first_name, t.title_name, r.employee_type, r.start_date
  FROM roles r JOIN employees e ON r.system_id = e.system_id JOIN titles t ON r.title_id = t.title_id
  WHERE r.title_id IS NOT NULL AND r.title_id NOT IN (1, 2, 3)
),
names AS (SELECT team_id, team_name FROM teams_hierarchy)
SELECT ed.team_id, ed.team_level, ed.team_name, l.system_id, l.first_name, l.title_id, l.title_name,
       ed.sub_teams, n.team_name AS sub_team_name, m.first_name AS team_manager,
       mb.system_id AS sub_team_system_id, mb.first_name AS sub_team_employee_name,
       mb.title_name AS sub_team_employee_title, mb.employee_type, mb.start_date
FROM edges ed
LEFT JOIN leaders l ON ed.team_id = l.team_id
LEFT JOIN names n ON ed.sub_teams = n.team_id
LEFT JOIN managers m ON ed.sub_teams = m.team_id
LEFT JOIN members mb ON ed.sub_teams = mb.team_id
ORDER BY ed.team_id NULLS FIRST
