-- Team and title ids held as text in state arrays, with their names.
WITH entries AS (
  SELECT system_id, change_date, 'old' AS side, unnest(old_state) AS e FROM change_log
  UNION ALL
  SELECT system_id, change_date, 'new', unnest(new_state) FROM change_log
),
lookup AS (
  SELECT 'team_id' AS name, CAST(team_id AS VARCHAR) AS value, team_name AS resolved_name FROM teams_hierarchy
  UNION ALL
  SELECT 'title_id', CAST(title_id AS VARCHAR), title_name FROM titles
)
SELECT en.system_id, en.change_date, en.side, en.e.name AS name, en.e.value AS value, l.resolved_name
FROM entries en JOIN lookup l ON en.e.name = l.name AND en.e.value = l.value
