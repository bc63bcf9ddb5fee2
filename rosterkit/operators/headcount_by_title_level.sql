-- Distinct working people per canonical team level and title.
WITH levels AS (
  SELECT team_id,
         CASE WHEN count(DISTINCT lower(trim(team_level))) = 1 AND count(*) FILTER (WHERE team_level IS NULL) = 0
              THEN CASE min(lower(trim(team_level))) WHEN 'vp' THEN 'VP' WHEN 'director' THEN 'Director'
                                                  WHEN 'manager' THEN 'Manager' ELSE 'unknown' END
              ELSE 'unknown' END AS team_level
  FROM teams_hierarchy WHERE team_id IS NOT NULL GROUP BY team_id
),
names AS (SELECT title_id, min(title_name) AS title_name FROM titles GROUP BY title_id),
working AS (
  SELECT r.system_id, r.title_id, coalesce(l.team_level, 'unknown') AS team_level
  FROM team_roles r LEFT JOIN levels l ON r.team_id = l.team_id
  WHERE r.end_date IS NULL AND r.employee_type IS NOT NULL AND r.employee_type NOT IN ('Former', 'Leave')
    AND r.system_id IS NOT NULL
)
SELECT w.team_level, w.title_id, n.title_name, CAST(count(DISTINCT w.system_id) AS BIGINT) AS headcount
FROM working w LEFT JOIN names n ON w.title_id = n.title_id
GROUP BY w.team_level, w.title_id, n.title_name
