-- Faulty role rows per check and person.
WITH names AS (SELECT title_id, min(title_name) AS title_name FROM titles GROUP BY title_id),
person AS (
  SELECT r.*,
         lag(r.end_date) OVER (PARTITION BY r.system_id ORDER BY r.start_date NULLS FIRST, r.end_date NULLS LAST,
           r.team_id NULLS FIRST, r.title_id NULLS FIRST, r.employee_type NULLS FIRST, n.title_name NULLS FIRST,
           r.employee_id NULLS FIRST) AS prev_end,
         count(*) FILTER (WHERE r.end_date IS NULL) OVER (PARTITION BY r.system_id) AS open_rows
  FROM team_roles r LEFT JOIN names n ON r.title_id = n.title_id
  WHERE r.system_id IS NOT NULL
),
rows AS (
  SELECT * FROM person
  UNION ALL
  SELECT *, NULL::DATE, 0 FROM team_roles WHERE system_id IS NULL
),
copies AS (
  SELECT *, row_number() OVER (PARTITION BY system_id, team_id, title_id, employee_id, employee_type, start_date, end_date) AS copy_no
  FROM rows
),
flags AS (
  SELECT c.system_id, 'null_person' AS "check" FROM copies c WHERE c.system_id IS NULL
  UNION ALL SELECT system_id, 'null_start' FROM copies WHERE start_date IS NULL
  UNION ALL SELECT system_id, 'end_before_start' FROM copies WHERE end_date < start_date
  UNION ALL SELECT system_id, 'several_open' FROM copies WHERE end_date IS NULL AND open_rows > 1
  UNION ALL SELECT system_id, 'overlap' FROM copies WHERE prev_end IS NOT NULL AND start_date < prev_end
  UNION ALL SELECT system_id, 'gap' FROM copies WHERE prev_end IS NOT NULL AND start_date > prev_end
  UNION ALL SELECT system_id, 'repeated_row' FROM copies WHERE copy_no > 1
  UNION ALL SELECT system_id, 'bad_type' FROM copies
    WHERE employee_type IS NULL OR employee_type NOT IN ('Contractor', 'Full time', 'Leave', 'Former')
  UNION ALL SELECT c.system_id, 'unknown_person' FROM copies c
    WHERE c.system_id IS NULL OR NOT EXISTS (SELECT 1 FROM employees e WHERE e.system_id = c.system_id)
  UNION ALL SELECT c.system_id, 'unknown_team' FROM copies c
    WHERE c.team_id IS NULL OR NOT EXISTS (SELECT 1 FROM teams_hierarchy t WHERE t.team_id = c.team_id)
  UNION ALL SELECT c.system_id, 'unknown_title' FROM copies c
    WHERE c.title_id IS NULL OR NOT EXISTS (SELECT 1 FROM titles t WHERE t.title_id = c.title_id)
)
SELECT "check", system_id, CAST(count(*) AS BIGINT) AS rows FROM flags GROUP BY "check", system_id
