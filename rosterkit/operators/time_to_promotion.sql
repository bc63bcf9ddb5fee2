-- Months each promoted person spent under the title name they left.
WITH h AS (SELECT r.system_id, r.team_id, r.title_id, t.title_name, r.employee_id, r.employee_type, r.start_date, r.end_date,
         CAST(row_number() OVER p AS BIGINT) AS role_number,
         lag(t.title_name) OVER p AS previous_title_name,
         lag(r.team_id) OVER p AS previous_team_id,
         lag(r.employee_type) OVER p AS previous_employee_type,
         lag(r.start_date) OVER p AS previous_start_date
  FROM team_roles r LEFT JOIN titles t ON r.title_id = t.title_id
  WHERE r.system_id IS NOT NULL
  WINDOW p AS (PARTITION BY r.system_id ORDER BY r.start_date NULLS FIRST, r.end_date NULLS LAST,
               r.team_id NULLS FIRST, r.title_id NULLS FIRST, r.employee_type NULLS FIRST,
               t.title_name NULLS FIRST, r.employee_id NULLS FIRST)),
runs AS (
  SELECT *, sum(CASE WHEN role_number = 1 OR title_name IS DISTINCT FROM previous_title_name THEN 1 ELSE 0 END)
              OVER (PARTITION BY system_id ORDER BY role_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM h
),
run_start AS (
  SELECT r.system_id, r.run_id, r.start_date AS run_first
  FROM runs r JOIN (SELECT system_id, run_id, min(role_number) AS first_number FROM runs GROUP BY 1, 2) f
    ON r.system_id = f.system_id AND r.run_id = f.run_id AND r.role_number = f.first_number
),
marked AS (
  SELECT r.*, lag(s.run_first) OVER (PARTITION BY r.system_id ORDER BY r.role_number) AS title_start
  FROM runs r JOIN run_start s ON r.system_id = s.system_id AND r.run_id = s.run_id
)
SELECT system_id, start_date, role_number, title_name, previous_title_name, title_start,
       CAST(date_diff('month', title_start, start_date) AS BIGINT) AS months_in_title
FROM marked WHERE role_number > 1 AND title_name <> previous_title_name
