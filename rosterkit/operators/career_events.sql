-- Every role with its five event flags.
SELECT system_id, start_date, team_id, title_id, role_number,
       role_number = 1 AS is_hire,
       coalesce(role_number > 1 AND title_name <> previous_title_name, false) AS is_promotion,
       coalesce(role_number > 1 AND team_id <> previous_team_id, false) AS is_team_change,
       coalesce(role_number > 1 AND employee_type = 'Full time' AND previous_employee_type = 'Contractor', false) AS is_conversion,
       coalesce(employee_type = 'Former', false) AS is_exit
FROM (SELECT r.system_id, r.team_id, r.title_id, t.title_name, r.employee_id, r.employee_type, r.start_date, r.end_date,
         CAST(row_number() OVER p AS BIGINT) AS role_number,
         lag(t.title_name) OVER p AS previous_title_name,
         lag(r.team_id) OVER p AS previous_team_id,
         lag(r.employee_type) OVER p AS previous_employee_type,
         lag(r.start_date) OVER p AS previous_start_date
  FROM team_roles r LEFT JOIN titles t ON r.title_id = t.title_id
  WHERE r.system_id IS NOT NULL
  WINDOW p AS (PARTITION BY r.system_id ORDER BY r.start_date NULLS FIRST, r.end_date NULLS LAST,
               r.team_id NULLS FIRST, r.title_id NULLS FIRST, r.employee_type NULLS FIRST,
               t.title_name NULLS FIRST, r.employee_id NULLS FIRST))
