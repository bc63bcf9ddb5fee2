-- Monthly counts of each career event per team, over every month of the data.
WITH ev AS (
  SELECT start_date, team_id,
         role_number = 1 AS h,
         coalesce(role_number > 1 AND title_name <> previous_title_name, false) AS p,
         coalesce(role_number > 1 AND team_id <> previous_team_id, false) AS tc,
         coalesce(role_number > 1 AND employee_type = 'Full time' AND previous_employee_type = 'Contractor', false) AS c,
         coalesce(employee_type = 'Former', false) AS x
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
)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS dt, team_id,
       CAST(count(*) FILTER (WHERE h) AS BIGINT) AS new_hires, CAST(count(*) FILTER (WHERE p) AS BIGINT) AS promotions,
       CAST(count(*) FILTER (WHERE tc) AS BIGINT) AS team_changes, CAST(count(*) FILTER (WHERE c) AS BIGINT) AS contract_conversions,
       CAST(count(*) FILTER (WHERE x) AS BIGINT) AS exits
FROM ev WHERE start_date IS NOT NULL AND (h OR p OR tc OR c OR x)
GROUP BY 1, 2
