-- Monthly series whose net head count subtracts all exits to date.
WITH history AS (
  SELECT r.*, t.title_name,
         row_number() OVER p AS role_number,
         lag(t.title_name) OVER p AS previous_title_name,
         lag(r.team_id) OVER p AS previous_team_id,
         lag(r.employee_type) OVER p AS previous_employee_type
  FROM team_roles r LEFT JOIN titles t ON r.title_id = t.title_id
  WHERE r.system_id IS NOT NULL
  WINDOW p AS (PARTITION BY r.system_id ORDER BY r.start_date NULLS FIRST, r.end_date NULLS LAST,
               r.team_id NULLS FIRST, r.title_id NULLS FIRST, r.employee_type NULLS FIRST,
               t.title_name NULLS FIRST, r.employee_id NULLS FIRST)
),
counts AS (
  SELECT date_trunc('month', start_date) AS dt,
         count(*) FILTER (WHERE role_number = 1) AS new_hires,
         count(*) FILTER (WHERE role_number > 1 AND title_name <> previous_title_name) AS promotions,
         count(*) FILTER (WHERE role_number > 1 AND team_id <> previous_team_id) AS team_changes,
         count(*) FILTER (WHERE role_number > 1 AND employee_type = 'Full time' AND previous_employee_type = 'Contractor') AS contract_conversions,
         count(*) FILTER (WHERE employee_type = 'Former') AS exits
  FROM history WHERE start_date IS NOT NULL GROUP BY 1
),
months AS (
  SELECT CAST(m AS DATE) AS dt
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) AS g(m)
),
filled AS (
  SELECT m.dt, coalesce(c.new_hires, 0) AS new_hires, coalesce(c.promotions, 0) AS promotions,
         coalesce(c.team_changes, 0) AS team_changes,
         coalesce(c.contract_conversions, 0) AS contract_conversions, coalesce(c.exits, 0) AS exits
  FROM months m LEFT JOIN counts c ON m.dt = c.dt
)
SELECT dt, CAST(sum(new_hires) OVER w - sum(exits) OVER w AS BIGINT) AS net_employee_count,
       CAST(new_hires AS BIGINT) AS new_hires, CAST(promotions AS BIGINT) AS promotions,
       CAST(team_changes AS BIGINT) AS team_changes,
       CAST(contract_conversions AS BIGINT) AS contract_conversions, CAST(exits AS BIGINT) AS exits
FROM filled
WINDOW w AS (ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY dt
