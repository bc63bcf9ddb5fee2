-- Distinct working people per team on the last day of each calendar month.
WITH months AS (
  SELECT CAST(m AS DATE) AS dt, CAST(last_day(m) AS DATE) AS d
  FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) AS g(m)
)
SELECT m.dt, r.team_id, CAST(count(DISTINCT r.system_id) AS BIGINT) AS headcount
FROM months m JOIN team_roles r
  ON r.start_date <= m.d AND (r.end_date IS NULL OR r.end_date > m.d)
WHERE r.system_id IS NOT NULL AND r.employee_type IS NOT NULL AND r.employee_type NOT IN ('Former', 'Leave')
GROUP BY m.dt, r.team_id
