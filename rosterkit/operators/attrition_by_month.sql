-- Monthly exits against the head count on the day before the month starts.
WITH months AS (
  SELECT CAST(m AS DATE) AS dt FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) AS g(m)
),
opening AS (
  SELECT m.dt, count(DISTINCT r.system_id) AS n
  FROM months m JOIN team_roles r
    ON r.start_date <= m.dt - INTERVAL 1 DAY AND (r.end_date IS NULL OR r.end_date > m.dt - INTERVAL 1 DAY)
  WHERE r.system_id IS NOT NULL AND r.employee_type IS NOT NULL AND r.employee_type NOT IN ('Former', 'Leave')
  GROUP BY m.dt
),
gone AS (
  SELECT date_trunc('month', r.start_date) AS dt, count(*) AS n
  FROM team_roles r LEFT JOIN titles t ON r.title_id = t.title_id
  WHERE r.system_id IS NOT NULL AND r.employee_type = 'Former' AND r.start_date IS NOT NULL
  GROUP BY 1
)
SELECT m.dt, CAST(coalesce(o.n, 0) AS BIGINT) AS opening_headcount, CAST(coalesce(g.n, 0) AS BIGINT) AS exits,
       CASE WHEN coalesce(o.n, 0) > 0 THEN coalesce(g.n, 0) / o.n END AS attrition_rate
FROM months m LEFT JOIN opening o ON m.dt = o.dt LEFT JOIN gone g ON m.dt = g.dt
ORDER BY m.dt
