-- Share of each year's hires still with the company at every anniversary up to 2026-09-30.
WITH hired AS (SELECT system_id, min(start_date) AS hired FROM team_roles WHERE system_id IS NOT NULL GROUP BY system_id HAVING min(start_date) IS NOT NULL),
due AS (
  SELECT system_id, CAST(year(hired) AS INTEGER) AS hire_year, CAST(n AS INTEGER) AS years_after, CAST(hired + to_years(CAST(n AS INTEGER)) AS DATE) AS day
  FROM hired, range(1, 100) AS t(n)
),
judged AS (
  SELECT d.*, EXISTS (SELECT 1 FROM team_roles r WHERE r.system_id = d.system_id AND r.start_date <= d.day
                      AND (r.end_date IS NULL OR r.end_date > d.day) AND r.employee_type <> 'Former') AS stayed
  FROM due d WHERE d.day <= DATE '2026-09-30'
)
SELECT hire_year, years_after, count(*) AS people, count(*) FILTER (WHERE stayed) AS retained,
       count(*) FILTER (WHERE stayed) / count(*) AS retention_rate
FROM judged GROUP BY hire_year, years_after
