-- Days led, member days and exits of each leader and team, counted day by day up to 2026-09-30.
WITH held AS (
  SELECT DISTINCT team_id, system_id, title_id IN (1, 2, 3) AS leads,
         unnest(range(CAST(start_date AS TIMESTAMP), CAST(least(coalesce(end_date, DATE '2026-10-01'), DATE '2026-10-01') AS TIMESTAMP), INTERVAL 1 DAY)) AS day
  FROM team_roles
  WHERE system_id IS NOT NULL AND team_id IS NOT NULL AND title_id IS NOT NULL AND start_date IS NOT NULL
    AND employee_type IS NOT NULL AND employee_type NOT IN ('Former', 'Leave')
),
members AS (SELECT team_id, day, count(*) AS n FROM held WHERE NOT leads GROUP BY ALL),
gone AS (
  SELECT team_id, CAST(start_date AS TIMESTAMP) AS day, count(DISTINCT system_id) AS n FROM team_roles
  WHERE employee_type = 'Former' AND title_id NOT IN (1, 2, 3) AND system_id IS NOT NULL GROUP BY ALL
)
SELECT h.system_id AS leader_system_id, h.team_id, count(*) AS days_led, CAST(coalesce(sum(m.n), 0) AS BIGINT) AS member_days,
       CAST(coalesce(sum(g.n), 0) AS BIGINT) AS exits,
       CASE WHEN sum(m.n) > 0 THEN 365 * coalesce(sum(g.n), 0) / sum(m.n) END AS exits_per_member_year
FROM held h LEFT JOIN members m ON m.team_id = h.team_id AND m.day = h.day LEFT JOIN gone g ON g.team_id = h.team_id AND g.day = h.day
WHERE h.leads GROUP BY h.system_id, h.team_id
