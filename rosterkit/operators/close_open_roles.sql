-- Role history with each requested person's open rows ended on their first change date.
WITH reqs AS (SELECT * FROM role_changes QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1),
firsts AS (
  SELECT system_id, change_date AS close_on FROM (
    SELECT system_id, change_date, row_number() OVER (PARTITION BY system_id ORDER BY seq NULLS FIRST, change_date NULLS FIRST, request_id NULLS FIRST) AS rn FROM reqs WHERE system_id IS NOT NULL)
  WHERE rn = 1
)
SELECT r.system_id, r.team_id, r.title_id, r.employee_id, r.employee_type, r.start_date,
       CASE WHEN r.end_date IS NULL AND f.close_on IS NOT NULL THEN f.close_on ELSE r.end_date END AS end_date
FROM team_roles r LEFT JOIN firsts f ON r.system_id = f.system_id
