-- Role history after applying every request of people with one or no open role.
WITH all_reqs AS (SELECT * FROM role_changes QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1),
blocked AS (
  SELECT system_id FROM team_roles WHERE end_date IS NULL AND system_id IS NOT NULL
  GROUP BY system_id HAVING count(*) > 1
),
reqs AS (SELECT * FROM all_reqs WHERE system_id IS NULL OR system_id NOT IN (SELECT system_id FROM blocked)),
firsts AS (
  SELECT system_id, change_date AS close_on FROM (
    SELECT system_id, change_date, row_number() OVER (PARTITION BY system_id ORDER BY seq NULLS FIRST, change_date NULLS FIRST, request_id NULLS FIRST) AS rn FROM reqs WHERE system_id IS NOT NULL)
  WHERE rn = 1
),
badges AS (
  SELECT system_id, min(employee_id) AS employee_id FROM team_roles
  WHERE end_date IS NULL AND system_id IS NOT NULL GROUP BY system_id HAVING count(*) = 1
)
SELECT r.system_id, r.team_id, r.title_id, r.employee_id, r.employee_type, r.start_date,
       CASE WHEN r.end_date IS NULL AND f.close_on IS NOT NULL THEN f.close_on ELSE r.end_date END AS end_date
FROM team_roles r LEFT JOIN firsts f ON r.system_id = f.system_id
UNION ALL
SELECT q.system_id, q.new_team_id, q.new_title_id, NULL::VARCHAR, q.new_employee_type, q.change_date,
       lead(q.change_date) OVER (PARTITION BY q.system_id ORDER BY q.seq NULLS FIRST, q.change_date NULLS FIRST, q.request_id NULLS FIRST)
FROM reqs q LEFT JOIN badges b ON q.system_id = b.system_id
