-- Role history after applying every request that validation accepts.
WITH reqs AS (SELECT * FROM role_changes QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1),
per_person AS (
  SELECT system_id, count(*) FILTER (WHERE end_date IS NULL) AS open_rows, min(CASE WHEN end_date IS NULL THEN start_date END) AS open_start
  FROM team_roles WHERE system_id IS NOT NULL GROUP BY system_id
),
checked AS (
  SELECT q.*, p.system_id IS NOT NULL AS known, p.open_rows, p.open_start,
         count(*) OVER (PARTITION BY q.system_id, q.seq) AS same_seq,
         count(*) OVER (PARTITION BY q.system_id) AS reqs
  FROM reqs q LEFT JOIN per_person p ON q.system_id = p.system_id
),
reasoned AS (
  SELECT request_id, system_id, change_date, change_type, new_team_id, new_title_id, new_employee_type, seq, requested_at,
         CASE WHEN system_id IS NULL THEN 'null_person'
              WHEN NOT known THEN 'unknown_person'
              WHEN open_rows > 1 THEN 'several_open_roles'
              WHEN (seq IS NOT NULL AND same_seq > 1) OR (seq IS NULL AND reqs > 1) THEN 'duplicate_seq'
              WHEN open_rows = 1 AND change_date < open_start THEN 'back_dated' END AS reason
  FROM checked
),
accepted AS (SELECT * FROM reasoned WHERE reason IS NULL),
firsts AS (
  SELECT system_id, change_date AS close_on FROM (
    SELECT system_id, change_date, row_number() OVER (PARTITION BY system_id ORDER BY seq NULLS FIRST, change_date NULLS FIRST, request_id NULLS FIRST) AS rn FROM accepted WHERE system_id IS NOT NULL)
  WHERE rn = 1
)
SELECT r.system_id, r.team_id, r.title_id, r.employee_id, r.employee_type, r.start_date,
       CASE WHEN r.end_date IS NULL AND f.close_on IS NOT NULL THEN f.close_on ELSE r.end_date END AS end_date
FROM team_roles r LEFT JOIN firsts f ON r.system_id = f.system_id
UNION ALL
SELECT system_id, new_team_id, new_title_id, NULL::VARCHAR, new_employee_type, change_date,
       lead(change_date) OVER (PARTITION BY system_id ORDER BY seq NULLS FIRST, change_date NULLS FIRST, request_id NULLS FIRST)
FROM accepted
