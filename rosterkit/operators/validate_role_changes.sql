-- Every distinct change request with status ok or quarantined and the first reason that applies.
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
)
SELECT request_id, system_id, change_date, change_type, new_team_id, new_title_id, new_employee_type, seq, requested_at,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason
FROM reasoned
