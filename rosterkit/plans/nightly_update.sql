-- Role history after all pending hires, the role changes that fit and all erasures.
WITH hired AS (
  WITH s AS (SELECT *, CASE WHEN position(' 00:00:00 GMT' IN start_date) > 0 THEN substr(start_date, 1, position(' 00:00:00 GMT' IN start_date) - 1) ELSE start_date END AS h FROM staged_hires)
  SELECT CAST((SELECT coalesce(max(system_id), 0) FROM employees)
              + row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, team_id NULLS FIRST,
                                   title_id NULLS FIRST, start_date NULLS FIRST, employee_type NULLS FIRST) AS BIGINT) AS system_id,
         first_name, last_name, team_id, title_id, employee_type, CASE WHEN regexp_full_match(h, '(?i)(?:mon|tue|wed|thu|fri|sat|sun) [a-z]{3} [0-9]{1,2} [0-9]{4}')
              AND instr('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC', upper(regexp_extract(h, '^[A-Za-z]{3} ([A-Za-z]{3})', 1))) % 3 = 1
         THEN CAST(try_strptime(regexp_extract(h, '([0-9]{4})$', 1) || '-' ||
                CAST((instr('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC', upper(regexp_extract(h, '^[A-Za-z]{3} ([A-Za-z]{3})', 1))) + 2) // 3 AS VARCHAR)
                || '-' || regexp_extract(h, '^[A-Za-z]{3} [A-Za-z]{3} ([0-9]{1,2}) ', 1), '%Y-%m-%d') AS DATE) END AS start_date, start_date AS start_date_raw
  FROM s
),
held AS (
  SELECT * FROM team_roles
  UNION ALL SELECT system_id, team_id, title_id, NULL, employee_type, start_date, NULL FROM hired
),
judged AS (
  WITH reqs AS (SELECT * FROM role_changes QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1),
  per_person AS (
    SELECT system_id, count(*) FILTER (WHERE end_date IS NULL) AS open_rows, min(CASE WHEN end_date IS NULL THEN start_date END) AS open_start
    FROM held WHERE system_id IS NOT NULL GROUP BY system_id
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
),
chained AS (
  SELECT *, row_number() OVER w AS place, lead(change_date) OVER w AS next_date FROM judged WHERE status = 'ok'
  WINDOW w AS (PARTITION BY system_id ORDER BY seq NULLS FIRST, change_date NULLS FIRST, request_id)
),
changed AS (
  SELECT h.system_id, h.team_id, h.title_id, h.employee_id, h.employee_type, h.start_date, coalesce(h.end_date, c.change_date) AS end_date
  FROM held h LEFT JOIN chained c ON c.system_id = h.system_id AND c.place = 1
  UNION ALL SELECT system_id, new_team_id, new_title_id, NULL, new_employee_type, change_date, next_date FROM chained
)
SELECT * FROM changed
WHERE system_id IS NULL OR system_id NOT IN (SELECT system_id FROM erasure_requests WHERE system_id IS NOT NULL)
