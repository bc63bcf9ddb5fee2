-- One audit row per request: the request's after-image and the state it replaces.
WITH reqs AS (SELECT * FROM role_changes QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1),
opened AS (
  SELECT system_id, count(*) AS n, min({'team_id': team_id, 'title_id': title_id, 'employee_id': employee_id,
         'employee_type': employee_type, 'start_date': start_date}) AS X
  FROM team_roles WHERE end_date IS NULL AND system_id IS NOT NULL GROUP BY system_id
),
staged AS (
  SELECT q.*, [{'name': 'title_id', 'value': CAST(new_title_id AS VARCHAR)}, {'name': 'team_id', 'value': CAST(new_team_id AS VARCHAR)}, {'name': 'employee_type', 'value': new_employee_type}, {'name': 'start_date', 'value': strftime(change_date, '%Y-%m-%d')}] AS new_state,
         row_number() OVER (PARTITION BY system_id ORDER BY seq NULLS FIRST, change_date NULLS FIRST, request_id NULLS FIRST) AS rn
  FROM reqs q
),
chained AS (
  SELECT *, lag(new_state) OVER (PARTITION BY system_id ORDER BY seq NULLS FIRST, change_date NULLS FIRST, request_id NULLS FIRST) AS prev_state FROM staged
)
SELECT c.request_id, DATE '2026-09-30' AS change_date, c.change_type, c.system_id,
       CASE WHEN c.rn = 1 THEN (CASE WHEN o.n = 1 THEN [{'name': 'title_id', 'value': CAST(o.X.title_id AS VARCHAR)}, {'name': 'team_id', 'value': CAST(o.X.team_id AS VARCHAR)}, {'name': 'employee_type', 'value': o.X.employee_type}, {'name': 'start_date', 'value': strftime(o.X.start_date, '%Y-%m-%d')}] END) ELSE c.prev_state END AS old_state,
       c.new_state
FROM chained c LEFT JOIN opened o ON c.system_id = o.system_id
