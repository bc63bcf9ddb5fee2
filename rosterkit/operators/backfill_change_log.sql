-- The audit rows that role history implies but the log lacks, dated 2026-09-30.
WITH flat AS (SELECT change_date, change_type, system_id,
         TRY_CAST(list_filter(old_state, lambda x: x.name = 'title_id')[1].value AS BIGINT) AS old_title_id,
         TRY_CAST(list_filter(old_state, lambda x: x.name = 'team_id')[1].value AS BIGINT) AS old_team_id,
         list_filter(old_state, lambda x: x.name = 'employee_type')[1].value AS old_employee_type,
         CAST(try_strptime(list_filter(old_state, lambda x: x.name = 'start_date')[1].value, '%Y-%m-%d') AS DATE) AS old_start_date,
         TRY_CAST(list_filter(new_state, lambda x: x.name = 'title_id')[1].value AS BIGINT) AS new_title_id,
         TRY_CAST(list_filter(new_state, lambda x: x.name = 'team_id')[1].value AS BIGINT) AS new_team_id,
         list_filter(new_state, lambda x: x.name = 'employee_type')[1].value AS new_employee_type,
         CAST(try_strptime(list_filter(new_state, lambda x: x.name = 'start_date')[1].value, '%Y-%m-%d') AS DATE) AS new_start_date
  FROM change_log),
held AS (
  SELECT DISTINCT *, [{'name': 'title_id', 'value': CAST(title_id AS VARCHAR)}, {'name': 'team_id', 'value': CAST(team_id AS VARCHAR)},
          {'name': 'employee_type', 'value': employee_type}, {'name': 'start_date', 'value': strftime(start_date, '%Y-%m-%d')}] AS state
  FROM team_roles WHERE system_id IS NOT NULL
),
placed AS (
  SELECT *, row_number() OVER w AS place, lag(state) OVER w AS old_state, lag(employee_type) OVER w AS old_type, lag(title_id) OVER w AS old_title
  FROM held
  WINDOW w AS (PARTITION BY system_id ORDER BY start_date NULLS FIRST, end_date NULLS LAST, team_id NULLS FIRST, title_id NULLS FIRST,
               employee_type NULLS FIRST, employee_id NULLS FIRST)
)
SELECT DATE '2026-09-30' AS change_date,
       CASE WHEN employee_type = 'Former' THEN 'Termination' WHEN place = 1 OR old_type = 'Former' THEN 'New hire'
            WHEN old_type = 'Contractor' AND employee_type = 'Full time' THEN 'Contractor to FTE'
            WHEN title_id IS DISTINCT FROM old_title THEN 'Promotion' ELSE 'Team Change' END AS change_type,
       system_id, old_state, state AS new_state
FROM placed p
WHERE NOT EXISTS (
  SELECT 1 FROM flat f WHERE f.system_id = p.system_id AND f.new_title_id IS NOT DISTINCT FROM p.title_id AND f.new_team_id IS NOT DISTINCT FROM p.team_id
    AND f.new_employee_type IS NOT DISTINCT FROM p.employee_type AND f.new_start_date IS NOT DISTINCT FROM p.start_date)
QUALIFY row_number() OVER (PARTITION BY system_id, title_id, team_id, employee_type, start_date ORDER BY place) = 1
