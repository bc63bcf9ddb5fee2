-- Roles never logged and log entries matching no role, by five-part key.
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
rk AS (
  SELECT system_id, title_id, team_id, employee_type, start_date, count(*) AS n
  FROM team_roles WHERE system_id IS NOT NULL GROUP BY ALL
),
lk AS (
  SELECT system_id, new_title_id AS title_id, new_team_id AS team_id, new_employee_type AS employee_type,
         new_start_date AS start_date, count(*) AS n
  FROM flat WHERE system_id IS NOT NULL GROUP BY ALL
)
SELECT 'role_not_logged' AS side, rk.system_id, rk.title_id, rk.team_id, rk.employee_type, rk.start_date,
       CAST(rk.n AS BIGINT) AS rows
FROM rk WHERE NOT EXISTS (
  SELECT 1 FROM lk WHERE lk.system_id IS NOT DISTINCT FROM rk.system_id AND lk.title_id IS NOT DISTINCT FROM rk.title_id
    AND lk.team_id IS NOT DISTINCT FROM rk.team_id AND lk.employee_type IS NOT DISTINCT FROM rk.employee_type
    AND lk.start_date IS NOT DISTINCT FROM rk.start_date)
UNION ALL
SELECT 'log_without_role', lk.system_id, lk.title_id, lk.team_id, lk.employee_type, lk.start_date, CAST(lk.n AS BIGINT)
FROM lk WHERE NOT EXISTS (
  SELECT 1 FROM rk WHERE lk.system_id IS NOT DISTINCT FROM rk.system_id AND lk.title_id IS NOT DISTINCT FROM rk.title_id
    AND lk.team_id IS NOT DISTINCT FROM rk.team_id AND lk.employee_type IS NOT DISTINCT FROM rk.employee_type
    AND lk.start_date IS NOT DISTINCT FROM rk.start_date)
