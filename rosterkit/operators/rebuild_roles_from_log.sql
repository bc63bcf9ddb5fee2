-- Role spells rebuilt from the audit log alone.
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
entries AS (
  SELECT DISTINCT system_id, new_start_date, change_date, change_type, new_team_id, new_title_id, new_employee_type
  FROM flat WHERE system_id IS NOT NULL AND new_start_date IS NOT NULL
)
SELECT system_id, new_team_id AS team_id, new_title_id AS title_id, new_employee_type AS employee_type,
       new_start_date AS start_date,
       lead(new_start_date) OVER (PARTITION BY system_id ORDER BY new_start_date NULLS FIRST, change_date NULLS FIRST,
         change_type NULLS FIRST, new_team_id NULLS FIRST, new_title_id NULLS FIRST, new_employee_type NULLS FIRST) AS end_date
FROM entries
