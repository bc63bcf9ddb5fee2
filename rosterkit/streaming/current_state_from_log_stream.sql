-- Each person's newest logged state: latest effective day, then recording day, type and values.
WITH flat AS (
  SELECT change_date, change_type, system_id,
         TRY_CAST(list_filter(new_state, lambda x: x.name = 'title_id')[1].value AS BIGINT) AS title_id,
         TRY_CAST(list_filter(new_state, lambda x: x.name = 'team_id')[1].value AS BIGINT) AS team_id,
         list_filter(new_state, lambda x: x.name = 'employee_type')[1].value AS employee_type,
         CAST(try_strptime(list_filter(new_state, lambda x: x.name = 'start_date')[1].value, '%Y-%m-%d') AS DATE) AS start_date
  FROM change_log WHERE system_id IS NOT NULL
)
SELECT system_id, team_id, title_id, employee_type, start_date, change_type, change_date
FROM flat
QUALIFY row_number() OVER (PARTITION BY system_id ORDER BY start_date DESC NULLS LAST, change_date DESC NULLS LAST,
  change_type DESC NULLS LAST, team_id DESC NULLS LAST, title_id DESC NULLS LAST, employee_type DESC NULLS LAST) = 1
