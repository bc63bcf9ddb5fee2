-- The audit log with both state arrays decoded into typed columns.
SELECT change_date, change_type, system_id,
         TRY_CAST(list_filter(old_state, lambda x: x.name = 'title_id')[1].value AS BIGINT) AS old_title_id,
         TRY_CAST(list_filter(old_state, lambda x: x.name = 'team_id')[1].value AS BIGINT) AS old_team_id,
         list_filter(old_state, lambda x: x.name = 'employee_type')[1].value AS old_employee_type,
         CAST(try_strptime(list_filter(old_state, lambda x: x.name = 'start_date')[1].value, '%Y-%m-%d') AS DATE) AS old_start_date,
         TRY_CAST(list_filter(new_state, lambda x: x.name = 'title_id')[1].value AS BIGINT) AS new_title_id,
         TRY_CAST(list_filter(new_state, lambda x: x.name = 'team_id')[1].value AS BIGINT) AS new_team_id,
         list_filter(new_state, lambda x: x.name = 'employee_type')[1].value AS new_employee_type,
         CAST(try_strptime(list_filter(new_state, lambda x: x.name = 'start_date')[1].value, '%Y-%m-%d') AS DATE) AS new_start_date
  FROM change_log
