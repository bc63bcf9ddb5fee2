-- The emptied staging table keeps its six columns.
SELECT first_name, last_name, team_id, title_id, employee_type, start_date FROM staged_hires WHERE false
