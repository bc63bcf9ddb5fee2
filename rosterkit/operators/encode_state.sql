-- Every role as the four-entry state array of the audit log.
SELECT system_id, start_date,
       [{'name': 'title_id', 'value': CAST(title_id AS VARCHAR)},
        {'name': 'team_id', 'value': CAST(team_id AS VARCHAR)},
        {'name': 'employee_type', 'value': employee_type},
        {'name': 'start_date', 'value': strftime(start_date, '%Y-%m-%d')}] AS state
FROM team_roles
