-- Row and declared column counts of the six stored tables.
SELECT 'employees' AS table_name, CAST(count(*) AS BIGINT) AS rows, 3 AS columns FROM employees
UNION ALL SELECT 'titles', count(*), 2 FROM titles
UNION ALL SELECT 'teams_hierarchy', count(*), 4 FROM teams_hierarchy
UNION ALL SELECT 'team_roles', count(*), 7 FROM team_roles
UNION ALL SELECT 'change_log', count(*), 5 FROM change_log
UNION ALL SELECT 'staged_hires', count(*), 6 FROM staged_hires
