-- Before-image of each requested person's single open role, people with several open roles set aside.
WITH open_rows AS (
  SELECT system_id, count(*) AS n,
         min({'team_id': team_id, 'title_id': title_id, 'employee_id': employee_id,
              'employee_type': employee_type, 'start_date': start_date}) AS o
  FROM team_roles WHERE end_date IS NULL AND system_id IS NOT NULL GROUP BY system_id
),
people AS (
  SELECT DISTINCT system_id FROM role_changes WHERE system_id IS NOT NULL
    AND system_id NOT IN (SELECT system_id FROM open_rows WHERE n > 1)
)
SELECT p.system_id,
       CASE WHEN r.n = 1 THEN
         [{'name': 'title_id', 'value': CAST(r.o.title_id AS VARCHAR)},
          {'name': 'team_id', 'value': CAST(r.o.team_id AS VARCHAR)},
          {'name': 'employee_type', 'value': r.o.employee_type},
          {'name': 'start_date', 'value': strftime(r.o.start_date, '%Y-%m-%d')}] END AS old_state
FROM people p LEFT JOIN open_rows r ON p.system_id = r.system_id
