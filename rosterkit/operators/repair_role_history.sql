-- Role history with standard types, no repeats and no spell that outlasts the start of the next one.
WITH sound AS (
  SELECT DISTINCT system_id, team_id, title_id, employee_id,
         CASE replace(lower(trim(employee_type, ' ')), '-', ' ') WHEN 'contractor' THEN 'Contractor' WHEN 'full time' THEN 'Full time'
              WHEN 'leave' THEN 'Leave' WHEN 'on leave' THEN 'Leave' WHEN 'former' THEN 'Former' ELSE employee_type END AS employee_type,
         start_date, end_date
  FROM team_roles
  WHERE system_id IS NOT NULL AND start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
),
chained AS (
  SELECT *, lead(start_date) OVER (PARTITION BY system_id ORDER BY start_date, end_date NULLS LAST, team_id NULLS FIRST,
                                   title_id NULLS FIRST, employee_type NULLS FIRST, employee_id NULLS FIRST) AS following
  FROM sound
)
SELECT DISTINCT system_id, team_id, title_id, employee_id, employee_type, start_date, least(end_date, following) AS end_date
FROM chained
