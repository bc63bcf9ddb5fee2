-- First hire per person: least start over all their roles.
SELECT system_id, min(start_date) AS hire_start_date
FROM team_roles WHERE system_id IS NOT NULL GROUP BY system_id
