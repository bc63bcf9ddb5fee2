-- Roles actively held on the default day 2026-09-30.
SELECT * FROM team_roles
WHERE system_id IS NOT NULL AND start_date IS NOT NULL AND start_date <= DATE '2026-09-30'
  AND (end_date IS NULL OR end_date > DATE '2026-09-30')
  AND employee_type IS NOT NULL AND employee_type NOT IN ('Former', 'Leave')
