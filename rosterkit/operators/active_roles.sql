-- Open roles of working people: type neither Former nor Leave.
SELECT * FROM team_roles
WHERE end_date IS NULL AND employee_type IS NOT NULL AND employee_type NOT IN ('Former', 'Leave')
