-- Open roles of people who have left.
SELECT * FROM team_roles WHERE end_date IS NULL AND employee_type = 'Former'
