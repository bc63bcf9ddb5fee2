-- Open non-leader roles with first name and title name.
SELECT r.team_id, r.system_id, r.employee_id, r.employee_type, r.start_date, e.first_name, t.title_name
FROM team_roles r JOIN employees e ON r.system_id = e.system_id JOIN titles t ON r.title_id = t.title_id
WHERE r.end_date IS NULL AND r.title_id IS NOT NULL AND r.title_id NOT IN (1, 2, 3)
