-- First names of people in an open director or manager role, per team.
SELECT r.team_id, r.system_id, r.title_id, e.first_name
FROM team_roles r JOIN employees e ON r.system_id = e.system_id
WHERE r.end_date IS NULL AND r.title_id IN (2, 3)
