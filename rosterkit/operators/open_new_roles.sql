-- One new role per request, ending when the person's next request takes effect.
WITH reqs AS (SELECT * FROM role_changes QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1)
SELECT request_id, system_id, new_team_id AS team_id, new_title_id AS title_id, NULL::VARCHAR AS employee_id,
       new_employee_type AS employee_type, change_date AS start_date,
       lead(change_date) OVER (PARTITION BY system_id ORDER BY seq NULLS FIRST, change_date NULLS FIRST, request_id NULLS FIRST) AS end_date
FROM reqs
