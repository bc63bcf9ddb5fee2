-- Staged hires numbered after the greatest person id in the fixed hire order.
SELECT CAST((SELECT coalesce(max(system_id), 0) FROM employees)
            + row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, team_id NULLS FIRST,
                                 title_id NULLS FIRST, start_date NULLS FIRST, employee_type NULLS FIRST) AS BIGINT) AS system_id,
       first_name, last_name, team_id, title_id, employee_type, start_date
FROM staged_hires
