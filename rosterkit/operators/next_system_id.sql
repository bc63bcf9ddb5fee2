-- The next free person id.
SELECT CAST(coalesce(max(system_id), 0) + 1 AS BIGINT) AS next_system_id FROM employees
