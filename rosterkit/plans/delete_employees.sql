-- Rows each requested person holds in the three person tables, all of which erasure removes.
WITH ids AS (SELECT DISTINCT system_id FROM erasure_requests WHERE system_id IS NOT NULL)
SELECT i.system_id,
       CAST((SELECT count(*) FROM employees e WHERE e.system_id = i.system_id) AS BIGINT) AS employees_removed,
       CAST((SELECT count(*) FROM team_roles r WHERE r.system_id = i.system_id) AS BIGINT) AS roles_removed,
       CAST((SELECT count(*) FROM change_log l WHERE l.system_id = i.system_id) AS BIGINT) AS log_rows_removed
FROM ids i
