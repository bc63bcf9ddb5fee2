-- One row per person id with its row count and distinct name versions.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST) AS rn
  FROM employees WHERE system_id IS NOT NULL
),
counts AS (
  SELECT system_id, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(DISTINCT {'f': first_name, 'l': last_name}) AS BIGINT) AS versions
  FROM employees WHERE system_id IS NOT NULL GROUP BY system_id
)
SELECT r.system_id, r.first_name, r.last_name, c.rows, c.versions
FROM ranked r JOIN counts c ON r.system_id = c.system_id WHERE r.rn = 1
