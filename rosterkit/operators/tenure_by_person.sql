-- Months and years from first hire to 2026-09-30.
WITH h AS (SELECT system_id, min(start_date) AS hire_start_date
           FROM team_roles WHERE system_id IS NOT NULL GROUP BY system_id)
SELECT system_id, hire_start_date,
       CAST(date_diff('month', hire_start_date, DATE '2026-09-30') AS BIGINT) AS tenure_months,
       CAST(round(CAST(date_diff('month', hire_start_date, DATE '2026-09-30') AS DECIMAL(20, 0)) / 12, 1) AS DOUBLE) AS tenure_years
FROM h
