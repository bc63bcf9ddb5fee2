-- Upload lines parsed into the six staging fields, malformed lines rejected with a reason.
WITH lines AS (
  SELECT batch_id, line_no,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS l
  FROM hire_uploads
  QUALIFY row_number() OVER (PARTITION BY batch_id, line_no ORDER BY received_at) = 1
),
kept AS (
  SELECT * FROM lines WHERE trim(l) <> '' AND l <> 'first_name,last_name,team_id,title_id,employee_type,start_date'
),
split AS (
  SELECT batch_id, line_no,
         list_transform(regexp_extract_all(',' || l, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                          THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                          WHEN f = '' THEN NULL ELSE f END) AS f
  FROM kept
),
typed AS (
  SELECT *,
         CASE WHEN len(f) <> 6 THEN 'field_count'
              WHEN NOT ((f[3] IS NULL OR f[3] = '' OR (regexp_matches(f[3], '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(f[3]) AS BIGINT) IS NOT NULL))
                    AND (f[4] IS NULL OR f[4] = '' OR (regexp_matches(f[4], '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL)))
              THEN 'bad_integer' END AS reason
  FROM split
),
parsed AS (
  SELECT batch_id, line_no, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason,
         CASE WHEN reason IS NULL THEN f[1] END AS first_name,
         CASE WHEN reason IS NULL THEN f[2] END AS last_name,
         CASE WHEN reason IS NULL THEN TRY_CAST(NULLIF(trim(f[3]), '') AS BIGINT) END AS team_id,
         CASE WHEN reason IS NULL THEN TRY_CAST(NULLIF(trim(f[4]), '') AS BIGINT) END AS title_id,
         CASE WHEN reason IS NULL THEN f[5] END AS employee_type,
         CASE WHEN reason IS NULL THEN f[6] END AS start_date
  FROM typed
)
SELECT * FROM parsed
