-- Each person's log rows holding their latest effective date, one per matching entry.
WITH latest AS (
  SELECT system_id, max(e.value) AS last_change_date
  FROM (SELECT system_id, unnest(new_state) AS e FROM change_log)
  WHERE e.name = 'start_date' AND system_id IS NOT NULL GROUP BY system_id
),
entries AS (SELECT *, unnest(new_state) AS e FROM change_log)
SELECT en.system_id, en.change_date, en.change_type, en.old_state, en.new_state, la.last_change_date
FROM entries en JOIN latest la ON en.system_id = la.system_id AND en.e.value = la.last_change_date
