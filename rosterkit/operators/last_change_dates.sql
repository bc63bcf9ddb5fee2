-- Per person, the greatest logged effective date as text.
SELECT system_id, max(e.value) AS last_change_date
FROM (SELECT system_id, unnest(new_state) AS e FROM change_log)
WHERE e.name = 'start_date'
GROUP BY system_id
