-- One row per entry of either state array, with side and position.
SELECT change_date, change_type, system_id, 'old' AS side,
       CAST(generate_subscripts(old_state, 1) AS INTEGER) AS position,
       unnest(old_state).name AS name, unnest(old_state).value AS value
FROM change_log WHERE old_state IS NOT NULL AND len(old_state) > 0
UNION ALL
SELECT change_date, change_type, system_id, 'new',
       CAST(generate_subscripts(new_state, 1) AS INTEGER), unnest(new_state).name, unnest(new_state).value
FROM change_log WHERE new_state IS NOT NULL AND len(new_state) > 0
