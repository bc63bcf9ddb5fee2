-- Current role rows: no end date.
SELECT * FROM team_roles WHERE end_date IS NULL
