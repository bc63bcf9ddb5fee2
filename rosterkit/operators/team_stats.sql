-- Open director, manager and member roles per team.
SELECT team_id,
       CAST(count(*) FILTER (WHERE title_id = 2) AS BIGINT) AS count_directors,
       CAST(count(*) FILTER (WHERE title_id = 3) AS BIGINT) AS count_managers,
       CAST(count(*) FILTER (WHERE title_id IS NOT NULL AND title_id NOT IN (1, 2, 3)) AS BIGINT) AS count_team_members
FROM team_roles WHERE end_date IS NULL GROUP BY team_id
