-- Leaders, direct members and child teams of each team with working leaders.
WITH edges AS (SELECT DISTINCT team_id, child FROM (SELECT team_id, unnest(sub_teams) AS child FROM teams_hierarchy)
  WHERE team_id IS NOT NULL AND child IS NOT NULL AND team_id <> child),
working AS (
  SELECT * FROM team_roles
  WHERE end_date IS NULL AND employee_type IS NOT NULL AND employee_type NOT IN ('Former', 'Leave')
    AND system_id IS NOT NULL
),
per_team AS (
  SELECT team_id,
         count(DISTINCT CASE WHEN title_id IN (1, 2, 3) THEN system_id END) AS leaders,
         count(DISTINCT CASE WHEN title_id IS NOT NULL AND title_id NOT IN (1, 2, 3) THEN system_id END) AS direct_members
  FROM working GROUP BY team_id
),
children AS (SELECT team_id, count(*) AS n FROM edges GROUP BY team_id)
SELECT p.team_id, CAST(p.leaders AS BIGINT) AS leaders, CAST(p.direct_members AS BIGINT) AS direct_members,
       CAST(coalesce(c.n, 0) AS BIGINT) AS child_teams, p.direct_members / p.leaders AS members_per_leader
FROM per_team p LEFT JOIN children c ON p.team_id IS NOT DISTINCT FROM c.team_id
WHERE p.leaders > 0
