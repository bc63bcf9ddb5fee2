-- Structural faults of the team tree.
WITH RECURSIVE edges AS (SELECT DISTINCT team_id, child FROM (SELECT team_id, unnest(sub_teams) AS child FROM teams_hierarchy)
  WHERE team_id IS NOT NULL AND child IS NOT NULL AND team_id <> child),
listed AS (SELECT team_id, unnest(sub_teams) AS child FROM teams_hierarchy),
reach(ancestor, descendant) AS (
  SELECT team_id, child FROM edges
  UNION
  SELECT r.ancestor, e.child FROM reach r JOIN edges e ON e.team_id = r.descendant
)
SELECT DISTINCT * FROM (
  SELECT 'repeated_team' AS "check", team_id, NULL::BIGINT AS other_id FROM teams_hierarchy
    WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1
  UNION ALL SELECT 'null_team', team_id, NULL FROM teams_hierarchy WHERE team_id IS NULL
  UNION ALL SELECT 'bad_level', team_id, NULL FROM teams_hierarchy
    WHERE team_level IS NULL OR team_level NOT IN ('VP', 'Director', 'Manager')
  UNION ALL SELECT 'self_child', team_id, NULL FROM listed WHERE child = team_id
  UNION ALL SELECT 'repeated_child', team_id, child FROM (
    SELECT team_id, sub_teams, unnest(list_distinct(sub_teams)) AS child FROM teams_hierarchy)
    WHERE len(list_filter(sub_teams, lambda x: x = child)) > 1
  UNION ALL SELECT 'dangling_child', l.team_id, l.child FROM listed l
    WHERE l.child IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams_hierarchy t WHERE t.team_id = l.child)
  UNION ALL SELECT 'several_parents', team_id, child FROM (
    SELECT DISTINCT team_id, child FROM listed WHERE child IS NOT NULL) d
    WHERE child IN (SELECT child FROM (SELECT DISTINCT team_id, child FROM listed WHERE child IS NOT NULL)
                    GROUP BY child HAVING count(*) > 1)
  UNION ALL SELECT 'null_child', team_id, NULL FROM listed WHERE child IS NULL
  UNION ALL SELECT 'cycle', ancestor, NULL FROM reach WHERE ancestor = descendant
)
