-- Fixtures sharing home team, away team and UTC day.
WITH f AS (SELECT *, CAST(timezone('UTC', kickoff) AS DATE) AS day FROM fixtures),
g AS (SELECT home_team_id, away_team_id, day, min(match_id) AS group_key, count(*) AS n FROM f
      GROUP BY ALL HAVING count(*) > 1),
r AS (
  SELECT f.match_id, g.group_key, f.external_id, f.status,
         row_number() OVER (PARTITION BY g.group_key ORDER BY
           (f.status = 'finished' AND f.home_score IS NOT NULL AND f.away_score IS NOT NULL) DESC,
           f.updated_at DESC, f.match_id ASC) AS rn
  FROM f JOIN g USING (home_team_id, away_team_id, day))
SELECT match_id, group_key, external_id, status, rn = 1 AS keep FROM r
