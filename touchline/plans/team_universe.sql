-- Teams of finished matches at the starting rating, with their match counts.
WITH m AS (SELECT * FROM fixtures WHERE status = 'finished' AND home_score IS NOT NULL AND away_score IS NOT NULL),
t AS (SELECT home_team_id AS team_id FROM m UNION ALL SELECT away_team_id FROM m)
SELECT team_id, 1500.0::DOUBLE AS rating, count(*) AS matches FROM t GROUP BY team_id
