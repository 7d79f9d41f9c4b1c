-- Mean goals over each team's last 5 and 10 matches including the current one.
WITH m AS (SELECT * FROM fixtures WHERE status = 'finished' AND home_score IS NOT NULL AND away_score IS NOT NULL),
t AS (SELECT home_team_id AS team_id, match_id, kickoff, home_score AS gf, away_score AS ga FROM m
      UNION ALL SELECT away_team_id, match_id, kickoff, away_score, home_score FROM m)
SELECT team_id, match_id,
       CASE WHEN count(*) OVER w5 = 5 THEN avg(gf) OVER w5 END AS goals_for_5,
       CASE WHEN count(*) OVER w5 = 5 THEN avg(ga) OVER w5 END AS goals_against_5,
       CASE WHEN count(*) OVER w10 = 10 THEN avg(gf) OVER w10 END AS goals_for_10,
       CASE WHEN count(*) OVER w10 = 10 THEN avg(ga) OVER w10 END AS goals_against_10
FROM t
WINDOW w5 AS (PARTITION BY team_id ORDER BY kickoff, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY team_id ORDER BY kickoff, match_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
