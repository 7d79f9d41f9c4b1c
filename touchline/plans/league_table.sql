-- League tables per league and season from stored results.
WITH m AS (SELECT * FROM fixtures WHERE status = 'finished' AND home_score IS NOT NULL AND away_score IS NOT NULL
           AND season IS NOT NULL),
t AS (SELECT league_id, season, home_team_id AS team_id, home_score AS gf, away_score AS ga FROM m
      UNION ALL SELECT league_id, season, away_team_id, away_score, home_score FROM m),
s AS (SELECT league_id, season, team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
             count(*) FILTER (WHERE gf = ga) AS draw, count(*) FILTER (WHERE gf < ga) AS lost,
             sum(gf) AS goals_for, sum(ga) AS goals_against FROM t GROUP BY ALL)
SELECT s.league_id, s.season, s.team_id,
       CAST(row_number() OVER (PARTITION BY s.league_id, s.season ORDER BY won * 3 + draw DESC,
            goals_for - goals_against DESC, goals_for DESC, tm.name ASC NULLS LAST, s.team_id ASC) AS INTEGER) AS position,
       CAST(played AS INTEGER) AS played, CAST(won AS INTEGER) AS won, CAST(draw AS INTEGER) AS draw,
       CAST(lost AS INTEGER) AS lost, CAST(goals_for AS INTEGER) AS goals_for,
       CAST(goals_against AS INTEGER) AS goals_against, CAST(goals_for - goals_against AS INTEGER) AS goal_difference,
       CAST(won * 3 + draw AS INTEGER) AS points
FROM s LEFT JOIN teams tm ON tm.team_id = s.team_id
