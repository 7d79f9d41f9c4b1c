-- Each finished match from both sides.
WITH m AS (SELECT * FROM fixtures WHERE status = 'finished' AND home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT home_team_id AS team_id, match_id, 'home' AS side, kickoff,
       CAST(home_score AS INTEGER) AS goals_for, CAST(away_score AS INTEGER) AS goals_against FROM m
UNION ALL
SELECT away_team_id, match_id, 'away', kickoff, CAST(away_score AS INTEGER), CAST(home_score AS INTEGER) FROM m
