-- Home side's home win rate and away side's away win rate over their previous 5 such matches.
WITH m AS (SELECT * FROM fixtures WHERE status = 'finished' AND home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT match_id,
       avg(CASE WHEN home_score > away_score THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY home_team_id
           ORDER BY kickoff, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS home_win_rate_5,
       avg(CASE WHEN away_score > home_score THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY away_team_id
           ORDER BY kickoff, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS away_win_rate_5,
       CAST(home_score + away_score AS INTEGER) AS total_goals
FROM m
