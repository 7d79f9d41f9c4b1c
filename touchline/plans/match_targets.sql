-- Outcome labels of finished matches with both scores.
SELECT match_id,
       CASE WHEN home_score > away_score THEN 'H' WHEN home_score < away_score THEN 'A' ELSE 'D' END AS match_result,
       CAST(CASE WHEN home_score + away_score > 2.5 THEN 1 ELSE 0 END AS TINYINT) AS over_25,
       CAST(home_score + away_score AS INTEGER) AS total_goals
FROM fixtures
WHERE status = 'finished' AND home_score IS NOT NULL AND away_score IS NOT NULL
