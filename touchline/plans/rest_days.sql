-- Calendar days since each team's previous finished match.
WITH m AS (SELECT * FROM fixtures WHERE status = 'finished' AND home_score IS NOT NULL AND away_score IS NOT NULL),
t AS (SELECT home_team_id AS team_id, match_id, kickoff FROM m UNION ALL SELECT away_team_id, match_id, kickoff FROM m)
SELECT team_id, match_id,
       CAST(date_diff('day', CAST(timezone('UTC', lag(kickoff) OVER w) AS DATE), CAST(timezone('UTC', kickoff) AS DATE))
            AS INTEGER) AS rest_days
FROM t WINDOW w AS (PARTITION BY team_id ORDER BY kickoff, match_id)
