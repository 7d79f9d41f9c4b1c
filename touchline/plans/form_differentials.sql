WITH m AS (
    SELECT * FROM fixtures WHERE status = 'finished' AND home_score IS NOT NULL AND away_score IS NOT NULL
), log AS (
    SELECT match_id, kickoff, home_team_id AS team_id, home_score AS gf, away_score AS ga FROM m
    UNION ALL
    SELECT match_id, kickoff, away_team_id AS team_id, away_score AS gf, home_score AS ga FROM m
), form AS (
    SELECT match_id, team_id,
           CASE WHEN count(*) OVER w5 = 5 THEN avg(gf) OVER w5 END AS gf5,
           CASE WHEN count(*) OVER w5 = 5 THEN avg(ga) OVER w5 END AS ga5,
           CASE WHEN count(*) OVER w10 = 10 THEN avg(gf) OVER w10 END AS gf10,
           CASE WHEN count(*) OVER w10 = 10 THEN avg(ga) OVER w10 END AS ga10
    FROM log
    WINDOW w5 AS (PARTITION BY team_id ORDER BY kickoff, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w10 AS (PARTITION BY team_id ORDER BY kickoff, match_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT m.match_id,
       CAST(m.home_score - m.away_score AS INTEGER) AS goal_diff,
       h.gf5 - a.gf5 AS goal_form_diff_5,
       h.gf10 - a.gf10 AS goal_form_diff_10,
       h.gf5 - h.ga5 AS home_goal_net_5,
       a.gf5 - a.ga5 AS away_goal_net_5,
       h.gf10 - h.ga10 AS home_goal_net_10,
       a.gf10 - a.ga10 AS away_goal_net_10
FROM m
JOIN form h ON h.match_id = m.match_id AND h.team_id = m.home_team_id
JOIN form a ON a.match_id = m.match_id AND a.team_id = m.away_team_id
