WITH latest AS (
    SELECT competition, season, body FROM (
        SELECT *, row_number() OVER (
            PARTITION BY competition, season
            ORDER BY fetched_at DESC NULLS LAST, response_id DESC NULLS LAST) AS rn
        FROM api_responses
        WHERE endpoint = 'standings' AND http_status = 200)
    WHERE rn = 1
), parsed AS (
    SELECT competition, season,
           from_json(body, '{"standings": [{"type": "VARCHAR", "table": [{"position": "INTEGER",
               "team": {"name": "VARCHAR"}, "playedGames": "INTEGER", "won": "INTEGER", "draw": "INTEGER",
               "lost": "INTEGER", "goalsFor": "INTEGER", "goalsAgainst": "INTEGER",
               "goalDifference": "INTEGER", "points": "INTEGER"}]}]}') AS b
    FROM latest
), blocks AS (
    SELECT competition, season,
           list_filter(b.standings, lambda s: s.type = 'TOTAL')[1] AS block
    FROM parsed
), entries AS (
    SELECT competition, season, unnest(block."table") AS t FROM blocks
)
SELECT competition, season, t.position AS position, t.team.name AS team, t.playedGames AS played,
       t.won AS won, t.draw AS draw, t.lost AS lost, t.goalsFor AS goals_for, t.goalsAgainst AS goals_against,
       t.goalDifference AS goal_difference, t.points AS points
FROM entries
