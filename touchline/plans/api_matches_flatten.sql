WITH codes AS (
    SELECT api_code, min(league_id) AS league_id FROM leagues GROUP BY api_code
), parsed AS (
    SELECT response_id, competition, season, fetched_at,
           from_json(body, '{"matches": [{"id": "BIGINT", "utcDate": "VARCHAR", "status": "VARCHAR",
               "homeTeam": {"name": "VARCHAR"}, "awayTeam": {"name": "VARCHAR"},
               "score": {"fullTime": {"home": "INTEGER", "away": "INTEGER"}}}]}') AS b
    FROM api_responses
    WHERE endpoint = 'matches' AND http_status = 200
), rows AS (
    SELECT response_id, competition, season, fetched_at, unnest(b.matches) AS m
    FROM parsed
    WHERE b.matches IS NOT NULL
), keyed AS (
    SELECT m.id AS api_match_id, c.league_id, r.season,
           TRY_CAST(m.utcDate AS TIMESTAMPTZ) AS kickoff, m.status AS status,
           coalesce(m.homeTeam.name, '') AS home_team, coalesce(m.awayTeam.name, '') AS away_team,
           m.score.fullTime.home AS home_goals, m.score.fullTime.away AS away_goals,
           row_number() OVER (PARTITION BY m.id ORDER BY r.fetched_at DESC NULLS LAST,
                                                         r.response_id DESC NULLS LAST) AS rn
    FROM rows r JOIN codes c ON r.competition = c.api_code
    WHERE m.id IS NOT NULL
)
SELECT api_match_id, league_id, season, kickoff, status, home_team, away_team, home_goals, away_goals
FROM keyed
WHERE rn = 1
