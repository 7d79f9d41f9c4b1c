-- Played and live matches from the latest xG page per league and season: the
-- datesData argument is unescaped (\xNN as \u00NN, then JSON string rules) and
-- parsed as a list of days; missing or unreadable numbers are 0.
WITH latest AS (
    SELECT league_slug, season, html FROM (
        SELECT *, row_number() OVER (PARTITION BY league_slug, season
                                     ORDER BY fetched_at DESC NULLS LAST, page_id DESC NULLS LAST) AS rn
        FROM xg_pages)
    WHERE rn = 1
), raw AS (
    SELECT league_slug, season,
           nullif(regexp_extract(html, 'datesData\s*=\s*JSON\.parse\(''(.*?)''\)', 1), '') AS r
    FROM latest
), escaped AS (
    SELECT league_slug, season,
           '["' || regexp_replace(regexp_replace(r, '\\x([0-9A-Fa-f]{2})', '\\u00\1', 'g'), '\\''', '''', 'g')
               || '"]' AS wrapped
    FROM raw
), decoded AS (
    SELECT league_slug, season,
           CASE WHEN json_valid(wrapped) THEN from_json(wrapped, '["VARCHAR"]')[1] END AS text
    FROM escaped
), days AS (
    SELECT league_slug, season,
           CASE WHEN json_valid(text) THEN from_json(text, '[{"date": "VARCHAR", "matches": [{"id": "VARCHAR",
               "isResult": "VARCHAR", "isLive": "VARCHAR", "datetime": {"date": "VARCHAR"},
               "h": {"id": "VARCHAR", "title": "VARCHAR", "goals": "VARCHAR", "xG": "VARCHAR"},
               "a": {"id": "VARCHAR", "title": "VARCHAR", "goals": "VARCHAR", "xG": "VARCHAR"}}]}]') END AS d
    FROM decoded
), matches AS (
    SELECT league_slug, season, unnest(day.matches) AS m
    FROM (SELECT league_slug, season, unnest(d) AS day FROM days)
)
SELECT league_slug, season,
       TRY_CAST(trim(m.id) AS BIGINT) AS xg_match_id,
       m.datetime.date AS match_date,
       coalesce(m.h.title, '') AS home_team,
       coalesce(m.a.title, '') AS away_team,
       coalesce(TRY_CAST(trim(m.h.goals) AS INTEGER), 0) AS home_goals,
       coalesce(TRY_CAST(trim(m.a.goals) AS INTEGER), 0) AS away_goals,
       coalesce(TRY_CAST(trim(m.h.xG) AS DOUBLE), 0.0) AS home_xg,
       coalesce(TRY_CAST(trim(m.a.xG) AS DOUBLE), 0.0) AS away_xg
FROM matches
WHERE coalesce(lower(trim(m.isResult)) = 'true' OR lower(trim(m.isLive)) = 'true', false)
