WITH quoting AS (
    SELECT * FROM odds_snapshots s
    WHERE len(list_filter(s.bookmakers,
                          lambda b: len(list_filter(b.markets, lambda m: len(coalesce(m.outcomes, [])) > 0)) > 0)) > 0
), parsed AS (
    SELECT event_id, fetched_at, received_at,
           CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
                THEN TRY_CAST(commence_time AS TIMESTAMPTZ) END AS start
    FROM quoting
), latest AS (
    SELECT event_id, start FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id
                                     ORDER BY fetched_at DESC NULLS LAST, received_at DESC NULLS LAST) AS rn
        FROM parsed
        WHERE start IS NOT NULL)
    WHERE rn = 1
)
SELECT f.external_id, CASE WHEN l.event_id IS NOT NULL THEN l.start ELSE f.kickoff END AS kickoff,
       f.status, f.home_score, f.away_score
FROM fixtures f LEFT JOIN latest l ON l.event_id = f.external_id
UNION ALL
SELECT l.event_id, l.start, 'scheduled', CAST(NULL AS SMALLINT), CAST(NULL AS SMALLINT)
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM fixtures f WHERE f.external_id = l.event_id)
