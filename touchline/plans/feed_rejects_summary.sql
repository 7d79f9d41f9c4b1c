WITH books AS (
    SELECT s.event_id, s.sport_key, s.fetched_at, unnest(s.bookmakers) AS book FROM odds_snapshots s
), mkts AS (
    SELECT event_id, sport_key, fetched_at, book.key AS bookmaker, unnest(book.markets) AS mkt FROM books
), flat AS (
    SELECT event_id, sport_key, fetched_at, bookmaker, mkt.key AS market, unnest(mkt.outcomes) AS oc FROM mkts
), judged AS (
    SELECT f.event_id, f.sport_key, f.fetched_at,
           CASE
               WHEN NOT EXISTS (SELECT 1 FROM fixtures x WHERE x.external_id = f.event_id) THEN 'unknown_event'
               WHEN NOT EXISTS (SELECT 1 FROM bookmakers b WHERE b.external_id = lower(f.bookmaker))
                   THEN 'unknown_bookmaker'
               WHEN NOT EXISTS (SELECT 1 FROM markets m WHERE m.key = f.market) THEN 'unknown_market'
               WHEN f.oc.price IS NULL OR isnan(f.oc.price) OR f.oc.price <= 1 THEN 'bad_price'
           END AS reason
    FROM flat f
)
SELECT sport_key, reason, count(*) AS outcomes, count(DISTINCT event_id) AS events,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM judged
WHERE reason IS NOT NULL
GROUP BY sport_key, reason
