-- Feed quotes tied to a stored fixture, bookmaker and market, with a usable price.
WITH books AS (
    SELECT s.event_id, s.fetched_at, unnest(s.bookmakers) AS book FROM odds_snapshots s
), mkts AS (
    SELECT event_id, fetched_at, book.key AS bookmaker, unnest(book.markets) AS mkt FROM books
), flat AS (
    SELECT event_id, fetched_at, bookmaker, mkt.key AS market, unnest(mkt.outcomes) AS oc FROM mkts
), events AS (
    SELECT external_id AS event_id, min(match_id) AS match_id FROM fixtures GROUP BY external_id
), bk AS (
    SELECT external_id AS book_key, min(bookmaker_id) AS bookmaker_id FROM bookmakers GROUP BY external_id
), mk AS (
    SELECT key AS market, min(market_id) AS market_id FROM markets GROUP BY key
)
SELECT e.match_id, b.bookmaker_id, m.market_id, f.event_id, f.bookmaker, f.market, f.oc.name AS selection,
       f.oc.point AS point, f.oc.price AS price, f.fetched_at
FROM flat f
JOIN events e ON e.event_id = f.event_id
JOIN bk b ON b.book_key = lower(f.bookmaker)
JOIN mk m ON m.market = f.market
WHERE f.oc.price IS NOT NULL AND NOT isnan(f.oc.price) AND f.oc.price > 1
