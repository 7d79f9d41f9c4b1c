WITH books AS (
    SELECT s.event_id, s.fetched_at, s.received_at,
           unnest(s.bookmakers) AS book, generate_subscripts(s.bookmakers, 1) AS book_pos
    FROM odds_snapshots s
), mkts AS (
    SELECT event_id, fetched_at, received_at, book_pos, lower(book.key) AS bookmaker,
           unnest(book.markets) AS mkt, generate_subscripts(book.markets, 1) AS market_pos
    FROM books
), flat AS (
    SELECT event_id, fetched_at, received_at, book_pos, market_pos, bookmaker, mkt.key AS market,
           unnest(mkt.outcomes) AS oc, generate_subscripts(mkt.outcomes, 1) AS outcome_pos
    FROM mkts
), latest AS (
    SELECT event_id, bookmaker, market, selection, price FROM (
        SELECT event_id, bookmaker, market, oc.name AS selection, oc.price AS price, row_number() OVER (
            PARTITION BY event_id, bookmaker, market, oc.name
            ORDER BY fetched_at DESC NULLS LAST, received_at DESC NULLS LAST,
                     book_pos DESC, market_pos DESC, outcome_pos DESC) AS rn
        FROM flat
        WHERE market = 'h2h' OR (market = 'totals' AND oc.point = 2.5))
    WHERE rn = 1
), valid AS (
    SELECT *, max(price) OVER (PARTITION BY event_id, market, selection) AS best_odds
    FROM latest
    WHERE price IS NOT NULL AND NOT isnan(price) AND price > 1
)
SELECT event_id, market, selection, best_odds,
       min(bookmaker) FILTER (WHERE price = best_odds) AS best_bookmaker,
       count(*) AS books
FROM valid
GROUP BY event_id, market, selection, best_odds
