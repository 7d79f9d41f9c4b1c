WITH books AS (
    SELECT s.event_id, s.fetched_at, s.received_at, s.home_team, s.away_team,
           unnest(s.bookmakers) AS book, generate_subscripts(s.bookmakers, 1) AS book_pos
    FROM odds_snapshots s
), mkts AS (
    SELECT event_id, fetched_at, received_at, home_team, away_team, book_pos,
           unnest(book.markets) AS mkt, generate_subscripts(book.markets, 1) AS market_pos
    FROM books
), flat AS (
    SELECT event_id, fetched_at, received_at, home_team, away_team, book_pos, market_pos,
           mkt.key AS market, unnest(mkt.outcomes) AS oc, generate_subscripts(mkt.outcomes, 1) AS outcome_pos
    FROM mkts
), names AS (
    SELECT event_id, home_team, away_team FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id ORDER BY fetched_at DESC NULLS LAST, received_at DESC NULLS LAST) AS rn
        FROM odds_snapshots)
    WHERE rn = 1 AND event_id IN (SELECT event_id FROM flat)
), last_price AS (
    SELECT event_id, market, selection, price FROM (
        SELECT event_id, market, oc.name AS selection, oc.price AS price, row_number() OVER (
            PARTITION BY event_id, market, oc.name
            ORDER BY fetched_at DESC NULLS LAST, received_at DESC NULLS LAST,
                     book_pos DESC, market_pos DESC, outcome_pos DESC) AS rn
        FROM flat
        WHERE market IN ('h2h', 'totals'))
    WHERE rn = 1
)
SELECT n.event_id,
       concat_ws(' vs ', n.home_team, n.away_team) AS match_name,
       max(CASE WHEN l.market = 'h2h' AND l.selection = n.home_team THEN l.price END) AS home_odds,
       max(CASE WHEN l.market = 'h2h' AND l.selection = 'Draw' THEN l.price END) AS draw_odds,
       max(CASE WHEN l.market = 'h2h' AND l.selection = n.away_team THEN l.price END) AS away_odds,
       CASE WHEN bool_or(coalesce(l.market = 'totals' AND l.selection = 'Over', false))
            THEN max(CASE WHEN l.market = 'totals' AND l.selection = 'Over' THEN l.price END)
            ELSE 0.0 END AS over_odds,
       CASE WHEN bool_or(coalesce(l.market = 'totals' AND l.selection = 'Under', false))
            THEN max(CASE WHEN l.market = 'totals' AND l.selection = 'Under' THEN l.price END)
            ELSE 0.0 END AS under_odds
FROM names n
LEFT JOIN last_price l ON l.event_id IS NOT DISTINCT FROM n.event_id
GROUP BY n.event_id, n.home_team, n.away_team
