-- Opening and last pre-kick-off price per price key.
WITH q AS (SELECT q.* FROM odds_quotes q JOIN fixtures f ON f.match_id = q.match_id WHERE q.fetched_at <= f.kickoff),
r AS (SELECT *, row_number() OVER (PARTITION BY match_id, bookmaker_id, market_id, selection, point
                                   ORDER BY fetched_at ASC, quote_id DESC) AS first_rn,
                row_number() OVER (PARTITION BY match_id, bookmaker_id, market_id, selection, point
                                   ORDER BY fetched_at DESC, quote_id DESC) AS last_rn,
                count(*) OVER (PARTITION BY match_id, bookmaker_id, market_id, selection, point) AS n FROM q)
SELECT o.match_id, o.bookmaker_id, o.market_id, o.selection, o.point, o.n AS quotes,
       o.odds_decimal AS opening_odds, c.odds_decimal AS closing_odds,
       100.0 * (CAST(c.odds_decimal AS DOUBLE) / CAST(o.odds_decimal AS DOUBLE) - 1) AS move_pct
FROM r o JOIN r c ON o.first_rn = 1 AND c.last_rn = 1 AND o.match_id = c.match_id AND o.bookmaker_id = c.bookmaker_id
 AND o.market_id = c.market_id AND o.selection = c.selection AND o.point IS NOT DISTINCT FROM c.point
