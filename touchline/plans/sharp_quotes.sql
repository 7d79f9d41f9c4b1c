-- Quotes of sharp bookmakers with round(1/odds, 4).
SELECT q.quote_id, q.match_id, bk.external_id AS bookmaker, q.market_id, q.selection, q.point, q.odds_decimal,
       CASE WHEN q.odds_decimal <> 0 THEN CAST(round(1 / CAST(q.odds_decimal AS DECIMAL(18,9)), 4) AS DECIMAL(6,4)) END
         AS implied_prob,
       q.fetched_at
FROM odds_quotes q JOIN bookmakers bk ON bk.bookmaker_id = q.bookmaker_id
WHERE lower(bk.external_id) IN ('pinnacle', 'sbobet', 'betfair', 'circa', 'bookmaker')
