-- Average overround per bookmaker and market over complete price sets.
WITH s AS (
  SELECT q.match_id, q.bookmaker_id, mk.key AS market, q.point, q.fetched_at,
         count(DISTINCT q.selection) AS n_sel, min(q.odds_decimal) AS min_odds,
         sum(1.0 / CAST(q.odds_decimal AS DOUBLE)) AS inv
  FROM odds_quotes q JOIN markets mk ON mk.market_id = q.market_id
  WHERE mk.key IN ('h2h', 'totals', 'spreads')
  GROUP BY q.match_id, q.bookmaker_id, mk.key, q.point, q.fetched_at)
SELECT bk.external_id AS bookmaker, s.market, count(*) AS sets, avg(inv - 1) AS avg_overround
FROM s LEFT JOIN bookmakers bk ON bk.bookmaker_id = s.bookmaker_id
WHERE n_sel = CASE WHEN s.market = 'h2h' THEN 3 ELSE 2 END AND min_odds > 1
GROUP BY bk.external_id, s.market
