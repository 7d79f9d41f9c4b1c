-- Profit by month and market with month subtotals and a grand total.
WITH b AS (
  SELECT CAST(date_trunc('month', timezone('UTC', b.settled_at)) AS DATE) AS month,
         COALESCE(mk.key, 'unknown') AS market, lower(b.status) AS st, b.stake, b.pnl
  FROM bet_ledger b LEFT JOIN markets mk ON mk.market_id = b.market_id
  WHERE lower(b.status) IN ('won', 'lost') AND b.settled_at IS NOT NULL),
r AS (
  SELECT month, market, GROUPING(month, market) AS gid, count(*) AS bets, count(*) FILTER (WHERE st = 'won') AS won,
         CAST(COALESCE(sum(stake), 0) AS DECIMAL(20,2)) AS stake_sum, CAST(COALESCE(sum(pnl), 0) AS DECIMAL(20,2)) AS pnl_sum
  FROM b GROUP BY ROLLUP (month, market))
SELECT month, market, CAST(CASE gid WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level, bets, won,
       stake_sum, pnl_sum,
       CAST(CASE WHEN stake_sum <> 0 THEN round(100 * pnl_sum / stake_sum, 2) ELSE 0 END AS DECIMAL(10,2)) AS yield_pct
FROM r
