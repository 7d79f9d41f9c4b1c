-- CLV and profit of settled bets by model version and market.
SELECT b.model_version, mk.key AS market, count(*) AS bets,
       CAST(COALESCE(sum(b.stake), 0) AS DECIMAL(20,2)) AS stake_sum,
       CAST(COALESCE(sum(COALESCE(b.pnl, 0)), 0) AS DECIMAL(20,2)) AS pnl_sum,
       count(b.clv) AS bets_with_clv, avg(CAST(b.clv AS DOUBLE)) AS avg_clv,
       CASE WHEN count(b.clv) > 0 THEN 100.0 * count(*) FILTER (WHERE b.clv > 0) / count(b.clv) END AS beat_close_pct
FROM bet_ledger b LEFT JOIN markets mk ON mk.market_id = b.market_id
WHERE lower(b.status) IN ('won', 'lost', 'void')
GROUP BY b.model_version, mk.key
