-- 30-day performance report at the cut-off.
WITH b AS (
  SELECT * FROM bet_ledger
  WHERE status IN ('won', 'lost')
    AND settled_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' - INTERVAL 30 DAY
    AND settled_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'won') AS w, count(*) FILTER (WHERE status = 'lost') AS l,
             COALESCE(sum(stake), 0) AS st, COALESCE(sum(pnl), 0) AS pl, avg(clv) AS c, avg(odds_decimal) AS o FROM b)
SELECT 30 AS period_days, n AS total_bets, w AS won_bets, l AS lost_bets,
       CAST(CASE WHEN n > 0 THEN round(100.0 * w / n, 2) ELSE 0 END AS DECIMAL(10,2)) AS hit_rate,
       CAST(st AS DECIMAL(20,2)) AS total_staked, CAST(pl AS DECIMAL(20,2)) AS total_pnl,
       CAST(CASE WHEN st <> 0 THEN round(100 * pl / st, 2) ELSE 0 END AS DECIMAL(10,2)) AS yield_pct,
       CAST(CASE WHEN st <> 0 THEN round(100 * pl / st, 2) ELSE 0 END AS DECIMAL(10,2)) AS roi_pct,
       CAST(COALESCE(round(c, 4), 0) AS DECIMAL(10,4)) AS avg_clv,
       CAST(COALESCE(round(o, 2), 0) AS DECIMAL(10,2)) AS avg_odds
FROM a
