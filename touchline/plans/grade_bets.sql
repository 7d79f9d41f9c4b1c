-- Grade, line and profit of pending bets on finished fixtures with scores and a known market.
WITH s AS (
  SELECT b.*, f.home_score AS h, f.away_score AS a, lower(mk.key) AS k, lower(b.selection) AS sl,
         CASE WHEN lower(mk.key) IN ('totals', 'over_under', 'spreads', 'handicap') THEN
           COALESCE(TRY_CAST(NULLIF(regexp_extract(lower(b.selection), '(\d+\.?\d*)', 1), '') AS DOUBLE),
                    CASE WHEN lower(mk.key) IN ('totals', 'over_under') THEN 2.5 ELSE 0.0 END) END AS line
  FROM bet_ledger b JOIN fixtures f ON f.match_id = b.match_id
  JOIN markets mk ON mk.market_id = b.market_id
  WHERE b.status = 'pending' AND f.status = 'finished' AND f.home_score IS NOT NULL AND f.away_score IS NOT NULL),
g AS (
  SELECT bet_id, line, odds_decimal, stake, CASE
    WHEN k IN ('h2h', '1x2', 'match_winner') THEN
      CASE WHEN sl IN ('home', 'h', '1') THEN CASE WHEN h > a THEN 'won' ELSE 'lost' END
           WHEN sl IN ('away', 'a', '2') THEN CASE WHEN a > h THEN 'won' ELSE 'lost' END
           WHEN sl IN ('draw', 'd', 'x') THEN CASE WHEN h = a THEN 'won' ELSE 'lost' END
           ELSE 'void' END
    WHEN k IN ('totals', 'over_under') THEN
      CASE WHEN contains(sl, 'over') THEN CASE WHEN h + a > line THEN 'won' ELSE 'lost' END
           WHEN contains(sl, 'under') THEN CASE WHEN h + a < line THEN 'won' ELSE 'lost' END
           ELSE 'void' END
    WHEN k IN ('spreads', 'handicap') THEN
      CASE WHEN contains(sl, 'h') THEN CASE WHEN h + line > a THEN 'won' ELSE 'lost' END
           WHEN contains(sl, 'a') THEN CASE WHEN a + line > h THEN 'won' ELSE 'lost' END
           ELSE 'void' END
    ELSE 'void' END AS grade
  FROM s)
SELECT bet_id, grade, line,
       CAST(CASE grade WHEN 'won' THEN (odds_decimal - 1) * stake WHEN 'lost' THEN -stake ELSE 0 END AS DECIMAL(10,2))
         AS pnl
FROM g
