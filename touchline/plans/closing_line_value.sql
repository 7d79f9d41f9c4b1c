-- Latest flagged closing quote per bet (any bookmaker); ties: smallest bookmaker, then largest quote id.
WITH c AS (
  SELECT b.bet_id, q.odds_decimal AS closing_odds,
         row_number() OVER (PARTITION BY b.bet_id ORDER BY q.fetched_at DESC, q.bookmaker_id ASC, q.quote_id DESC) AS rn
  FROM bet_ledger b JOIN odds_quotes q
    ON q.match_id = b.match_id AND q.market_id = b.market_id AND lower(q.selection) = lower(b.selection)
   AND q.is_closing_line)
SELECT b.bet_id, CAST(c.closing_odds AS DECIMAL(8,4)) AS closing_odds,
       CASE WHEN c.closing_odds > 0 AND b.odds_decimal > 0
            THEN CAST(round(1 / CAST(c.closing_odds AS DECIMAL(18,9)) - 1 / CAST(b.odds_decimal AS DECIMAL(18,9)), 4)
                      AS DECIMAL(8,4)) END AS clv
FROM bet_ledger b LEFT JOIN c ON c.bet_id = b.bet_id AND c.rn = 1
