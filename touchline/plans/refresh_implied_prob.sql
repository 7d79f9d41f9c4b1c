-- Stored implied probabilities that are stale or missing.
WITH q AS (
  SELECT quote_id, odds_decimal, odds_implied AS implied_old,
         CASE WHEN odds_decimal <> 0 THEN CAST(round(1 / CAST(odds_decimal AS DECIMAL(18,9)), 4) AS DECIMAL(6,4)) END
           AS implied_new
  FROM odds_quotes)
SELECT * FROM q WHERE implied_old IS DISTINCT FROM implied_new
