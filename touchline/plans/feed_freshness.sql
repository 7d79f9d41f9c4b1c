-- Newest fetch per sport key at the cut-off, its age in hours and whether it is within 6 hours.
WITH l AS (
  SELECT sport_key, max(fetched_at) AS last_fetched_at FROM odds_snapshots
  WHERE fetched_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00' GROUP BY sport_key)
SELECT sport_key, last_fetched_at,
       (epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00') - epoch_us(last_fetched_at)) / 3600000000.0 AS age_hours,
       (epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00') - epoch_us(last_fetched_at)) / 3600000000.0 < 6 AS fresh
FROM l
