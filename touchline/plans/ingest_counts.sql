-- Distinct feed events and flattened outcome rows of one load.
WITH b AS (SELECT s.*, unnest(s.bookmakers) AS bk FROM odds_snapshots s),
m AS (SELECT b.*, unnest(b.bk.markets) AS mk FROM b),
o AS (SELECT m.*, unnest(m.mk.outcomes) AS oc FROM m)
SELECT (SELECT count(*) FROM (SELECT DISTINCT event_id, sport_key, commence_time, home_team, away_team FROM o))
         AS matches_processed,
       (SELECT count(*) FROM o) AS odds_processed
