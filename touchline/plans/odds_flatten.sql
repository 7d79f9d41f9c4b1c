-- One row per outcome of every bookmaker and market of every snapshot row.
WITH b AS (SELECT s.*, unnest(s.bookmakers) AS bk FROM odds_snapshots s),
m AS (SELECT b.*, unnest(b.bk.markets) AS mk FROM b),
o AS (SELECT m.*, unnest(m.mk.outcomes) AS oc FROM m)
SELECT event_id, sport_key, commence_time, home_team, away_team, bk.key AS bookmaker,
       lower(bk.key) IN ('pinnacle', 'sbobet', 'betfair', 'circa', 'bookmaker') AS is_sharp,
       mk.key AS market, oc.name AS selection, oc.price AS odds_decimal, oc.point AS point, fetched_at
FROM o
