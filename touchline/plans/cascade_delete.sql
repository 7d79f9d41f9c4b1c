-- Row counts before and after removing cancelled fixtures with their quotes and bets.
WITH ids AS (SELECT DISTINCT match_id FROM fixtures WHERE status = 'cancelled')
SELECT 'fixtures' AS table_name, (SELECT count(*) FROM fixtures) AS rows_before,
       (SELECT count(*) FROM fixtures WHERE match_id IN (SELECT match_id FROM ids)) AS rows_deleted,
       (SELECT count(*) FROM fixtures WHERE match_id NOT IN (SELECT match_id FROM ids)) AS rows_after
UNION ALL
SELECT 'odds_quotes', (SELECT count(*) FROM odds_quotes),
       (SELECT count(*) FROM odds_quotes WHERE match_id IN (SELECT match_id FROM ids)),
       (SELECT count(*) FROM odds_quotes WHERE match_id IS NULL OR match_id NOT IN (SELECT match_id FROM ids))
UNION ALL
SELECT 'bet_ledger', (SELECT count(*) FROM bet_ledger),
       (SELECT count(*) FROM bet_ledger WHERE match_id IN (SELECT match_id FROM ids)),
       (SELECT count(*) FROM bet_ledger WHERE match_id IS NULL OR match_id NOT IN (SELECT match_id FROM ids))
