WITH dup AS (
    SELECT 'leagues' AS table_name, league_id AS row_id FROM leagues
        WHERE league_id IN (SELECT league_id FROM leagues WHERE league_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
           OR external_id IN (SELECT external_id FROM leagues WHERE external_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'teams', team_id FROM teams
        WHERE team_id IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
           OR external_id IN (SELECT external_id FROM teams WHERE external_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'bookmakers', bookmaker_id FROM bookmakers
        WHERE bookmaker_id IN (SELECT bookmaker_id FROM bookmakers WHERE bookmaker_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
           OR external_id IN (SELECT external_id FROM bookmakers WHERE external_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'markets', market_id FROM markets
        WHERE market_id IN (SELECT market_id FROM markets WHERE market_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
           OR key IN (SELECT key FROM markets WHERE key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'fixtures', match_id FROM fixtures
        WHERE match_id IN (SELECT match_id FROM fixtures WHERE match_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
           OR external_id IN (SELECT external_id FROM fixtures WHERE external_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'odds_quotes', quote_id FROM odds_quotes
        WHERE quote_id IN (SELECT quote_id FROM odds_quotes WHERE quote_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'bet_ledger', bet_id FROM bet_ledger
        WHERE bet_id IN (SELECT bet_id FROM bet_ledger WHERE bet_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
), not_null AS (
    SELECT 'fixtures' AS table_name, match_id AS row_id FROM fixtures
        WHERE league_id IS NULL OR home_team_id IS NULL OR away_team_id IS NULL OR kickoff IS NULL
    UNION ALL
    SELECT 'odds_quotes', quote_id FROM odds_quotes
        WHERE match_id IS NULL OR bookmaker_id IS NULL OR market_id IS NULL OR selection IS NULL
           OR odds_decimal IS NULL
    UNION ALL
    SELECT 'bet_ledger', bet_id FROM bet_ledger
        WHERE match_id IS NULL OR market_id IS NULL OR selection IS NULL OR odds_decimal IS NULL OR stake IS NULL
), orphan AS (
    SELECT 'fixtures' AS table_name, match_id AS row_id FROM fixtures f
        WHERE (league_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM leagues l WHERE l.league_id = f.league_id))
           OR (home_team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = f.home_team_id))
           OR (away_team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = f.away_team_id))
    UNION ALL
    SELECT 'odds_quotes', quote_id FROM odds_quotes q
        WHERE (match_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fixtures f WHERE f.match_id = q.match_id))
           OR (bookmaker_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM bookmakers b WHERE b.bookmaker_id = q.bookmaker_id))
           OR (market_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM markets m WHERE m.market_id = q.market_id))
    UNION ALL
    SELECT 'bet_ledger', bet_id FROM bet_ledger b
        WHERE (match_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fixtures f WHERE f.match_id = b.match_id))
           OR (market_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM markets m WHERE m.market_id = b.market_id))
), too_long AS (
    SELECT 'odds_quotes' AS table_name, quote_id AS row_id FROM odds_quotes WHERE length(selection) > 100
    UNION ALL
    SELECT 'bet_ledger', bet_id FROM bet_ledger WHERE length(selection) > 100
)
SELECT DISTINCT table_name, row_id, 'duplicate_key' AS rule FROM dup
UNION
SELECT DISTINCT table_name, row_id, 'not_null' FROM not_null
UNION
SELECT DISTINCT table_name, row_id, 'orphan' FROM orphan
UNION
SELECT DISTINCT table_name, row_id, 'too_long' FROM too_long
