-- The last quote at or before kick-off per price key (selection case-insensitive, line null-safe).
WITH q AS (SELECT q.*, f.kickoff FROM odds_quotes q JOIN fixtures f ON f.match_id = q.match_id),
w AS (SELECT quote_id, match_id, bookmaker_id, market_id, lower(selection) AS s, point,
             row_number() OVER (PARTITION BY match_id, bookmaker_id, market_id, lower(selection), point
                                ORDER BY fetched_at DESC, quote_id DESC) AS rn
      FROM q WHERE fetched_at <= kickoff)
SELECT q.quote_id, COALESCE(w.rn = 1, false) AS is_closing
FROM q LEFT JOIN w ON w.quote_id = q.quote_id
