-- Pending bets on fixtures finished before the cut-off.
SELECT b.bet_id, b.match_id, b.market_id, b.selection, f.home_score, f.away_score
FROM bet_ledger b JOIN fixtures f ON f.match_id = b.match_id
WHERE b.status = 'pending' AND f.status = 'finished' AND f.kickoff < TIMESTAMPTZ '2025-03-01 00:00:00+00'
