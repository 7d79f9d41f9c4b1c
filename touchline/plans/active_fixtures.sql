-- Fixtures neither postponed nor cancelled; upcoming after the cut-off.
SELECT match_id, league_id, home_team_id, away_team_id, kickoff, status,
       kickoff > TIMESTAMPTZ '2025-03-01 00:00:00+00' AS upcoming
FROM fixtures
WHERE status IS NULL OR lower(trim(status)) NOT IN ('postponed', 'cancelled')
