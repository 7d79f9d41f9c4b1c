SELECT f.match_id, l.name AS league, f.season, f.kickoff,
       h.name AS home_team, a.name AS away_team, f.home_score, f.away_score
FROM fixtures f
JOIN leagues l ON l.league_id = f.league_id
JOIN teams h ON h.team_id = f.home_team_id
JOIN teams a ON a.team_id = f.away_team_id
WHERE f.status = 'finished' AND f.home_score IS NOT NULL AND f.away_score IS NOT NULL
