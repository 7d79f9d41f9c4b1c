WITH keyed AS (
    SELECT team_id, name, external_id, lower(trim(nfc_normalize(name))) AS k FROM teams
), shared AS (
    SELECT k, min(team_id) AS canonical_team_id FROM keyed GROUP BY k HAVING count(*) > 1
)
SELECT t.team_id, t.name, t.external_id, s.canonical_team_id, t.team_id = s.canonical_team_id AS canonical
FROM keyed t JOIN shared s ON t.k = s.k
