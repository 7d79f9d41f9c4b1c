WITH books AS (
    SELECT s.sport_key, s.fetched_at, unnest(s.bookmakers) AS book FROM odds_snapshots s
), quoting AS (
    SELECT sport_key, fetched_at, lower(book.key) AS book_key, book.title AS title
    FROM books
    WHERE len(list_filter(book.markets, lambda m: len(coalesce(m.outcomes, [])) > 0)) > 0
), new_leagues AS (
    SELECT DISTINCT 'league' AS kind, sport_key AS external_id,
           array_to_string(list_transform(string_split(replace(sport_key, '_', ' '), ' '),
                                          lambda w: upper(w[1]) || lower(w[2:])), ' ') AS name
    FROM quoting
    WHERE sport_key NOT IN (SELECT external_id FROM leagues WHERE external_id IS NOT NULL)
), titles AS (
    SELECT book_key, fetched_at, min(title) AS title FROM quoting GROUP BY book_key, fetched_at
), new_books AS (
    SELECT 'bookmaker' AS kind, book_key AS external_id, arg_max(title, fetched_at) AS name
    FROM titles
    WHERE book_key NOT IN (SELECT external_id FROM bookmakers WHERE external_id IS NOT NULL)
    GROUP BY book_key
)
SELECT * FROM new_leagues
UNION ALL
SELECT * FROM new_books
