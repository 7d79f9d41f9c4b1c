-- Accepted result lines (team on each side, readable date, known layout) per
-- league by the file name's csv code, 0 for none, plus a total row.
WITH layouts AS (
    SELECT source_file,
           max(CASE trim(line)
                   WHEN 'Div,Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HTHG,HTAG' THEN 'main'
                   WHEN 'Country,League,Season,Date,Time,Home,Away,HG,AG,Res' THEN 'extra' END) AS layout
    FROM result_csv_lines
    WHERE line_no = 1
    GROUP BY source_file
), split AS (
    SELECT l.source_file, l.line_no, y.layout,
           list_transform(regexp_extract_all(l.line, '(?:^|,)("[^"]*"|[^,]*)', 1),
                          lambda f: CASE WHEN len(f) >= 2 AND f[1] = '"' AND f[len(f)] = '"'
                                         THEN substr(f, 2, len(f) - 2) ELSE f END) AS f
    FROM result_csv_lines l
    JOIN layouts y ON y.source_file = l.source_file
    WHERE l.line_no > 1 AND y.layout IS NOT NULL
), fields AS (
    SELECT source_file, line_no,
           CASE layout WHEN 'main' THEN f[2] ELSE f[4] END AS d,
           CASE layout WHEN 'main' THEN f[4] ELSE f[6] END AS h,
           CASE layout WHEN 'main' THEN f[5] ELSE f[7] END AS a,
           CASE layout WHEN 'main' THEN f[6] ELSE f[8] END AS hg,
           CASE layout WHEN 'main' THEN f[7] ELSE f[9] END AS ag
    FROM split
), cleaned AS (
    SELECT source_file, line_no,
           CASE WHEN trim(d) NOT IN ('', 'NA', '-') THEN trim(d) END AS date_text,
           CASE WHEN trim(h) NOT IN ('', 'NA', '-') THEN trim(h) END AS home_team,
           CASE WHEN trim(a) NOT IN ('', 'NA', '-') THEN trim(a) END AS away_team,
           CASE WHEN regexp_full_match(trim(hg), '[+-]?\d+') THEN TRY_CAST(trim(hg) AS INTEGER) END AS home_goals,
           CASE WHEN regexp_full_match(trim(ag), '[+-]?\d+') THEN TRY_CAST(trim(ag) AS INTEGER) END AS away_goals
    FROM fields
), parsed AS (
    SELECT * FROM cleaned
    WHERE date_text IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
), dated AS (
    SELECT source_file, line_no, home_team, away_team, home_goals, away_goals,
           coalesce(
               CASE WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{2}')
                    THEN try_strptime(date_text, '%d/%m/%y') END,
               CASE WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4,}')
                    THEN try_strptime(date_text, '%d/%m/%Y') END,
               CASE WHEN regexp_full_match(date_text, '\d{4,}-\d{1,2}-\d{1,2}')
                    THEN try_strptime(date_text, '%Y-%m-%d') END) AS kickoff
    FROM parsed
), ok AS (
    SELECT split_part(source_file, '_', 1) AS code FROM dated WHERE kickoff IS NOT NULL
), per_code AS (
    SELECT code, count(*) AS n FROM ok GROUP BY code
)
SELECT l.league_id, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS accepted_rows
FROM leagues l LEFT JOIN per_code p ON p.code = l.csv_code
GROUP BY l.league_id
UNION ALL
SELECT CAST(NULL AS BIGINT), count(*) FROM ok
