WITH expected AS (
    SELECT l.league_id, s.season_start,
           CASE WHEN l.csv_code IS NOT NULL
                THEN printf('%s_%d-%d.csv', l.csv_code, s.season_start, s.season_start + 1) END AS file_name
    FROM leagues l CROSS JOIN (VALUES (2021), (2022), (2023)) AS s(season_start)
), stats AS (
    SELECT source_file AS file_name,
           count(*) FILTER (WHERE line_no > 1 AND trim(replace(line, ',', '')) <> '') AS data_lines,
           bool_or(CASE WHEN line_no = 1 THEN trim(line) IN (
               'Div,Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HTHG,HTAG',
               'Country,League,Season,Date,Time,Home,Away,HG,AG,Res') END) AS header_ok
    FROM result_csv_lines
    GROUP BY source_file
)
SELECT e.league_id, CAST(e.season_start AS INTEGER) AS season_start, e.file_name,
       s.file_name IS NOT NULL AS present,
       coalesce(s.data_lines, 0) AS data_lines,
       coalesce(s.header_ok, false) AS usable
FROM expected e LEFT JOIN stats s ON s.file_name = e.file_name
