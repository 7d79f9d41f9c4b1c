"""Historical result files, landed as a table of lines.

Each ``source_file`` is one CSV file (``{csv_code}_{yyyy}-{yyyy}.csv``); line 1
is its header. Files name their columns in one of two ways, and may order them
freely or have more, so every file's columns are found by its own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import parse_result_date

# Column names per layout: date, home, away, home goals, away goals.
LAYOUTS = (
    ("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"),
    ("Date", "Home", "Away", "HG", "AG"),
)

NULL_TOKENS = ("", "NA", "-")


def fields(line: Column) -> Column:
    """Fields of a CSV line, split on commas outside double quotes, without those quotes and outer blanks."""
    parts = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    return F.transform(parts, lambda f: F.trim(F.regexp_replace(F.trim(f), r'^"([^"]*)"$', "$1")))


def result_columns(header: Column) -> Column:
    """Positions (from 1) of date, home, away, home goals and away goals in a header line; null if it has neither set."""
    names = fields(F.regexp_replace(header, "^\ufeff", ""))
    return F.coalesce(*[
        F.when(F.size(F.array_except(F.array(*map(F.lit, layout)), names)) == 0,
               F.array(*[F.array_position(names, c) for c in layout])) for layout in LAYOUTS])


def _goal(c: Column) -> Column:
    """Whole-number goals as int; empty, NA, - and anything else give null."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def _clean_text(c: Column, null_tokens: tuple[str, ...]) -> Column:
    t = F.trim(c)
    return F.when(~t.isin(*null_tokens), t)


def parse_lines(lines: DataFrame, text_null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Parse data lines of both layouts into string-typed rows.

    Columns: source_file, line_no, date_text, home_team, away_team,
    home_goals, away_goals. Lines lacking a home team, away team or date after
    trimming are dropped; files whose header has neither set of columns give
    nothing. ``text_null_tokens`` says which values of the date and team fields
    count as missing; goals that are not whole numbers are null.
    """
    headers = (lines.filter("line_no = 1").groupBy("source_file").agg(F.max("line").alias("header"))
               .select("source_file", result_columns(F.col("header")).alias("at")).filter("at is not null"))
    rows = (lines.filter("line_no > 1").join(headers, "source_file")
            .select("source_file", "line_no", "at", fields(F.col("line")).alias("f")))
    date, home, away, home_goals, away_goals = (F.get("f", F.col("at")[k].cast("int") - 1) for k in range(5))
    out = rows.select(
        "source_file", "line_no", _clean_text(date, text_null_tokens).alias("date_text"),
        _clean_text(home, text_null_tokens).alias("home_team"), _clean_text(away, text_null_tokens).alias("away_team"),
        _goal(home_goals).alias("home_goals"), _goal(away_goals).alias("away_goals"))
    return out.filter(F.col("date_text").isNotNull() & F.col("home_team").isNotNull()
                      & F.col("away_team").isNotNull())


def key_lines(parsed: DataFrame) -> DataFrame:
    """Attach kickoff (midnight UTC) and the match key, or mark the line rejected."""
    kickoff = parse_result_date(F.col("date_text"))
    key = F.concat_ws("_", F.date_format(kickoff, "yyyy-MM-dd"), F.col("home_team"), F.col("away_team"))
    return parsed.select(
        "*",
        kickoff.alias("kickoff"),
        F.when(kickoff.isNotNull(), key).alias("match_key"),
        kickoff.isNull().alias("rejected"))


def season_of_file(source_file: Column) -> Column:
    """``n0_2021-2022.csv`` -> ``2021-2022``."""
    s = F.regexp_extract(source_file, r"_(\d{4}-\d{4})\.csv$", 1)
    return F.when(s != "", s)


def csv_code_of_file(source_file: Column) -> Column:
    """The part of the file name before the first underscore."""
    return F.substring_index(source_file, "_", 1)
