"""Jobs over the landed feeds. Each takes (spark, warehouse folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import board as board_ops
from touchline.operators import league_tables, warehouse_ops
from touchline.session import new_output_path
from touchline.sources import match_api, odds_feed, xg_pages
from touchline.sources import results_csv as rcsv
from touchline.sources.warehouse import Warehouse, write_table


def odds_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per quoted outcome of the odds feed."""
    return odds_feed.odds_flatten(Warehouse(spark, root).odds_snapshots)


def unique_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events named by quoting snapshots."""
    return odds_feed.unique_events(Warehouse(spark, root).odds_snapshots)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Feed events and outcome rows one odds load processes."""
    return odds_feed.ingest_counts(Warehouse(spark, root).odds_snapshots)


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each sport key's newest snapshot is still fresh."""
    return odds_feed.feed_freshness(Warehouse(spark, root).odds_snapshots)


def odds_board(spark: SparkSession, root: str) -> DataFrame:
    """Last-quote price board per feed event."""
    return board_ops.odds_board(Warehouse(spark, root).odds_snapshots)


def best_price_board(spark: SparkSession, root: str) -> DataFrame:
    """Best price per event and selection over bookmakers' latest quotes."""
    return board_ops.best_price_board(Warehouse(spark, root).odds_snapshots)


def results_csv_parse(spark: SparkSession, root: str) -> DataFrame:
    """Result-file lines of both layouts parsed into clean rows."""
    return rcsv.parse_lines(Warehouse(spark, root).result_csv_lines)


def results_keyed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Match key per parsed result line, or a rejection when its date is unreadable."""
    keyed = rcsv.key_lines(rcsv.parse_lines(Warehouse(spark, root).result_csv_lines))
    return keyed.select("source_file", "line_no", "kickoff", "match_key", "rejected")


def api_matches_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per match of the match API."""
    wh = Warehouse(spark, root)
    return match_api.api_matches_flatten(wh.api_responses, wh.leagues)


def standings_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Published league tables from the match API."""
    return match_api.standings_flatten(Warehouse(spark, root).api_responses).select(
        "competition", "season", "position", "team", "played", "won", "draw", "lost", "goals_for",
        "goals_against", "goal_difference", "points")


def standings_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Differences between published tables and tables computed from API results."""
    responses = Warehouse(spark, root).api_responses
    matches = match_api.latest_matches(match_api.api_match_rows(responses), match_api.MATCH_COLUMNS)
    return league_tables.standings_reconcile(match_api.standings_flatten(responses), matches)


def xg_matches(spark: SparkSession, root: str) -> DataFrame:
    """Played and live matches with goals and xG from the saved xG pages."""
    return xg_pages.xg_matches(Warehouse(spark, root).xg_pages).drop("is_result")


def xg_team_season(spark: SparkSession, root: str) -> DataFrame:
    """Goals against expected goals per team and season."""
    return league_tables.xg_team_season(xg_pages.xg_matches(Warehouse(spark, root).xg_pages))


def season_file_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which league-season result files are present, missing or unusable."""
    wh = Warehouse(spark, root)
    return warehouse_ops.season_file_coverage(wh.result_csv_lines, wh.leagues)


def backfill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted result rows per league and in total."""
    wh = Warehouse(spark, root)
    return warehouse_ops.backfill_counts(wh.result_csv_lines, wh.leagues)


def odds_files_land(spark: SparkSession, root: str) -> DataFrame:
    """Land the odds feed's raw JSON files as event snapshots. Writes these and the quarantined files and events."""
    base = new_output_path(spark, "odds_files_land", "")
    landed = odds_feed.land_files(Warehouse(spark, root).odds_feed_files)
    tables = {name: write_table(df, f"{base}{name}") for name, df in landed.items()}
    return spark.read.parquet(tables["snapshots"]).select(
        "event_id", "sport_key", "commence_time", "home_team", "away_team", "file_name", "fetched_at",
        F.size(F.coalesce("bookmakers", F.array())).cast("bigint").alias("bookmakers"),
        odds_feed.count_quotes(F.col("bookmakers")).alias("quotes"))
