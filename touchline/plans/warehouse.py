"""Warehouse jobs: loads, merges, audits and odds-history statistics.

Jobs that change tables write their results to a fresh location under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import bookmakers, linking, market_stats
from touchline.operators import warehouse_ops as wops
from touchline.session import new_output_path
from touchline.sources import match_api, xg_pages
from touchline.sources.results_csv import parse_lines
from touchline.sources.warehouse import Warehouse, write_table


def ensure_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Leagues and bookmakers named by the odds feed that the warehouse lacks."""
    wh = Warehouse(spark, root)
    return wops.ensure_dimensions(wh.odds_snapshots, wh.leagues, wh.bookmakers)


def ensure_dimensions_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Result-file team names missing from the teams table, with proposed keys."""
    wh = Warehouse(spark, root)
    return wops.ensure_dimensions_by_name(wh.result_csv_lines, wh.teams)


def upsert_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Fixtures after inserting or updating the odds feed's events (written to a new location)."""
    wh = Warehouse(spark, root)
    out = wops.upsert_fixtures(wh.odds_snapshots, wh.fixtures, wh.leagues, wh.teams)
    base = new_output_path(spark, "upsert_fixtures", "")
    write_table(wh.leagues.unionByName(out["new_leagues"]), f"{base}leagues")
    write_table(wh.teams.unionByName(out["new_teams"]), f"{base}teams")
    write_table(out["rejects"], f"{base}rejects")
    path = write_table(out["fixtures"], f"{base}fixtures")
    return spark.read.parquet(path).select("external_id", "kickoff", "status", "home_score", "away_score")


def results_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Fixtures after loading the historical result files (written to a new location)."""
    wh = Warehouse(spark, root)
    out = wops.results_backfill(wh.result_csv_lines, wh.fixtures, wh.leagues, wh.teams)
    base = new_output_path(spark, "results_backfill", "")
    write_table(out["rejects"], f"{base}rejects")
    write_table(wh.teams.unionByName(out["new_teams"]), f"{base}teams")
    path = write_table(out["fixtures"], f"{base}fixtures")
    return spark.read.parquet(path).select("external_id", "kickoff", "status", "home_score", "away_score", "season")


def odds_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Odds history after landing every snapshot (written, partitioned by fetch month)."""
    wh = Warehouse(spark, root)
    out = wops.odds_feed_ingest(wh.odds_snapshots, wh.odds_quotes, wh.fixtures, wh.bookmakers, wh.markets)
    base = new_output_path(spark, "odds_feed_ingest", "")
    write_table(wh.bookmakers.unionByName(out["new_bookmakers"]), f"{base}bookmakers")
    write_table(out["rejects"], f"{base}rejects")
    # Rebalance by month before the month-partitioned write: each task then
    # writes one month's rows (adaptive execution splits a large month over
    # several tasks and merges small ones), sorted by match for Parquet
    # statistics, instead of one small file per month in every task.
    history = (out["history"].withColumn("fetch_month", F.trunc(F.to_date("fetched_at"), "month"))
               .hint("rebalance", "fetch_month")
               .sortWithinPartitions("fetch_month", "match_id"))
    path = write_table(history, f"{base}history", partition_by=("fetch_month",))
    return spark.read.parquet(path).select(*wops.HISTORY_KEY, "odds_decimal", "odds_implied", "is_closing_line")


def resolve_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Feed quotes with the stored fixture, bookmaker and market ids they resolve to."""
    wh = Warehouse(spark, root)
    return wops.resolve_quotes(wh.odds_snapshots, wh.fixtures, wh.bookmakers, wh.markets)


def feed_rejects_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed outcomes per sport key and reason, with events and fetch times."""
    wh = Warehouse(spark, root)
    return wops.feed_rejects_summary(wh.odds_snapshots, wh.fixtures, wh.bookmakers, wh.markets)


def resolve_quotes_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed quotes that cannot be tied to a fixture, bookmaker or market, with the reason."""
    wh = Warehouse(spark, root)
    return wops.resolve_quotes_rejects(wh.odds_snapshots, wh.fixtures, wh.bookmakers, wh.markets)


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every row breaking a key, not-null, reference or length rule."""
    wh = Warehouse(spark, root)
    names = ("leagues", "teams", "bookmakers", "markets", "fixtures", "odds_quotes", "bet_ledger")
    return wops.integrity_audit({n: wh.table(n) for n in names})


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete cancelled fixtures with their quotes and bets; report rows per table."""
    wh = Warehouse(spark, root)
    ids = wh.fixtures.filter(F.col("status") == "cancelled").select("match_id")
    pruned = wops.cascade_delete(spark, wh.fixtures, wh.odds_quotes, wh.bet_ledger, ids)
    base = new_output_path(spark, "cascade_delete", "")
    parts = []
    for name in ("fixtures", "odds_quotes", "bet_ledger"):
        path = write_table(pruned[name], f"{base}{name}")
        tagged = (wh.table(name).select(F.lit(1).alias("b"), F.lit(0).alias("a"))
                  .unionByName(spark.read.parquet(path).select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
        row = tagged.agg(F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_before"),
                         F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_after"))
        parts.append(row.select(F.lit(name).alias("table_name"), "rows_before",
                                (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refresh_implied_prob(spark: SparkSession, root: str) -> DataFrame:
    """Stored quotes with a stale or missing implied probability, and the new value."""
    return market_stats.refresh_implied_prob(Warehouse(spark, root).odds_quotes)


def sharp_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Stored quotes of sharp bookmakers."""
    wh = Warehouse(spark, root)
    return market_stats.sharp_quotes(wh.odds_quotes, wh.bookmakers)


def mark_closing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Closing-line flag per stored quote, recomputed from kick-off times."""
    wh = Warehouse(spark, root)
    return market_stats.mark_closing_lines(wh.odds_quotes, wh.fixtures)


def bookmaker_margin(spark: SparkSession, root: str) -> DataFrame:
    """Average overround per bookmaker and market."""
    wh = Warehouse(spark, root)
    return market_stats.bookmaker_margin(wh.odds_quotes, wh.bookmakers, wh.markets)


def odds_movement(spark: SparkSession, root: str) -> DataFrame:
    """Opening versus last pre-kick-off price per price key."""
    wh = Warehouse(spark, root)
    return market_stats.odds_movement(wh.odds_quotes, wh.fixtures)


def odds_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles per market and selection kind."""
    wh = Warehouse(spark, root)
    return market_stats.odds_price_quantiles(wh.odds_quotes, wh.markets)


def distinct_events_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct matches priced per bookmaker and month."""
    wh = Warehouse(spark, root)
    return market_stats.distinct_events_by_book(wh.odds_quotes, wh.bookmakers)


def arbitrage_scan(spark: SparkSession, root: str) -> DataFrame:
    """Moments when different bookmakers' best prices together guaranteed a profit, with the stake per outcome."""
    wh = Warehouse(spark, root)
    return bookmakers.arbitrages(wh.odds_quotes, wh.fixtures, wh.teams, wh.markets)


def bookmaker_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Bookmakers ranked by how well their last prices before kick-off predicted results."""
    wh = Warehouse(spark, root)
    return bookmakers.bookmaker_accuracy(wh.odds_quotes, wh.fixtures, wh.teams, wh.markets, wh.bookmakers)


def sharp_value_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stored quotes worth a bet by the sharp bookmakers' prices of that moment."""
    wh = Warehouse(spark, root)
    return bookmakers.sharp_value(wh.odds_quotes, wh.fixtures, wh.teams, wh.markets, wh.bookmakers)


def active_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Fixtures neither postponed nor cancelled."""
    return linking.active_fixtures(Warehouse(spark, root).fixtures)


def duplicate_teams(spark: SparkSession, root: str) -> DataFrame:
    """Teams stored more than once under different external ids."""
    return linking.duplicate_teams(Warehouse(spark, root).teams)


def duplicate_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Fixtures stored twice for the same teams and day."""
    return linking.duplicate_fixtures(Warehouse(spark, root).fixtures)


def enrich_matches(spark: SparkSession, root: str) -> DataFrame:
    """Scores, status and xG from the match API and xG feeds for stored fixtures."""
    wh = Warehouse(spark, root)
    api = match_api.api_matches_flatten(wh.api_responses, wh.leagues)
    return linking.enrich_matches(wh.fixtures, wh.teams, api, xg_pages.xg_matches(wh.xg_pages))


def feed_team_names(spark: SparkSession, root: str) -> DataFrame:
    """(feed, name) for every team name spelled by any feed."""
    wh = Warehouse(spark, root)
    snaps = wh.odds_snapshots
    parsed = parse_lines(wh.result_csv_lines)
    api = match_api.api_match_rows(wh.api_responses)
    table = match_api.standings_flatten(wh.api_responses)
    xg = xg_pages.xg_matches(wh.xg_pages)
    parts = [
        snaps.select(F.lit("odds").alias("feed"), F.col("home_team").alias("name")),
        snaps.select(F.lit("odds").alias("feed"), F.col("away_team").alias("name")),
        parsed.select(F.lit("results").alias("feed"), F.col("home_team").alias("name")),
        parsed.select(F.lit("results").alias("feed"), F.col("away_team").alias("name")),
        api.select(F.lit("match_api").alias("feed"), F.col("home_team").alias("name")),
        api.select(F.lit("match_api").alias("feed"), F.col("away_team").alias("name")),
        table.select(F.lit("match_api").alias("feed"), F.col("team").alias("name")),
        xg.select(F.lit("xg").alias("feed"), F.col("home_team").alias("name")),
        xg.select(F.lit("xg").alias("feed"), F.col("away_team").alias("name")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("name").isNotNull() & (F.trim("name") != "")).distinct()


def match_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Alias table mapping every feed spelling of a team to one warehouse team."""
    return linking.match_team_names(feed_team_names(spark, root), Warehouse(spark, root).teams)


def team_alias_review(spark: SparkSession, root: str) -> DataFrame:
    """Feed spellings matched only fuzzily or not at all, for review before backfills."""
    return match_team_names(spark, root).filter(F.col("method").isin("fuzzy", "unmatched"))


def merge_duplicate_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Merge matches stored twice; quotes and bets follow. Writes the merged tables and the table of moved ids."""
    wh = Warehouse(spark, root)
    base = new_output_path(spark, "merge_duplicate_fixtures", "")
    merged = linking.merge_duplicate_fixtures(wh.fixtures, wh.teams, wh.odds_quotes, wh.bet_ledger)
    tables = {name: spark.read.parquet(write_table(df, f"{base}{name}")) for name, df in merged.items()}
    count = lambda name, column, by="match_id": tables[name].groupBy(F.col(by).alias("match_id")).agg(F.count(F.lit(1)).alias(column))
    counts = ("copies", "quotes", "bets")
    return (tables["fixtures"].join(count("moved", "copies", "kept_id"), "match_id", "left")
            .join(count("odds_quotes", "quotes"), "match_id", "left").join(count("bet_ledger", "bets"), "match_id", "left")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in counts})
            .select("match_id", "copies", "status", "home_score", "away_score", "home_xg", "away_xg", "season", "quotes", "bets"))
