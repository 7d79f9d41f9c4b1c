"""Warehouse tables: declared schemas and a reader over a folder of Parquet tables.

A warehouse folder holds one Parquet dataset per table, named ``{table}.parquet``.
Every read goes through a declared schema so that a job never depends on
inference, and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.session import apply_defaults

OUTCOME = "STRUCT<name: STRING, price: DOUBLE, point: DOUBLE>"
FEED_MARKET = f"STRUCT<key: STRING, last_update: STRING, outcomes: ARRAY<{OUTCOME}>>"
FEED_BOOKMAKER = f"STRUCT<key: STRING, title: STRING, last_update: STRING, markets: ARRAY<{FEED_MARKET}>>"

SCHEMAS = {
    "leagues": (
        "league_id BIGINT, external_id STRING, name STRING, sport STRING, country STRING, "
        "is_active BOOLEAN, api_code STRING, xg_slug STRING, csv_code STRING, created_at TIMESTAMP"
    ),
    "teams": (
        "team_id BIGINT, external_id STRING, name STRING, short_name STRING, country STRING, "
        "created_at TIMESTAMP"
    ),
    "bookmakers": "bookmaker_id BIGINT, external_id STRING, name STRING, is_active BOOLEAN, created_at TIMESTAMP",
    "markets": "market_id BIGINT, key STRING, name STRING, description STRING, created_at TIMESTAMP",
    "fixtures": (
        "match_id BIGINT, external_id STRING, league_id BIGINT, home_team_id BIGINT, away_team_id BIGINT, "
        "kickoff TIMESTAMP, status STRING, home_score SMALLINT, away_score SMALLINT, "
        "home_xg DECIMAL(5,2), away_xg DECIMAL(5,2), season STRING, round STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "odds_snapshots": (
        "event_id STRING, snapshot_file STRING, fetched_at TIMESTAMP, received_at TIMESTAMP, "
        "sport_key STRING, commence_time STRING, home_team STRING, away_team STRING, "
        f"bookmakers ARRAY<{FEED_BOOKMAKER}>"
    ),
    "odds_quotes": (
        "quote_id BIGINT, match_id BIGINT, bookmaker_id BIGINT, market_id BIGINT, selection STRING, "
        "point DOUBLE, odds_decimal DECIMAL(8,4), odds_implied DECIMAL(6,4), stake_limit DECIMAL(12,2), "
        "is_closing_line BOOLEAN, fetched_at TIMESTAMP, raw_api_data STRING"
    ),
    "bet_ledger": (
        "bet_id BIGINT, match_id BIGINT, market_id BIGINT, selection STRING, odds_decimal DECIMAL(8,4), "
        "stake DECIMAL(10,2), pnl DECIMAL(10,2), kelly_fraction DECIMAL(4,2), expected_value DECIMAL(8,4), "
        "closing_odds DECIMAL(8,4), clv DECIMAL(8,4), model_name STRING, model_version STRING, "
        "status STRING, placed_at TIMESTAMP, settled_at TIMESTAMP, notes STRING"
    ),
    "result_csv_lines": "source_file STRING, line_no INT, line STRING",
    "api_responses": (
        "response_id BIGINT, endpoint STRING, competition STRING, season INT, fetched_at TIMESTAMP, "
        "http_status INT, body STRING"
    ),
    "odds_feed_files": "file_id BIGINT, file_name STRING, fetched_at TIMESTAMP, body STRING",
    "xg_pages": "page_id BIGINT, url STRING, league_slug STRING, season INT, fetched_at TIMESTAMP, html STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Warehouse:
    """Lazy accessor for the tables of one warehouse folder.

    Opening a warehouse applies the package's session settings (UTC session
    time zone, adaptive execution), which every job reading it relies on.
    """

    def __init__(self, spark: SparkSession, root: str):
        apply_defaults(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write a result table as Parquet to a new location and return the path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
