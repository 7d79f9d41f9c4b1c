"""Placing bets: turn value bets into pending ledger rows, once each."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.constants import DEFAULT_AS_OF
from touchline.session import new_output_path
from touchline.sources.warehouse import write_table
from touchline.operators.dimensions import broadcast_if_small

# Ledger market keys of the pricing markets.
PRICING_MARKET_KEYS = {"1X2": "h2h", "Over/Under 2.5": "totals"}


def new_bets(value_bets: DataFrame, ledger: DataFrame, markets: DataFrame, bankroll: float = 1000.0) -> DataFrame:
    """Pending rows for value bets not yet in the ledger.

    Stake is bankroll times the Kelly fraction rounded half up to cents; bets
    with no positive stake are skipped. A bet already in the ledger, by
    (match_id, market key, selection ignoring case), is not placed again.
    """
    market_key = F.lit(None).cast("string")
    for label, key in PRICING_MARKET_KEYS.items():
        market_key = F.when(F.col("market") == label, F.lit(key)).otherwise(market_key)
    candidates = value_bets.select(
        "match_id", market_key.alias("market"), "selection",
        F.round(F.col("odds"), 4).cast("decimal(8,4)").alias("odds_decimal"),
        F.round(F.lit(float(bankroll)) * F.col("kelly_fraction"), 2).cast("decimal(10,2)").alias("stake"),
        F.round(F.col("expected_value"), 4).cast("decimal(8,4)").alias("expected_value"),
        F.lit("pending").alias("status"),
        F.col("kelly_fraction"))
    market_keys = broadcast_if_small(markets.select("market_id", F.lower("key").alias("market")))
    placed = (ledger.join(market_keys, "market_id")
              .select("match_id", "market", F.lower("selection").alias("sel_key")).distinct())
    fresh = (candidates.filter(F.col("stake") > 0)
             .withColumn("sel_key", F.lower("selection"))
             .join(placed, ["match_id", "market", "sel_key"], "left_anti")
             .drop("sel_key"))
    return fresh


def ledger_rows(bets: DataFrame, markets: DataFrame, model_name: str, model_version: str,
                placed_at: _dt.datetime) -> DataFrame:
    """Full ledger rows for new bets; bet_id is a stable hash of the bet's key."""
    keys = markets.groupBy(F.lower("key").alias("market")).agg(F.min("market_id").alias("market_id"))
    return bets.join(broadcast_if_small(keys), "market").select(
        F.xxhash64("match_id", "market", F.lower("selection")).alias("bet_id"),
        "match_id", "market_id", "selection", "odds_decimal", "stake",
        F.lit(None).cast("decimal(10,2)").alias("pnl"),
        F.col("kelly_fraction").cast("decimal(4,2)").alias("kelly_fraction"),
        "expected_value",
        F.lit(None).cast("decimal(8,4)").alias("closing_odds"),
        F.lit(None).cast("decimal(8,4)").alias("clv"),
        F.lit(model_name).alias("model_name"), F.lit(model_version).alias("model_version"),
        "status", F.lit(placed_at).cast("timestamp").alias("placed_at"),
        F.lit(None).cast("timestamp").alias("settled_at"), F.lit(None).cast("string").alias("notes"))


def record_bets(spark: SparkSession, value_bets: DataFrame, ledger: DataFrame, markets: DataFrame,
                bankroll: float = 1000.0, model_name: str = "value_scan", model_version: str = "v1",
                placed_at: _dt.datetime = DEFAULT_AS_OF, out_path: str | None = None) -> DataFrame:
    """Append new value bets to the ledger and return the rows added.

    The appended ledger is written to a new location (never over the ledger
    being read); the rows returned are read back from it.
    """
    fresh = new_bets(value_bets, ledger, markets, bankroll)
    rows = ledger_rows(fresh, markets, model_name, model_version, placed_at)
    path = out_path or new_output_path(spark, "record_bets", "bet_ledger")
    write_table(ledger.unionByName(rows), path)
    written = spark.read.parquet(path)
    added = written.join(rows.select("bet_id"), "bet_id", "left_semi")
    keys = broadcast_if_small(markets.select("market_id", F.lower("key").alias("market")))
    return added.join(keys, "market_id").select(
        "match_id", "market", "selection", "odds_decimal", "stake", "expected_value", "status")
