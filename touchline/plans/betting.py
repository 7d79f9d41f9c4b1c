"""Settlement and reporting jobs over the bet ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import backtest, price_review, reports, settlement
from touchline.session import new_output_path
from touchline.sources.warehouse import Warehouse, write_table


def settleable_bets(spark: SparkSession, root: str) -> DataFrame:
    """Pending bets whose match finished before the cut-off."""
    wh = Warehouse(spark, root)
    return settlement.settleable_bets(wh.bet_ledger, wh.fixtures).select(
        "bet_id", "match_id", "market_id", "selection", "home_score", "away_score")


def grade_bets(spark: SparkSession, root: str) -> DataFrame:
    """Grade, line and profit of each gradable pending bet."""
    wh = Warehouse(spark, root)
    return settlement.grade_bets(wh.bet_ledger, wh.fixtures, wh.markets)


def closing_line_value(spark: SparkSession, root: str) -> DataFrame:
    """Closing odds and closing line value of every bet."""
    wh = Warehouse(spark, root)
    return settlement.closing_line_value(wh.bet_ledger, wh.odds_quotes)


def bet_price_review(spark: SparkSession, root: str) -> DataFrame:
    """Each bet's price against the best one on offer when it was placed and against the last before kick-off."""
    wh = Warehouse(spark, root)
    return price_review.review_prices(wh.bet_ledger, wh.odds_quotes, wh.fixtures, wh.teams, wh.markets)


def settlement_counts(spark: SparkSession, root: str) -> DataFrame:
    """Won, lost, void and error counts of one settlement run."""
    wh = Warehouse(spark, root)
    return settlement.settlement_counts(spark, wh.bet_ledger, wh.fixtures, wh.markets)


def bet_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Settle the ledger and write it to a new location; returns the settled ledger."""
    wh = Warehouse(spark, root)
    settled = settlement.settle_ledger(wh.bet_ledger, wh.fixtures, wh.markets, wh.odds_quotes)
    path = write_table(settled, new_output_path(spark, "bet_settlement", "bet_ledger"))
    return spark.read.parquet(path).select("bet_id", "status", "pnl", "closing_odds", "clv", "settled_at",
                                           "error_reason")


def performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Betting performance over the last 30 days."""
    return reports.performance_report(Warehouse(spark, root).bet_ledger)


def pnl_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Profit by month and market with subtotals and a grand total."""
    wh = Warehouse(spark, root)
    return reports.pnl_rollup(wh.bet_ledger, wh.markets)


def clv_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Closing line value and profit by model version and market."""
    wh = Warehouse(spark, root)
    return reports.clv_by_model(wh.bet_ledger, wh.markets)


def alert_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Notification texts for settled bets and the weekly report."""
    wh = Warehouse(spark, root)
    return reports.alert_outbox(spark, wh.bet_ledger, wh.fixtures, wh.teams)


def settlement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Settled bets that bookmakers' usual rules would have settled differently."""
    wh = Warehouse(spark, root)
    return settlement.settlement_audit(wh.bet_ledger, wh.fixtures, wh.markets)


def strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Replay the betting strategy over all finished matches. Writes the bets and their yield per month."""
    wh = Warehouse(spark, root)
    base = new_output_path(spark, "strategy_backtest", "")
    bets = spark.read.parquet(write_table(
        backtest.strategy_backtest(wh.fixtures, wh.teams, wh.markets, wh.odds_quotes), f"{base}bets"))
    write_table(backtest.monthly_yield(bets), f"{base}months")
    return bets.select("match_id", "selection", "odds", "won", "probability", "expected_value", "stake", "pnl")
