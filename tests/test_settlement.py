"""Settlement: the pinned single-match example plus grading edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchline.functions import grading
from touchline.operators import settlement

from .tables import bets_df, fixtures_df, markets_df, quotes_df

AS_OF = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
KICKOFF = AS_OF - dt.timedelta(days=1)


@pytest.fixture()
def world(spark):
    fixtures = fixtures_df(spark, [(1, "m1", KICKOFF, "finished", 2, 1)])
    markets = markets_df(spark, [(10, "h2h"), (11, "totals")])
    bets = bets_df(spark, [
        (100, 1, 10, "Home", "2.00", "100.00", "pending"),
        (101, 1, 10, "Away", "3.50", "50.00", "pending"),
        (102, 1, 11, "Over 2.5", "1.80", "75.00", "pending"),
    ])
    # The closing quote comes from an unknown bookmaker and after kick-off.
    quotes = quotes_df(spark, [(1, 1, 999, 10, "Home", "1.80", True, KICKOFF + dt.timedelta(hours=1))])
    return fixtures, markets, bets, quotes


def test_grades_and_profit(spark, world):
    fixtures, markets, bets, _ = world
    got = {r["bet_id"]: (r["grade"], r["pnl"]) for r in settlement.grade_bets(bets, fixtures, markets).collect()}
    assert got == {100: ("won", Decimal("100.00")), 101: ("lost", Decimal("-50.00")),
                   102: ("won", Decimal("60.00"))}


def test_closing_line_value(spark, world):
    _, _, bets, quotes = world
    got = {r["bet_id"]: r for r in settlement.closing_line_value(bets, quotes).collect()}
    assert got[100]["closing_odds"] == Decimal("1.8000")
    assert abs(float(got[100]["clv"]) - (1 / 1.8 - 1 / 2)) < 1e-4
    assert got[101]["clv"] is None


def test_counts(spark, world):
    fixtures, markets, bets, _ = world
    got = {r["outcome"]: r["bets"] for r in settlement.settlement_counts(spark, bets, fixtures, markets, AS_OF).collect()}
    assert got == {"won": 2, "lost": 1, "void": 0, "error": 0}


def test_rerun_settles_nothing_twice(spark, world):
    fixtures, markets, bets, quotes = world
    once = settlement.settle_ledger(bets, fixtures, markets, quotes, AS_OF).drop("error_reason")
    twice = settlement.settle_ledger(once, fixtures, markets, quotes, AS_OF).drop("error_reason")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_errors_stay_pending(spark):
    fixtures = fixtures_df(spark, [(1, "m1", KICKOFF, "finished", None, None), (2, "m2", KICKOFF, "finished", 1, 0)])
    markets = markets_df(spark, [(10, "h2h")])
    bets = bets_df(spark, [(1, 1, 10, "Home", "2.00", "10.00", "pending"),
                           (2, 2, 77, "Home", "2.00", "10.00", "pending"),
                           (3, 2, 10, "Home", "2.00", "10.00", "pending")])
    out = {r["bet_id"]: r for r in settlement.settle_ledger(bets, fixtures, markets, bets.limit(0).select(
        F.lit(1).cast("bigint").alias("quote_id"), "match_id", F.lit(1).cast("bigint").alias("bookmaker_id"),
        "market_id", "selection", "odds_decimal", F.lit(True).alias("is_closing_line"),
        F.current_timestamp().alias("fetched_at")), AS_OF).collect()}
    assert out[1]["status"] == "pending" and out[1]["error_reason"] == "missing_score"
    assert out[2]["status"] == "pending" and out[2]["error_reason"] == "unknown_market"
    assert out[3]["status"] == "won" and out[3]["error_reason"] is None


@pytest.mark.parametrize("kind,selection,home,away,expected", [
    ("result", "home", 2, 1, "won"), ("result", "AWAY", 2, 1, "lost"), ("result", "draw", 2, 1, "lost"),
    ("result", "X", 1, 1, "won"), ("result", "nobody", 1, 1, "void"),
    ("totals", "Over 2.5", 2, 1, "won"), ("totals", "Under 2.5", 2, 1, "lost"), ("totals", "Over 3.5", 2, 1, "lost"),
    ("totals", "Under 3.0", 2, 1, "lost"), ("totals", "over 2", 1, 1, "lost"), ("totals", "Yes", 1, 1, "void"),
    ("handicap", "Home -1.5", 1, 1, "won"), ("handicap", "Away +1", 2, 1, "lost"),
    ("other", "Yes", 1, 0, "void"),
])
def test_grade_cases(spark, kind, selection, home, away, expected):
    df = spark.createDataFrame([(kind, selection, home, away)], "kind STRING, s STRING, h INT, a INT")
    line = grading.line_for(F.col("kind"), F.col("s"))
    got = df.select(grading.grade(F.col("kind"), F.col("s"), F.col("h"), F.col("a"), line)).first()[0]
    assert got == expected


@pytest.mark.parametrize("selection,kind,expected", [
    ("Over 2.5", "totals", 2.5), ("Under 3.0", "totals", 3.0), ("Home -1.5", "handicap", 1.5),
    ("Over", "totals", 2.5), ("Home", "handicap", 0.0),
])
def test_line_extraction(spark, selection, kind, expected):
    df = spark.createDataFrame([(kind, selection)], "kind STRING, s STRING")
    assert df.select(grading.line_for(F.col("kind"), F.col("s"))).first()[0] == expected


def test_a_bet_without_fixture_is_an_error(spark):
    fixtures = fixtures_df(spark, [(2, "m2", KICKOFF, "finished", 1, 0)])
    markets = markets_df(spark, [(10, "h2h")])
    bets = bets_df(spark, [(1, 99, 10, "Home", "2.00", "10.00", "pending"), (2, 99, 10, "Home", "2.00", "10.00", "won")])
    out = {r["bet_id"]: r for r in settlement.settle_ledger(bets, fixtures, markets, quotes_df(spark, []), AS_OF).collect()}
    assert (out[1]["status"], out[1]["error_reason"]) == ("pending", "missing_fixture")
    assert (out[2]["status"], out[2]["error_reason"]) == ("won", None)
