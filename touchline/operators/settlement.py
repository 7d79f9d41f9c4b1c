"""Bet settlement: find settleable bets, grade them, attach closing line value.

Everything is a join or an aggregate over the ledger; there is no per-bet
lookup. Markets are a small dimension, broadcast after a row-count check;
fixtures and quotes are joined by key and left to the planner (and AQE's skew handling).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.constants import DEFAULT_AS_OF
from touchline.functions import grading
from touchline.operators.dimensions import broadcast_if_small

OUTCOMES = ("won", "lost", "void", "error")


def _as_of(as_of: _dt.datetime) -> F.Column:
    return F.lit(as_of).cast("timestamp")


def settleable_bets(ledger: DataFrame, fixtures: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pending bets whose fixture is finished and kicked off before ``as_of``.

    Scores are copied and may be null; bets on unknown fixtures are excluded.
    """
    done = (fixtures.filter((F.col("status") == "finished") & (F.col("kickoff") < _as_of(as_of)))
            .select("match_id", "home_score", "away_score"))
    pending = ledger.filter(F.col("status") == "pending")
    return pending.join(done, "match_id")


def closing_quotes(quotes: DataFrame) -> DataFrame:
    """Latest quote flagged closing per (match, market, lower-cased selection).

    Any bookmaker, known or not, and whatever its time relative to kick-off.
    Ties go to the smallest bookmaker_id, then the largest quote_id. The
    ``bitwise_not`` of the bookmaker id sorts it in reverse without overflow.
    """
    order = F.struct("fetched_at", F.bitwise_not("bookmaker_id"), "quote_id")
    return (quotes.filter(F.col("is_closing_line"))
            .withColumn("sel_key", F.lower("selection"))
            .groupBy("match_id", "market_id", "sel_key")
            .agg(F.max_by("odds_decimal", order).alias("closing_odds")))


def clv_expr(closing: F.Column, taken: F.Column) -> F.Column:
    """round(1/closing - 1/taken, 4) when both odds are positive, else null."""
    one = F.lit(1).cast("decimal(1,0)")
    diff = F.round(one / closing - one / taken, 4)
    return F.when((closing > 0) & (taken > 0), diff).cast("decimal(8,4)")


def closing_line_value(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """closing_odds and clv for every bet (null when no closing quote).

    Quotes are first semi-joined to the (match, market) pairs the ledger holds,
    so the closing-line aggregate covers the bets' markets only, however long
    the stored history grows.
    """
    bets = ledger.select("bet_id", "match_id", "market_id", "odds_decimal",
                         F.lower("selection").alias("sel_key"))
    wanted = bets.select("match_id", "market_id").distinct()
    closing = closing_quotes(quotes.join(wanted, ["match_id", "market_id"], "left_semi"))
    joined = bets.join(closing, ["match_id", "market_id", "sel_key"], "left")
    return joined.select(
        "bet_id", F.col("closing_odds").cast("decimal(8,4)").alias("closing_odds"),
        clv_expr(F.col("closing_odds"), F.col("odds_decimal")).alias("clv"))


def _with_market_kind(bets: DataFrame, markets: DataFrame) -> DataFrame:
    keys = broadcast_if_small(markets.select("market_id", F.col("key").alias("market_key")))
    return (bets.join(keys, "market_id", "left")
            .withColumn("market_known", F.col("market_key").isNotNull())
            .withColumn("kind", grading.market_kind(F.col("market_key"))))


def grade_rows(bets: DataFrame) -> DataFrame:
    """Add line, grade and pnl to bets carrying kind, scores, selection, odds and stake."""
    line = grading.line_for(F.col("kind"), F.col("selection"))
    g = grading.grade(F.col("kind"), F.col("selection"), F.col("home_score"), F.col("away_score"), F.col("line"))
    return (bets.withColumn("line", line)
            .withColumn("grade", g)
            .withColumn("new_pnl", grading.profit(F.col("grade"), F.col("odds_decimal"), F.col("stake"))))


def grade_bets(ledger: DataFrame, fixtures: DataFrame, markets: DataFrame) -> DataFrame:
    """Grade pending bets on finished fixtures with both scores and a known market."""
    done = (fixtures.filter((F.col("status") == "finished") & F.col("home_score").isNotNull()
                            & F.col("away_score").isNotNull())
            .select("match_id", "home_score", "away_score"))
    bets = ledger.filter(F.col("status") == "pending").join(done, "match_id")
    bets = _with_market_kind(bets, markets).filter(F.col("market_known"))
    graded = grade_rows(bets)
    return graded.select("bet_id", "grade", "line", F.col("new_pnl").alias("pnl"))


def _error_reason() -> F.Column:
    return (F.when(~F.col("fixture_known"), F.lit("missing_fixture"))
            .when(F.col("home_score").isNull() | F.col("away_score").isNull(), F.lit("missing_score"))
            .when(~F.col("market_known"), F.lit("unknown_market")))


def settlement_outcomes(ledger: DataFrame, fixtures: DataFrame, markets: DataFrame,
                        as_of: _dt.datetime = DEFAULT_AS_OF, all_fixtures: bool = True) -> DataFrame:
    """Settleable bets with their outcome (won, lost, void or error) and reason.

    Pending bets on fixtures that are not in ``fixtures`` are errors too, unless
    ``all_fixtures`` says that it holds only some of them.
    """
    lost = (ledger.filter(F.col("status") == "pending").join(fixtures.select("match_id"), "match_id", "left_anti")
            .withColumn("fixture_known", F.lit(False)))
    found = settleable_bets(ledger, fixtures, as_of).withColumn("fixture_known", F.lit(True))
    bets = found.unionByName(lost, allowMissingColumns=True) if all_fixtures else found
    bets = _with_market_kind(bets, markets)
    graded = grade_rows(bets).withColumn("error_reason", _error_reason())
    return graded.withColumn("outcome", F.when(F.col("error_reason").isNotNull(), F.lit("error"))
                             .otherwise(F.col("grade")))


def settlement_counts(spark: SparkSession, ledger: DataFrame, fixtures: DataFrame, markets: DataFrame,
                      as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Counts of won, lost, void and error among settleable bets, always four rows."""
    counts = (settlement_outcomes(ledger, fixtures, markets, as_of, all_fixtures=False)
              .groupBy("outcome").agg(F.count(F.lit(1)).alias("bets")))
    labels = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome STRING")
    return (F.broadcast(labels).join(counts, "outcome", "left")
            .select("outcome", F.coalesce("bets", F.lit(0)).cast("bigint").alias("bets")))


def settle_ledger(ledger: DataFrame, fixtures: DataFrame, markets: DataFrame, quotes: DataFrame,
                  as_of: _dt.datetime = DEFAULT_AS_OF, all_fixtures: bool = True) -> DataFrame:
    """The whole ledger after one settlement run, with every ledger column kept.

    Graded bets get status, pnl, settled_at = as_of, closing odds and CLV. A bet
    that cannot be graded (missing fixture, missing score or unknown market) stays pending with
    ``error_reason`` set and affects no other bet. Settled bets are no longer
    pending, so a rerun settles nothing twice.
    """
    outcomes = settlement_outcomes(ledger, fixtures, markets, as_of, all_fixtures).select(
        "bet_id", "outcome", F.col("new_pnl"), "error_reason")
    graded = ledger.join(outcomes.filter("error_reason is null").select("bet_id"), "bet_id", "left_semi")
    clv = closing_line_value(graded, quotes).select(
        "bet_id", F.col("closing_odds").alias("new_closing"), F.col("clv").alias("new_clv"))
    joined = ledger.join(outcomes, "bet_id", "left").join(clv, "bet_id", "left")
    settled = F.col("outcome").isin("won", "lost", "void")
    cols = []
    for c in ledger.columns:
        if c == "status":
            cols.append(F.when(settled, F.col("outcome")).otherwise(F.col("status")).alias("status"))
        elif c == "pnl":
            cols.append(F.when(settled, F.col("new_pnl")).otherwise(F.col("pnl")).cast("decimal(10,2)").alias("pnl"))
        elif c == "closing_odds":
            cols.append(F.when(settled, F.col("new_closing")).otherwise(F.col("closing_odds"))
                        .cast("decimal(8,4)").alias("closing_odds"))
        elif c == "clv":
            cols.append(F.when(settled, F.col("new_clv")).otherwise(F.col("clv")).cast("decimal(8,4)").alias("clv"))
        elif c == "settled_at":
            cols.append(F.when(settled, _as_of(as_of)).otherwise(F.col("settled_at")).alias("settled_at"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, "error_reason")


def settlement_audit(ledger: DataFrame, fixtures: DataFrame, markets: DataFrame) -> DataFrame:
    """Settled bets whose stored status or profit differs from what bookmakers' usual rules give.

    The ledger's own settlement counts a bet on the line as lost and ignores the
    sign of a handicap; this lists the bets where that made a difference. Bets
    on unknown markets or on matches without a final score are left out.
    """
    clean = lambda name: F.lower(F.trim(name))
    kinds = broadcast_if_small(markets.select("market_id", grading.market_kind(F.trim("key")).alias("kind")))
    done = (fixtures.filter("status = 'finished' and home_score is not null and away_score is not null")
            .select("match_id", "home_score", "away_score"))
    due = grading.grade_by_book_rules(F.col("kind"), clean("selection"), F.col("home_score"), F.col("away_score"))
    return (ledger.filter(clean("status").isin("won", "lost", "void")).join(kinds, "market_id").join(done, "match_id")
            .withColumn("due_status", due)
            .withColumn("due_pnl", grading.profit(F.col("due_status"), F.col("odds_decimal"), F.col("stake")))
            .filter((clean("status") != F.col("due_status")) | ~F.col("pnl").eqNullSafe(F.col("due_pnl")))
            .select("bet_id", "status", "due_status", "pnl", "due_pnl"))
