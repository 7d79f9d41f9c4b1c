"""How good was the price of each bet: against the best one on offer then, and against the last before kick-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.grading import market_kind
from touchline.functions.outcomes import bet_line, bet_outcome, quote_outcome
from touchline.functions.text import name_key
from touchline.operators.dimensions import broadcast_if_small
from touchline.operators.settlement import clv_expr

# What a quote and a bet must share.
BET_ON = ["match_id", "kind", "outcome", "line"]


def market_kinds(markets: DataFrame) -> DataFrame:
    """Meaning of each market_id: result, totals or handicap; other markets are left out."""
    kinds = markets.select("market_id", market_kind(F.trim("key")).alias("kind")).filter("kind <> 'other'")
    return broadcast_if_small(kinds)


def match_sides(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """match_id, kickoff and the name keys ``home`` and ``away``, null for unknown teams."""
    names = teams.select("team_id", name_key(F.col("name")).alias("name"))
    side = lambda name: names.select(F.col("team_id").alias(f"{name}_team_id"), F.col("name").alias(name))
    return (fixtures.select("match_id", "kickoff", "home_team_id", "away_team_id")
            .join(side("home"), "home_team_id", "left").join(side("away"), "away_team_id", "left")
            .select("match_id", "kickoff", "home", "away"))


def read_bets(ledger: DataFrame, markets: DataFrame) -> DataFrame:
    """Every bet with ``kind``, ``outcome`` and ``line``, all null if its selection cannot be read."""
    text = name_key(F.col("selection"))
    read = (ledger.select("bet_id", "match_id", "market_id", "odds_decimal", "placed_at", text.alias("text"))
            .join(market_kinds(markets), "market_id", "left")
            .withColumn("outcome", bet_outcome(F.col("kind"), F.col("text"))))
    return read.select("bet_id", "match_id", "odds_decimal", "placed_at", "kind", "outcome",
                       F.when(F.col("outcome").isNotNull(), bet_line(F.col("kind"), F.col("text"))).alias("line"))


def read_quotes(quotes: DataFrame, fixtures: DataFrame, teams: DataFrame, markets: DataFrame) -> DataFrame:
    """Quotes with ``kind``, ``outcome``, ``line`` and their match's kick-off; those that cannot be read are left out.

    The quotes are dealt out by bookmaker as well as by match, since one match
    can hold a large share of them.
    """
    return (quotes.select("quote_id", "match_id", "bookmaker_id", "market_id", "selection", "point", "odds_decimal", "fetched_at")
            .join(market_kinds(markets), "market_id")
            .join(match_sides(fixtures, teams), "match_id", "left")
            .withColumn("outcome", quote_outcome(name_key(F.col("selection")), F.col("home"), F.col("away")))
            .filter("outcome is not null")
            .withColumn("line", F.when(F.col("kind") != "result", F.col("point") + 0.0)))


def offered_odds(bets: DataFrame, quotes: DataFrame) -> DataFrame:
    """bet_id and the highest among each bookmaker's latest price when the bet was placed.

    An as-of join without pairing bets and quotes: a bet is entered once per
    bookmaker that ever quoted its outcome, among that bookmaker's quotes in
    order of time, and takes the price before it.
    """
    books = quotes.select(*BET_ON, "bookmaker_id").distinct()
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"q.{c}")) for c in BET_ON]
    asked = (bets.alias("b").join(books.alias("q"), same)
             .select(*[F.col(f"q.{c}") for c in BET_ON], "q.bookmaker_id", F.col("b.placed_at").alias("at"), "b.bet_id"))
    entries = (quotes.select(*BET_ON, "bookmaker_id", F.col("fetched_at").alias("at"), "quote_id", "odds_decimal")
               .unionByName(asked, allowMissingColumns=True))
    # Quotes of the same moment come before the bet, the largest quote_id last.
    order = (Window.partitionBy(*BET_ON, "bookmaker_id").orderBy("at", F.col("bet_id").asc_nulls_first(), "quote_id")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = F.last(F.when(F.col("bet_id").isNull(), F.struct("odds_decimal")), ignorenulls=True).over(order)
    return (entries.withColumn("latest", latest["odds_decimal"]).filter("bet_id is not null")
            .groupBy("bet_id").agg(F.max("latest").alias("offered_odds")))


def last_prices(quotes: DataFrame) -> DataFrame:
    """Latest price up to kick-off of each outcome; ties go to the smallest bookmaker_id, then to the largest quote_id."""
    latest = F.struct("fetched_at", F.bitwise_not("bookmaker_id"), "quote_id")
    return (quotes.filter("fetched_at <= kickoff").groupBy(*BET_ON)
            .agg(F.max_by("odds_decimal", latest).alias("closing_odds")))


def review_prices(ledger: DataFrame, quotes: DataFrame, fixtures: DataFrame, teams: DataFrame,
                  markets: DataFrame) -> DataFrame:
    """One row per bet: outcome, line, offered_odds, closing_odds and clv.

    Ledger and quotes are read in one vocabulary (:mod:`touchline.functions.outcomes`),
    so a bet on ``Home`` finds the quotes that name the team. Only quotes of
    matches with bets are looked at.
    """
    bets = read_bets(ledger, markets)
    readable = bets.filter("outcome is not null")
    wanted = quotes.join(readable.select("match_id").distinct(), "match_id", "left_semi")
    priced = read_quotes(wanted, fixtures, teams, markets)
    closing = last_prices(priced)
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"c.{c}")) for c in BET_ON]
    return (bets.alias("b").join(closing.alias("c"), same, "left").join(offered_odds(readable, priced), "bet_id", "left")
            .select("bet_id", "b.outcome", "b.line", F.col("offered_odds").cast("decimal(8,4)").alias("offered_odds"),
                    F.col("closing_odds").cast("decimal(8,4)").alias("closing_odds"),
                    clv_expr(F.col("closing_odds"), F.col("odds_decimal")).alias("clv")))
