"""What bookmakers' prices say about each other: arbitrages, whose prices predict best, and prices beyond the sharp ones.

Quotes are read by what they are on (H, D, A, Over, Under). One match can hold a
large share of all quotes, so every step deals them out by price set or by hour
as well, never by match alone.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.constants import MIN_EV, MIN_ODDS, SHARP_BOOKMAKERS
from touchline.functions.outcomes import quote_outcome
from touchline.functions.pricing import expected_value
from touchline.functions.ranking import global_row_number
from touchline.functions.text import name_key
from touchline.operators.dimensions import broadcast_if_small
from touchline.operators.price_review import match_sides

# Outcomes of which exactly one happens, by market key.
OUTCOMES = {"h2h": ("H", "D", "A"), "totals": ("Over", "Under"), "spreads": ("H", "A")}

# Quotes that one fair price can be about.
LINE = ["match_id", "market", "point"]


def _market_names(markets: DataFrame, *keys: str) -> DataFrame:
    return broadcast_if_small(markets.select("market_id", F.col("key").alias("market")).filter(F.col("market").isin(*keys)))


def _with_outcome(quotes: DataFrame, sides: DataFrame) -> DataFrame:
    """Quotes of matches in ``sides`` with ``outcome``; selections that are no outcome of their market are left out."""
    read = (quotes.join(sides, "match_id")
            .withColumn("outcome", quote_outcome(name_key(F.col("selection")), F.col("home"), F.col("away"))))
    fits = [(F.col("market") == market) & F.col("outcome").isin(*outcomes) for market, outcomes in OUTCOMES.items()]
    return read.filter(reduce(Column.__or__, fits)).drop("home", "away", "selection")


def _total(parts: list[Column]) -> Column:
    return reduce(add, parts)


def _inverse(odds: Column) -> Column:
    return F.lit(1.0) / odds.cast("double")


def arbitrages(quotes: DataFrame, fixtures: DataFrame, teams: DataFrame, markets: DataFrame) -> DataFrame:
    """Moments when the best prices on all outcomes together cost less than they pay, one row per outcome.

    ``stake_share`` is the part of the money to put on the outcome, so that each
    result pays the same, ``profit_pct`` the certain profit. A handicap is named by
    the home side's. Only the best price per selection and moment is joined to
    the match, which leaves a fraction of the quotes.
    """
    best = (quotes.filter("odds_decimal > 1").join(_market_names(markets, *OUTCOMES), "market_id")
            .groupBy("match_id", "market", "selection", "point", "fetched_at")
            .agg(F.max(F.struct("odds_decimal", F.bitwise_not("bookmaker_id").alias("book"))).alias("best")))
    known = match_sides(fixtures, teams).filter("home is not null and away is not null").drop("kickoff")
    # Adding 0 turns a line of -0 into 0.
    line = (F.when(F.col("market") == "totals", F.col("point"))
            .when(F.col("market") == "spreads", F.when(F.col("outcome") == "H", F.col("point")).otherwise(-F.col("point"))) + 0.0)
    book = ["match_id", "market", "line", "fetched_at"]
    priced = (_with_outcome(best, known).withColumn("line", line)
              .filter("market = 'h2h' or line is not null").repartition(*book))
    names = ["H", "D", "A", "Over", "Under"]
    sets = priced.groupBy(*book).agg(*[F.max(F.when(F.col("outcome") == o, F.col("best"))).alias(o) for o in names])
    inverse = {o: _inverse(F.col(f"{o}.odds_decimal")) for o in names}
    # The sum is null, and the set left out, if an outcome has no price.
    cost = reduce(lambda rest, m: F.when(F.col("market") == m, _total([inverse[o] for o in OUTCOMES[m]])).otherwise(rest),
                  OUTCOMES, F.lit(None).cast("double"))
    rows = F.array(*[F.struct(F.lit(o).alias("selection"), F.col(o).alias("best")) for o in names])
    return (sets.withColumn("cost", cost).filter("cost < 1")
            .select(*book, "cost", F.inline(F.filter(rows, lambda r: r["best"].isNotNull())))
            .select(*book, "selection", F.col("best.odds_decimal").alias("odds"),
                    F.bitwise_not("best.book").alias("bookmaker_id"),
                    (_inverse(F.col("best.odds_decimal")) / F.col("cost")).alias("stake_share"),
                    (F.lit(100.0) * (F.lit(1.0) / F.col("cost") - 1)).alias("profit_pct")))


def _price_sets(quotes: DataFrame, keys: list[str], outcomes: tuple[str, ...]) -> DataFrame:
    """One row per ``keys`` with the odds of each outcome, null if not quoted; the larger quote_id counts."""
    return quotes.groupBy(*keys).agg(*[
        F.max_by("odds_decimal", F.when(F.col("outcome") == o, F.col("quote_id"))).alias(o) for o in outcomes])


def bookmaker_accuracy(quotes: DataFrame, fixtures: DataFrame, teams: DataFrame, markets: DataFrame,
                       bookmakers: DataFrame) -> DataFrame:
    """Bookmakers ranked by the log loss of their last complete result prices up to kick-off, with the Brier score.

    Probabilities are freed of the margin. Losses are summed as decimals, so that
    bookmakers with equal prices tie whatever the order of the rows.
    """
    scores = fixtures.filter("status = 'finished' and home_score is not null and away_score is not null")
    result = F.when(F.col("home_score") > F.col("away_score"), "H").when(F.col("home_score") < F.col("away_score"), "A").otherwise("D")
    sides = (match_sides(scores, teams).filter("home is not null and away is not null")
             .join(scores.select("match_id", result.alias("result")), "match_id"))
    prices = quotes.filter("odds_decimal > 1").join(_market_names(markets, "h2h"), "market_id").select(
        "quote_id", "match_id", "market", "bookmaker_id", "selection", "odds_decimal", "fetched_at")
    moment = ["match_id", "bookmaker_id", "fetched_at", "result"]
    sets = _price_sets(_with_outcome(prices, sides).filter("fetched_at <= kickoff").repartition(*moment), moment, OUTCOMES["h2h"])
    last = (sets.dropna(subset=list(OUTCOMES["h2h"])).groupBy("match_id", "bookmaker_id", "result")
            .agg(F.max_by(F.struct(*OUTCOMES["h2h"]), "fetched_at").alias("odds")))
    inverse = {o: _inverse(F.col(f"odds.{o}")) for o in OUTCOMES["h2h"]}
    share = {o: inverse[o] / _total(list(inverse.values())) for o in inverse}
    hit = {o: (F.col("result") == o).cast("double") for o in share}
    exact = lambda loss: F.sum(loss.cast("decimal(28,15)")).cast("double") / F.count(F.lit(1))
    ranked = last.groupBy("bookmaker_id").agg(
        F.count(F.lit(1)).alias("matches"),
        exact(-F.log(_total([share[o] * hit[o] for o in share]))).alias("log_loss"),
        exact(_total([(share[o] - hit[o]) * (share[o] - hit[o]) for o in share])).alias("brier"))
    names = broadcast_if_small(bookmakers.select("bookmaker_id", F.col("external_id").alias("bookmaker")))
    return (global_row_number(ranked, [F.col("log_loss"), F.col("bookmaker_id")]).join(names, "bookmaker_id", "left")
            .select("bookmaker_id", "bookmaker", "matches", "log_loss", "brier", F.col("rank").cast("int").alias("rank")))


def _sharp_probabilities(sharp: DataFrame) -> DataFrame:
    """Complete price sets of sharp bookmakers with ``fair``, the probability of each outcome."""
    names = [*OUTCOMES["h2h"], *OUTCOMES["totals"]]
    sets = _price_sets(sharp, [*LINE, "bookmaker_id", "fetched_at", "hour"], tuple(names))
    inverse = {o: _inverse(F.col(o)) for o in names}
    total = F.when(F.col("market") == "h2h", _total([inverse[o] for o in OUTCOMES["h2h"]])).otherwise(
        _total([inverse[o] for o in OUTCOMES["totals"]]))
    fair = F.create_map(*[part for o in names for part in (F.lit(o), inverse[o] / F.col("total"))])
    return (sets.withColumn("total", total).filter("total is not null")
            .select(*LINE, "bookmaker_id", "fetched_at", "hour", fair.alias("fair")))


def sharp_value(quotes: DataFrame, fixtures: DataFrame, teams: DataFrame, markets: DataFrame, bookmakers: DataFrame,
                sharp: tuple[str, ...] = SHARP_BOOKMAKERS, min_odds: float = MIN_ODDS, min_ev: float = MIN_EV) -> DataFrame:
    """Other bookmakers' quotes that are worth a bet by the latest sharp prices on the same line.

    An as-of join that pairs nothing: quotes and sharp price sets are put in order of
    time, and each quote takes the set before it. This is done hour by hour, so
    that no task holds a whole match; an hour starts from the last set of the hours before.
    """
    names = _market_names(markets, "h2h", "totals")
    books = broadcast_if_small(bookmakers.filter(F.lower("external_id").isin(*sharp)).select("bookmaker_id", F.lit(True).alias("sharp")).distinct())
    hour = F.floor(F.unix_seconds("fetched_at") / 3600)
    prices = (quotes.filter("odds_decimal > 1").join(names, "market_id").join(books, "bookmaker_id", "left")
              .select("quote_id", *LINE, "bookmaker_id", "selection", "odds_decimal", "fetched_at", "sharp", hour.alias("hour")))
    judged = prices.filter(F.col("sharp").isNull() & (F.col("odds_decimal") >= min_odds))
    sides = match_sides(fixtures, teams)
    read = lambda part: _with_outcome(part, sides).filter("fetched_at <= kickoff")
    sets = _sharp_probabilities(read(prices.filter("sharp")).repartition(*LINE, "bookmaker_id", "fetched_at", "hour"))

    last_of_hour = sets.groupBy(*LINE, "hour").agg(
        F.max_by("fair", F.struct("fetched_at", F.bitwise_not("bookmaker_id"))).alias("fair"))
    hours = judged.select(*LINE, "hour").distinct().withColumn("asked", F.lit(True))
    before = Window.partitionBy(*LINE).orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    carried = (hours.unionByName(last_of_hour, allowMissingColumns=True)
               .withColumn("fair", F.last("fair", ignorenulls=True).over(before))
               .filter("asked and fair is not null").drop("asked"))

    entries = (read(judged).select("quote_id", *LINE, "hour", "bookmaker_id", "fetched_at", "outcome", "odds_decimal")
               .unionByName(sets, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
               .repartition(*LINE, "hour"))
    # Carried sets have no time and come first; sets of a moment come before its quotes, the smallest bookmaker_id last.
    order = (Window.partitionBy(*LINE, "hour")
             .orderBy(F.col("fetched_at").asc_nulls_first(), F.col("quote_id").isNotNull(), F.col("bookmaker_id").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fair = F.last("fair", ignorenulls=True).over(order)
    return (entries.withColumn("latest", fair).filter("quote_id is not null")
            .withColumn("fair_probability", F.col("latest")[F.col("outcome")])
            .withColumn("expected_value", expected_value(F.col("fair_probability"), F.col("odds_decimal").cast("double")))
            .filter(F.col("expected_value") >= min_ev)
            .select("quote_id", "match_id", "market", F.col("outcome").alias("selection"), "point", "bookmaker_id",
                    "fetched_at", F.col("odds_decimal").alias("odds"), "fair_probability", "expected_value"))
