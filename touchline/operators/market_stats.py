"""Statistics over the stored odds history (``odds_quotes``).

The history is the largest table and one fixture can hold a large share of
it, so every statistic here is an aggregate (pre-aggregated on the map side)
or a window keyed by the full price key (match, bookmaker, market, selection,
line), never by match alone. Bookmakers and markets are small dimensions,
broadcast after a row-count check (:mod:`touchline.operators.dimensions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.constants import SHARP_BOOKMAKERS
from touchline.functions.pricing import stored_implied_prob
from touchline.operators.dimensions import broadcast_if_small

PRICE_KEY = ["match_id", "bookmaker_id", "market_id", "selection", "point"]


def _bookmaker_keys(bookmakers: DataFrame) -> DataFrame:
    return broadcast_if_small(bookmakers.select("bookmaker_id", F.col("external_id").alias("bookmaker")))


def _market_keys(markets: DataFrame) -> DataFrame:
    return broadcast_if_small(markets.select("market_id", F.col("key").alias("market")))


def sharp_quotes(quotes: DataFrame, bookmakers: DataFrame, sharp: tuple[str, ...] = SHARP_BOOKMAKERS) -> DataFrame:
    """Quotes of sharp bookmakers with implied probability round(1/odds, 4)."""
    books = bookmakers.filter(F.lower("external_id").isin(*sharp))
    return quotes.join(_bookmaker_keys(books), "bookmaker_id").select(
        "quote_id", "match_id", "bookmaker", "market_id", "selection", "point", "odds_decimal",
        stored_implied_prob(F.col("odds_decimal")).alias("implied_prob"), "fetched_at")


def refresh_implied_prob(quotes: DataFrame) -> DataFrame:
    """Quotes whose stored implied probability is stale or missing, with the new value."""
    new = stored_implied_prob(F.col("odds_decimal"))
    return (quotes.select("quote_id", "odds_decimal", F.col("odds_implied").alias("implied_old"),
                          new.alias("implied_new"))
            .filter(~F.col("implied_old").eqNullSafe(F.col("implied_new"))))


def bookmaker_margin(quotes: DataFrame, bookmakers: DataFrame, markets: DataFrame) -> DataFrame:
    """Average overround per bookmaker and market over complete price sets.

    A price set is all quotes of one (match, bookmaker, market, line, fetch).
    h2h sets need three distinct selections, totals and spreads two; sets with
    any odds at most 1 are skipped. Sets are tiny, so they are read off the sorted
    quotes; tables of all sets and their selections would take several times the memory.
    """
    needed = F.when(F.col("market") == "h2h", 3).when(F.col("market").isin("totals", "spreads"), 2)
    priced = broadcast_if_small(markets.select("market_id", F.col("key").alias("market")).filter(needed.isNotNull()))
    price_set = Window.partitionBy("match_id", "bookmaker_id", "market_id", "market", "point", "fetched_at").orderBy("selection")
    whole = price_set.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    complete = (quotes.join(priced, "market_id")
                .select("bookmaker_id", "market", "odds_decimal",
                        F.row_number().over(price_set).alias("place"),
                        F.size(F.collect_set("selection").over(whole)).alias("n_sel"),
                        F.min("odds_decimal").over(whole).alias("min_odds"))
                .filter((F.col("n_sel") == needed) & (F.col("min_odds") > 1)))
    sets = F.count_if(F.col("place") == 1)
    inverse = F.lit(1.0) / F.col("odds_decimal").cast("double")
    return (complete.join(_bookmaker_keys(bookmakers), "bookmaker_id", "left")
            .groupBy("bookmaker", "market")
            .agg(sets.alias("sets"), (F.sum(inverse) / sets - 1).alias("avg_overround")))


def _with_kickoff(quotes: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Quotes with their fixture's kick-off, dealt out by the full price key.

    The join deals quotes out by match, and later steps would reuse that and
    leave a match with a tenth of all quotes to one task.
    """
    return (quotes.join(fixtures.select("match_id", "kickoff"), "match_id")
            .withColumn("sel_key", F.lower("selection"))
            .repartition("match_id", "bookmaker_id", "market_id", "sel_key", "point"))


def odds_movement(quotes: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Opening and last pre-kick-off price per price key, and the move in percent."""
    pre = _with_kickoff(quotes, fixtures).filter(F.col("fetched_at") <= F.col("kickoff"))
    grouped = pre.groupBy("sel_key", *PRICE_KEY).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min_by("odds_decimal", F.struct("fetched_at", F.bitwise_not("quote_id"))).alias("opening_odds"),
        F.max_by("odds_decimal", F.struct("fetched_at", "quote_id")).alias("closing_odds"))
    move = F.try_divide(F.col("closing_odds").cast("double"), F.col("opening_odds").cast("double"))
    return grouped.select(*PRICE_KEY, "quotes", "opening_odds", "closing_odds",
                          (F.lit(100.0) * (move - 1)).alias("move_pct"))


def mark_closing_lines(quotes: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Flag the last quote at or before kick-off of each price key (selection
    compared case-insensitively, line null-safe); ties go to the larger quote_id.
    Stored flags are ignored."""
    q = _with_kickoff(quotes, fixtures)
    w = Window.partitionBy("match_id", "bookmaker_id", "market_id", "sel_key", "point")
    candidate = F.when(F.col("fetched_at") <= F.col("kickoff"), F.struct("fetched_at", "quote_id"))
    winner = F.max(candidate).over(w)
    return q.select("quote_id", F.coalesce(winner["quote_id"] == F.col("quote_id"), F.lit(False)).alias("is_closing"))


def selection_kind(selection: F.Column) -> F.Column:
    s = F.lower(selection)
    return F.when(s == "draw", "draw").when(s == "over", "over").when(s == "under", "under").otherwise("team")


def odds_price_quantiles(quotes: DataFrame, markets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median of odds per market and selection kind.

    ``percentile_approx`` keeps a mergeable sketch per group, so groups of any
    size are summarised without sorting them; rank error is 1/accuracy.
    """
    q = quotes.join(_market_keys(markets), "market_id", "left").withColumn("kind", selection_kind(F.col("selection")))
    pct = F.percentile_approx(F.col("odds_decimal").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (q.groupBy("market", "kind")
            .agg(F.count(F.lit(1)).alias("quotes"), pct.alias("p"))
            .select("market", "kind", "quotes", F.col("p")[0].alias("p25"), F.col("p")[1].alias("p50"),
                    F.col("p")[2].alias("p75")))


def distinct_events_by_book(quotes: DataFrame, bookmakers: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Quotes and approximately distinct matches per bookmaker and month (HyperLogLog++)."""
    q = (quotes.join(_bookmaker_keys(bookmakers), "bookmaker_id", "left")
         .withColumn("month", F.trunc(F.to_date("fetched_at"), "month")))
    return (q.groupBy("bookmaker", "month")
            .agg(F.count(F.lit(1)).alias("quotes"), F.approx_count_distinct("match_id", rsd).alias("approx"))
            .select("bookmaker", "month", "quotes", F.least("approx", "quotes").alias("matches")))
