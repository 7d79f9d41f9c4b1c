"""Replay the betting strategy over stored history, each match priced by what was known before it.

The result model is retrained for every kick-off time. It groups matches by the
difference of both teams' Elo ratings and takes the shares of home wins, draws
and away wins among all earlier matches of the group, pulled towards the shares
of all earlier matches. Its training state is a set of running counts, so
walking forward through history takes one pass, not one fit per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.constants import KELLY_DIVISOR, MIN_EV, MIN_ODDS
from touchline.functions.dates import month_key
from touchline.operators.elo import elo_history
from touchline.operators.features import finished_matches, match_result

RESULTS = ("H", "D", "A")
# Rating points per group of matches, and the difference beyond which all are alike.
BAND_WIDTH = 50
WIDEST = 600
# Matches that the overall shares count for within a group.
PRIOR_MATCHES = 20


def _rating_bands(matches: DataFrame) -> DataFrame:
    """match_id and ``band``, from the ratings that both teams had before any match of the same kick-off."""
    rated = elo_history(matches)
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("home_team_id").alias("team_id"), F.col("home_elo").alias("elo")),
                    F.struct(F.lit(-1).alias("sign"), F.col("away_team_id").alias("team_id"), F.col("away_elo").alias("elo")))
    before = F.first("s.elo").over(Window.partitionBy("s.team_id", "kickoff").orderBy("match_id"))
    difference = F.greatest(F.least(F.col("difference"), F.lit(WIDEST)), F.lit(-WIDEST))
    return (rated.select("match_id", "kickoff", F.explode(sides).alias("s"))
            .select("match_id", (F.col("s.sign") * before).alias("elo"))
            .groupBy("match_id").agg(F.sum("elo").alias("difference"))
            .select("match_id", F.round(difference / BAND_WIDTH).cast("int").alias("band")))


def _earlier_counts(matches: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Results of all matches before each kick-off, per ``keys``.

    The running sums go over kick-off times, which grow with the calendar and not with the number of matches.
    """
    before = Window.partitionBy(*keys).orderBy("kickoff").rowsBetween(Window.unboundedPreceding, -1)
    counts = matches.groupBy(*keys, "kickoff").agg(*[F.count_if(F.col("result") == r).alias(r) for r in RESULTS])
    return counts.select(*keys, "kickoff", *[F.coalesce(F.sum(r).over(before), F.lit(0)).alias(f"{prefix}_{r}") for r in RESULTS])


def walk_forward_probabilities(matches: DataFrame) -> DataFrame:
    """match_id, result and the probabilities ``H``, ``D`` and ``A`` by a model of strictly earlier matches.

    ``matches`` are finished ones with both scores. The probabilities are null only before the first result.
    """
    known = matches.join(_rating_bands(matches), "match_id").select(
        "match_id", "kickoff", "band", match_result(F.col("home_score"), F.col("away_score")).alias("result"))
    total = lambda prefix: sum((F.col(f"{prefix}_{r}") for r in RESULTS), F.lit(0))

    def probability(result: str) -> Column:
        share = (F.col(f"all_{result}") + 1) / (total("all") + len(RESULTS))
        return F.when(total("all") > 0, (F.col(f"band_{result}") + PRIOR_MATCHES * share) / (total("band") + PRIOR_MATCHES))

    return (known.join(_earlier_counts(known, ["band"], "band"), ["band", "kickoff"])
            .join(_earlier_counts(known, [], "all"), "kickoff")
            .select("match_id", "result", *[probability(r).alias(r) for r in RESULTS]))


def last_result_prices(quotes: DataFrame, matches: DataFrame, teams: DataFrame, markets: DataFrame) -> DataFrame:
    """Latest h2h price up to kick-off per match and selection H, D or A; team names compare exactly."""
    side = lambda name: teams.select(F.col("team_id").alias(f"{name}_team_id"), F.col("name").alias(name))
    sides = (matches.join(side("home"), "home_team_id").join(side("away"), "away_team_id")
             .select("match_id", "kickoff", "home", "away"))
    selection = (F.when(F.col("selection") == F.col("home"), "H").when(F.col("selection") == F.col("away"), "A")
                 .when(F.col("selection") == "Draw", "D"))
    return (quotes.join(markets.filter("key = 'h2h'").select("market_id"), "market_id", "left_semi")
            .join(sides, "match_id").filter("fetched_at <= kickoff").withColumn("selection", selection)
            .filter("selection is not null").groupBy("match_id", "selection")
            .agg(F.max_by("odds_decimal", F.struct("fetched_at", "quote_id")).alias("odds")))


def strategy_backtest(fixtures: DataFrame, teams: DataFrame, markets: DataFrame, quotes: DataFrame,
                      bankroll: float = 1000.0) -> DataFrame:
    """One row per finished match and priced selection: what the strategy would have staked, and what came of it.

    Stakes follow the live rules: odds and expected value above their
    thresholds, and a quarter of the Kelly share of a fixed ``bankroll``. Also
    returns ``kickoff``, for reports by time.
    """
    known = teams.select(F.col("team_id").alias("home_team_id")).distinct()
    matches = (finished_matches(fixtures).join(known, "home_team_id", "left_semi")
               .join(known.withColumnRenamed("home_team_id", "away_team_id"), "away_team_id", "left_semi"))
    chances = (walk_forward_probabilities(matches)
               .select("match_id", "result", F.explode(F.create_map(*[x for r in RESULTS for x in (F.lit(r), F.col(r))]))
                       .alias("selection", "probability")))
    odds = F.col("odds").cast("double")
    value = F.col("probability") * odds - 1
    stake = F.when((odds >= MIN_ODDS) & (value >= MIN_EV), F.round(bankroll * value / (odds - 1) / KELLY_DIVISOR, 2))
    return (last_result_prices(quotes, matches, teams, markets).join(chances, ["match_id", "selection"])
            .join(matches.select("match_id", "kickoff"), "match_id")
            .select("match_id", "selection", F.col("odds").cast("decimal(8,4)").alias("odds"),
                    (F.col("result") == F.col("selection")).alias("won"), "probability", value.alias("expected_value"),
                    F.coalesce(stake, F.lit(0)).cast("decimal(10,2)").alias("stake"), "kickoff")
            .withColumn("pnl", F.when(F.col("won"), F.round((F.col("odds") - 1) * F.col("stake"), 2))
                        .otherwise(-F.col("stake")).cast("decimal(10,2)")))


def monthly_yield(bets: DataFrame) -> DataFrame:
    """Bets, stakes, profit and yield of the replay per month of kick-off."""
    return (bets.filter("stake > 0").groupBy(month_key(F.col("kickoff")).alias("month"))
            .agg(F.count(F.lit(1)).alias("bets"), F.sum("stake").alias("staked"), F.sum("pnl").alias("profit"))
            .withColumn("yield", F.col("profit") / F.col("staked")))
