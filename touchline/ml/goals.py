"""Attack and defence strengths of teams from past scores, and what they say about coming matches.

Goals of both sides are Poisson. The log of the home side's mean is the base
plus the home advantage, the home team's attack and minus the away team's
defence; that of the away side lacks the advantage. The strengths maximise the
likelihood of all past scores, with a ridge penalty that keeps the strengths of
teams with few matches near 0.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from touchline.constants import DEFAULT_AS_OF

STRENGTHS = "team_id BIGINT, attack DOUBLE, defence DOUBLE, base DOUBLE, home_advantage DOUBLE"


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], x: np.ndarray,
             tolerance: float = 1e-6, memory: int = 20, evaluations: int = 2000) -> np.ndarray:
    """Minimum of a smooth convex function by limited-memory BFGS.

    ``evaluate`` returns value, gradient and the diagonal of the Hessian, which
    scales the steps. The search ends when no part of the gradient exceeds
    ``tolerance``, and raises if that takes too many evaluations.
    """
    value, gradient, curvature = evaluate(x)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    while np.abs(gradient).max() > tolerance:
        step, shares = gradient.copy(), []
        for moved, change in reversed(pairs):
            shares.append(moved @ step / (moved @ change))
            step -= shares[-1] * change
        step /= curvature
        for (moved, change), share in zip(pairs, reversed(shares)):
            step += (share - change @ step / (moved @ change)) * moved
        size = 1.0
        while True:
            evaluations -= 1
            if not evaluations:
                raise ArithmeticError("The fit did not converge")
            new = evaluate(x - size * step)
            # The last term allows for rounding once the value hardly changes.
            if new[0] <= value - 1e-4 * size * (gradient @ step) + 1e-12 * abs(value):
                break
            size /= 2
        pairs = [*pairs, (-size * step, new[1] - gradient)][-memory:]
        x = x - size * step
        value, gradient, curvature = new
    return x


def pair_sums(fixtures: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Matches and goals of every pair of home and away team; all that the likelihood needs to know of past matches."""
    past = ((F.col("status") == "finished") & (F.col("home_score") >= 0) & (F.col("away_score") >= 0)
            & (F.col("kickoff") < F.lit(as_of).cast("timestamp")))
    return (fixtures.filter(past).groupBy("home_team_id", "away_team_id")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum("home_score").alias("home_goals"),
                 F.sum("away_score").alias("away_goals")))


def _blocks(pairs: DataFrame, teams: np.ndarray) -> RDD:
    """The pairs as arrays, one block per partition: places of home and away team in ``teams``, then matches and goals.

    Neighbouring home teams share a block, so that a block knows few teams.
    """
    def pack(rows: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        table = np.array(list(rows), np.int64)
        if len(table):
            yield np.searchsorted(teams, table[:, :2].T), table[:, 2:].T.astype(float)

    columns = "home_team_id", "away_team_id", "matches", "home_goals", "away_goals"
    parts = pairs.sparkSession.sparkContext.defaultParallelism
    return pairs.select(*columns).repartitionByRange(parts, "home_team_id").rdd.mapPartitions(pack)


def _derivatives(block: tuple[np.ndarray, np.ndarray], x: np.ndarray) -> tuple:
    """A block's part of the negative log-likelihood: its value, the parameters it touches, their slopes and curvatures."""
    (home, away), (matches, *goals) = block
    n, at, slopes, curves, value = len(x) // 2 - 1, [], [], [], 0.0
    for scored, own, other, edge in ((goals[0], home, away, x[1]), (goals[1], away, home, 0.0)):
        log_mean = x[0] + edge + x[2 + own] - x[2 + n + other]
        mean = matches * np.exp(log_mean)
        value += (mean - scored * log_mean).sum()
        everywhere = [np.zeros(len(own), int)] + ([np.ones(len(own), int)] if own is home else [])
        for place, sign in [(p, 1) for p in everywhere] + [(2 + own, 1), (2 + n + other, -1)]:
            at.append(place)
            slopes.append(sign * (mean - scored))
            curves.append(mean)
    at = np.concatenate(at)
    slope, curve = (np.bincount(at, np.concatenate(c), len(x)) for c in (slopes, curves))
    used = np.flatnonzero(np.bincount(at, minlength=len(x)))
    return value, used, slope[used], curve[used]


def _evaluator(blocks: RDD) -> Callable:
    """Negative penalised log-likelihood with its derivatives, summed on the executors.

    Parameters are the base, the home advantage, then all attacks and all
    defences in the order of the teams. Only each block's sums per parameter
    reach the driver. An evaluation is one stage without a shuffle or a query
    plan, since a fit needs about a hundred of them.
    """
    def evaluate(x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        shared = blocks.context.broadcast(x)
        parts = blocks.map(lambda block: _derivatives(block, shared.value)).collect()
        shared.unpersist()
        penalty = np.where(np.arange(len(x)) < 2, 0.0, 1.0)
        value, gradient, curvature = float((penalty * x * x).sum() / 2), penalty * x, penalty.copy()
        for part, used, slope, curve in parts:
            value += float(part)
            gradient[used] += slope
            curvature[used] += curve
        return value, gradient, curvature

    return evaluate


def fit_strengths(fixtures: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Strengths of every team with past matches, one row each with the base and the home advantage repeated.

    Past matches are finished ones with both scores that kicked off before
    ``as_of``. There are no rows unless these hold home goals and away goals.
    The driver holds the parameters, two per team; matches and their sums per
    pair of teams stay on the executors.
    """
    spark = fixtures.sparkSession
    pairs = pair_sums(fixtures, as_of).persist()
    try:
        matches, home_goals, away_goals = pairs.agg(F.sum("matches"), F.sum("home_goals"), F.sum("away_goals")).first()
        if not home_goals or not away_goals:
            return spark.createDataFrame([], STRENGTHS)
        ids = pairs.select(F.explode(F.array("home_team_id", "away_team_id")).alias("id")).distinct().orderBy("id")
        teams = ids.toPandas()["id"].to_numpy(np.int64)
        start = np.zeros(2 + 2 * len(teams))
        start[:2] = np.log(away_goals / matches), np.log(home_goals / away_goals)
        blocks = _blocks(pairs, teams).persist()
        x = minimise(_evaluator(blocks), start)
        blocks.unpersist()
    finally:
        pairs.unpersist()
    rows = zip(teams.tolist(), x[2:2 + len(teams)].tolist(), x[2 + len(teams):].tolist())
    return spark.createDataFrame([(*r, float(x[0]), float(x[1])) for r in rows], STRENGTHS)


def result_probabilities(home: Column, away: Column) -> Column:
    """p_home, p_draw, p_away and p_over (more than 2.5 goals) for independent Poisson goals with the given means."""
    # Beyond this score nothing is left that a double could show.
    top = F.ceil(F.greatest(home, away) + 12 * F.sqrt(F.greatest(home, away)) + 25).cast("int")
    none_home, none_away = F.exp(-home), F.exp(-away)

    def add_score(state: Column, k: Column) -> Column:
        at_home, at_away = state["at_home"] * home / k, state["at_away"] * away / k
        return F.struct(at_home.alias("at_home"), at_away.alias("at_away"), (state["below"] + at_away).alias("below"),
                        (state["wins"] + at_home * state["below"]).alias("wins"),
                        (state["draws"] + at_home * at_away).alias("draws"))

    start = F.struct(none_home.alias("at_home"), none_away.alias("at_away"), none_away.alias("below"),
                     F.lit(0.0).alias("wins"), (none_home * none_away).alias("draws"))
    both = home + away
    return F.aggregate(F.sequence(F.lit(1), top), start, add_score, lambda s: F.struct(
        s["wins"].alias("p_home"), s["draws"].alias("p_draw"), (1 - s["wins"] - s["draws"]).alias("p_away"),
        (1 - F.exp(-both) * (1 + both + both * both / 2)).alias("p_over")))


def price_fixtures(fixtures: DataFrame, strengths: DataFrame) -> DataFrame:
    """Expected goals and result probabilities of ``fixtures`` by fitted ``strengths``; unknown teams are average ones."""
    shared = strengths.select("base", "home_advantage").limit(1)
    side = lambda name: strengths.select(F.col("team_id").alias(f"{name}_team_id"), F.col("attack").alias(f"{name}_attack"),
                                         F.col("defence").alias(f"{name}_defence"))
    known = lambda name: F.coalesce(name, F.lit(0.0))
    return (fixtures.select("match_id", "home_team_id", "away_team_id")
            .join(side("home"), "home_team_id", "left").join(side("away"), "away_team_id", "left")
            .join(F.broadcast(shared))  # one row
            .select("match_id",
                    F.exp(F.col("base") + F.col("home_advantage") + known("home_attack") - known("away_defence")).alias("home_goals"),
                    F.exp(F.col("base") + known("away_attack") - known("home_defence")).alias("away_goals"))
            .withColumn("p", result_probabilities(F.col("home_goals"), F.col("away_goals")))
            .select("match_id", "home_goals", "away_goals", "p.*"))
