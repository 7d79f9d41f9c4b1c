"""Match features: outcome labels, per-team match log, rolling goal form and more.

Per-team sequences are ordered by (kickoff, match_id) so that two matches on
the same kickoff have a defined order. Windows are partitioned by team, never
by match or globally, so every task holds only the matches of its teams, and
the windows of one ordering share a single exchange and sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.constants import FORM_WINDOWS


def finished_matches(fixtures: DataFrame) -> DataFrame:
    """Fixtures with status finished and both scores (0 is a real score)."""
    return fixtures.filter((F.col("status") == "finished") & F.col("home_score").isNotNull()
                           & F.col("away_score").isNotNull())


def finished_match_names(fixtures: DataFrame, leagues: DataFrame, teams: DataFrame) -> DataFrame:
    """Finished matches with league and team names, one row per match.

    Inner joins: a match whose league or either team is not stored is left
    out. Teams are joined twice (home and away) as two narrow projections, so
    the planner can broadcast the team dimension by its measured size.
    """
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("name").alias("home_team"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("name").alias("away_team"))
    league = leagues.select("league_id", F.col("name").alias("league"))
    return (finished_matches(fixtures)
            .join(league, "league_id").join(home, "home_team_id").join(away, "away_team_id")
            .select("match_id", "league", "season", "kickoff", "home_team", "away_team",
                    "home_score", "away_score"))


def match_result(home: Column, away: Column) -> Column:
    return F.when(home > away, "H").when(home < away, "A").otherwise("D")


def match_targets(fixtures: DataFrame) -> DataFrame:
    """match_result (H/D/A), over_25 (total goals above 2.5) and total_goals per finished match."""
    m = finished_matches(fixtures)
    total = (F.col("home_score") + F.col("away_score")).cast("int")
    return m.select(
        "match_id",
        match_result(F.col("home_score"), F.col("away_score")).alias("match_result"),
        F.when(total > 2.5, 1).otherwise(0).cast("tinyint").alias("over_25"),
        total.alias("total_goals"))


def team_match_log(fixtures: DataFrame) -> DataFrame:
    """Each finished match from both sides: two rows per match from one scan."""
    m = finished_matches(fixtures)
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit("home").alias("side"),
                 F.col("home_score").cast("int").alias("goals_for"),
                 F.col("away_score").cast("int").alias("goals_against")),
        F.struct(F.col("away_team_id").alias("team_id"), F.lit("away").alias("side"),
                 F.col("away_score").cast("int").alias("goals_for"),
                 F.col("home_score").cast("int").alias("goals_against")))
    return (m.select("match_id", "kickoff", F.explode(sides).alias("s"))
            .select("s.team_id", "match_id", "s.side", "kickoff", "s.goals_for", "s.goals_against"))


def team_order() -> Window:
    return Window.partitionBy("team_id").orderBy("kickoff", "match_id")


def with_rolling_form(log: DataFrame, windows: tuple[int, ...] = FORM_WINDOWS, frame: str = "including") -> DataFrame:
    """Add goals_for_n / goals_against_n: means over the team's last n matches.

    ``frame="including"`` counts the current match as the last of the window;
    ``frame="before"`` uses the n matches strictly before it. Null until the
    window holds n matches.
    """
    if frame not in ("including", "before"):
        raise ValueError("frame must be 'including' or 'before'")
    w = team_order()
    out = log
    for n in windows:
        span = w.rowsBetween(1 - n, 0) if frame == "including" else w.rowsBetween(-n, -1)
        full = F.count(F.lit(1)).over(span) == n
        out = (out.withColumn(f"goals_for_{n}", F.when(full, F.avg("goals_for").over(span)))
               .withColumn(f"goals_against_{n}", F.when(full, F.avg("goals_against").over(span))))
    return out


def rolling_form(fixtures: DataFrame, frame: str = "including") -> DataFrame:
    log = with_rolling_form(team_match_log(fixtures), FORM_WINDOWS, frame)
    return log.select("team_id", "match_id", "goals_for_5", "goals_against_5", "goals_for_10", "goals_against_10")


def form_by_match(form_log: DataFrame, windows: tuple[int, ...] = FORM_WINDOWS) -> DataFrame:
    """Pivot per-team form rows back to one row per match with home_/away_ columns.

    One aggregate keyed by match_id instead of two self-joins.
    """
    aggs = []
    for n in windows:
        for kind in ("for", "against"):
            c = f"goals_{kind}_{n}"
            for side in ("home", "away"):
                aggs.append(F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}"))
    return form_log.groupBy("match_id").agg(*aggs)


def form_differences(df: DataFrame, windows: tuple[int, ...] = FORM_WINDOWS) -> DataFrame:
    """goal_form_diff_n and {side}_goal_net_n from home_/away_ goal form columns."""
    for n in windows:
        df = (df.withColumn(f"goal_form_diff_{n}", F.col(f"home_goals_for_{n}") - F.col(f"away_goals_for_{n}"))
              .withColumn(f"home_goal_net_{n}", F.col(f"home_goals_for_{n}") - F.col(f"home_goals_against_{n}"))
              .withColumn(f"away_goal_net_{n}", F.col(f"away_goals_for_{n}") - F.col(f"away_goals_against_{n}")))
    return df


def form_differentials(fixtures: DataFrame) -> DataFrame:
    """Score difference and form differences per finished match (form including the match)."""
    form = form_by_match(with_rolling_form(team_match_log(fixtures)))
    m = finished_matches(fixtures).select(
        "match_id", (F.col("home_score") - F.col("away_score")).cast("int").alias("goal_diff"))
    out = form_differences(m.join(form, "match_id", "left"))
    return out.select("match_id", "goal_diff", "goal_form_diff_5", "goal_form_diff_10",
                      "home_goal_net_5", "away_goal_net_5", "home_goal_net_10", "away_goal_net_10")


def rest_days(fixtures: DataFrame) -> DataFrame:
    """Calendar days (UTC) since each team's previous finished match; null for the first."""
    log = team_match_log(fixtures)
    prev = F.lag("kickoff").over(team_order())
    return log.select("team_id", "match_id",
                      F.date_diff(F.to_date("kickoff"), F.to_date(prev)).cast("int").alias("rest_days"))


def venue_form(fixtures: DataFrame, n: int = 5) -> DataFrame:
    """Home side's win rate over its previous n home matches, away side's over its
    previous n away matches (strictly before), and total goals."""
    m = finished_matches(fixtures)
    home_w = Window.partitionBy("home_team_id").orderBy("kickoff", "match_id").rowsBetween(-n, -1)
    away_w = Window.partitionBy("away_team_id").orderBy("kickoff", "match_id").rowsBetween(-n, -1)
    home_won = F.when(F.col("home_score") > F.col("away_score"), 1.0).otherwise(0.0)
    away_won = F.when(F.col("away_score") > F.col("home_score"), 1.0).otherwise(0.0)
    return m.select(
        "match_id",
        F.avg(home_won).over(home_w).alias(f"home_win_rate_{n}"),
        F.avg(away_won).over(away_w).alias(f"away_win_rate_{n}"),
        (F.col("home_score") + F.col("away_score")).cast("int").alias("total_goals"))


def team_universe(fixtures: DataFrame, start_rating: float = 1500.0) -> DataFrame:
    """Every team of a finished match, at the starting rating, with its match count."""
    return (team_match_log(fixtures).groupBy("team_id")
            .agg(F.count(F.lit(1)).alias("matches"))
            .select("team_id", F.lit(float(start_rating)).alias("rating"), "matches"))


def league_table(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Tables per league and season from stored results, positions without ties.

    Ranked by points, goal difference, goals for (all descending), then team
    name and team_id. The ranking window is per (league, season), whose size is
    the number of teams in that league.
    """
    m = finished_matches(fixtures).filter(F.col("season").isNotNull())
    log = team_match_log(m).join(m.select("match_id", "league_id", "season"), "match_id")
    gf, ga = F.col("goals_for"), F.col("goals_against")
    stats = log.groupBy("league_id", "season", "team_id").agg(
        F.count(F.lit(1)).cast("int").alias("played"),
        F.count(F.when(gf > ga, 1)).cast("int").alias("won"),
        F.count(F.when(gf == ga, 1)).cast("int").alias("draw"),
        F.count(F.when(gf < ga, 1)).cast("int").alias("lost"),
        F.sum(gf).cast("int").alias("goals_for"),
        F.sum(ga).cast("int").alias("goals_against"))
    stats = (stats.withColumn("goal_difference", (F.col("goals_for") - F.col("goals_against")).cast("int"))
             .withColumn("points", (F.col("won") * 3 + F.col("draw")).cast("int")))
    named = stats.join(teams.select("team_id", "name"), "team_id", "left")
    w = Window.partitionBy("league_id", "season").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(),
        F.col("name").asc_nulls_last(), F.col("team_id").asc())
    return named.select(
        "league_id", "season", "team_id", F.row_number().over(w).cast("int").alias("position"),
        "played", "won", "draw", "lost", "goals_for", "goals_against", "goal_difference", "points")
