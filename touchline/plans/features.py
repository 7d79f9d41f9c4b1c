"""Feature jobs: labels, team form, Elo and model feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import elo, feature_sets
from touchline.operators import features as feat
from touchline.session import new_output_path
from touchline.sources.warehouse import Warehouse, write_table


def finished_matches(spark: SparkSession, root: str) -> DataFrame:
    """Finished matches with both scores, named by league and teams."""
    wh = Warehouse(spark, root)
    return feat.finished_match_names(wh.fixtures, wh.leagues, wh.teams)


def match_targets(spark: SparkSession, root: str) -> DataFrame:
    """Outcome labels of every finished match."""
    return feat.match_targets(Warehouse(spark, root).fixtures)


def team_match_log(spark: SparkSession, root: str) -> DataFrame:
    """Every finished match from each team's side."""
    return feat.team_match_log(Warehouse(spark, root).fixtures)


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Mean goals for and against over each team's last 5 and 10 matches."""
    return feat.rolling_form(Warehouse(spark, root).fixtures)


def form_differentials(spark: SparkSession, root: str) -> DataFrame:
    """Score and goal-form differences per finished match."""
    return feat.form_differentials(Warehouse(spark, root).fixtures)


def rest_days(spark: SparkSession, root: str) -> DataFrame:
    """Days since each team's previous finished match."""
    return feat.rest_days(Warehouse(spark, root).fixtures)


def venue_form(spark: SparkSession, root: str) -> DataFrame:
    """Recent home and away win rates before each match."""
    return feat.venue_form(Warehouse(spark, root).fixtures)


def team_universe(spark: SparkSession, root: str) -> DataFrame:
    """Teams of finished matches at the starting rating."""
    return feat.team_universe(Warehouse(spark, root).fixtures)


def league_table(spark: SparkSession, root: str) -> DataFrame:
    """League tables from stored results."""
    wh = Warehouse(spark, root)
    return feat.league_table(wh.fixtures, wh.teams)


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Pre- and post-match Elo of both teams for every finished match."""
    return elo.elo_ratings(Warehouse(spark, root).fixtures)


def update_elo_history(spark: SparkSession, root: str, output: str, stored: str | None = None) -> DataFrame:
    """Write the rating history to the new folder ``output``, going on from the one in ``stored`` if given."""
    matches = feat.finished_matches(Warehouse(spark, root).fixtures)
    history = (elo.elo_history(matches) if stored is None
               else elo.update_elo_history(spark.read.parquet(stored), matches))
    return spark.read.parquet(write_table(history, output))


def elo_pools(spark: SparkSession, root: str) -> DataFrame:
    """Groups of teams that never play outside their group."""
    return elo.elo_pools(Warehouse(spark, root).fixtures)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """The model training table, written as a table and read back; empty is an error."""
    wh = Warehouse(spark, root)
    rows = feature_sets.training_set(wh.fixtures, wh.leagues, wh.teams)
    path = write_table(rows, new_output_path(spark, "training_set", "training_set"))
    stored = spark.read.parquet(path)
    if stored.limit(1).count() == 0:
        raise ValueError("the training set is empty")
    return stored


def fixture_features_asof(spark: SparkSession, root: str) -> DataFrame:
    """Latest form and Elo before kick-off for each upcoming fixture."""
    return feature_sets.fixture_features_asof(Warehouse(spark, root).fixtures)


def serving_features(spark: SparkSession, root: str) -> DataFrame:
    """Complete model feature rows for upcoming fixtures."""
    return feature_sets.serving_features(Warehouse(spark, root).fixtures)
