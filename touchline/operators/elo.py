"""Elo ratings and the team pools that make them parallel.

Elo is a recurrence: each match's update depends on both teams' ratings after
all their earlier matches. No window function can express it, and a
partition by team or season would be wrong. Two facts make it parallel:

* Teams that never meet (directly or through others) never affect each
  other's ratings, so the connected components of the who-played-whom graph
  can be processed independently.
* Over all history these components may merge into one large pool (teams
  move between leagues). Within a bounded time slice they stay small, and a
  slice only needs each team's rating at the slice start.

So history is cut into time slices (a season-like year by default). Slices run
in order; inside a slice, every connected component of that slice's matches
is one ``applyInPandas`` group, seeded with the ratings carried over from the
previous slice. Results are exact for any data: a slice whose matches form
one big component is simply one bigger group, bounded by the slice length.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.constants import ELO_K, ELO_SCALE, ELO_START
from touchline.operators.features import finished_matches
from touchline.session import shared_dir

ELO_SCHEMA = ("match_id LONG, home_team_id LONG, away_team_id LONG, kickoff TIMESTAMP, score DOUBLE, "
              "home_elo DOUBLE, away_elo DOUBLE, home_elo_after DOUBLE, away_elo_after DOUBLE")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, per group.

    ``edges`` has columns grp, a, b (a and b are node ids). Returns grp, node,
    component where component is the smallest node id of the node's component
    within its group. Min-label propagation with pointer jumping; every round
    is checkpointed to keep the lineage short. Labels only decrease, so the
    loop runs until no label changes (there is no round limit that could leave
    a component split).
    """
    both = (edges.select("grp", F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(edges.select("grp", F.col("b").alias("src"), F.col("a").alias("dst")))
            .filter(F.col("src") != F.col("dst"))
            .distinct()
            .checkpoint())
    labels = (both.select("grp", F.col("src").alias("node"))
              .unionByName(edges.select("grp", F.col("a").alias("node")))
              .distinct()
              .withColumn("label", F.col("node"))
              .checkpoint())
    while True:
        nb = (both.join(labels.select("grp", F.col("node").alias("dst"), F.col("label").alias("nl")),
                        ["grp", "dst"])
              .groupBy("grp", F.col("src").alias("node")).agg(F.min("nl").alias("nl")))
        hooked = (labels.join(nb, ["grp", "node"], "left")
                  .select("grp", "node", F.col("label").alias("prev"),
                          F.least("label", F.coalesce("nl", "label")).alias("label")))
        parent = hooked.select("grp", F.col("node").alias("label"), F.col("label").alias("pl"))
        jumped = (hooked.join(parent, ["grp", "label"], "left")
                  .select("grp", "node", "prev", F.least("label", F.coalesce("pl", "label")).alias("label"))
                  .checkpoint())
        changed = jumped.filter(F.col("label") != F.col("prev")).limit(1).count()
        labels = jumped.drop("prev")
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def elo_pools(fixtures: DataFrame) -> DataFrame:
    """Teams grouped into pools that never play outside their pool (over all history)."""
    m = finished_matches(fixtures).select("match_id", "home_team_id", "away_team_id")
    edges = m.select(F.lit(0).alias("grp"), F.col("home_team_id").alias("a"), F.col("away_team_id").alias("b"))
    comp = connected_components(edges).select(F.col("node").alias("team_id"), F.col("component").alias("pool_id"))
    sizes = comp.groupBy("pool_id").agg(F.count(F.lit(1)).alias("pool_size"))
    games = (m.join(comp.withColumnRenamed("team_id", "home_team_id"), "home_team_id")
             .groupBy("pool_id").agg(F.count(F.lit(1)).alias("pool_matches")))
    return (comp.join(sizes, "pool_id").join(games, "pool_id", "left")
            .select("team_id", "pool_id", "pool_size",
                    F.coalesce("pool_matches", F.lit(0)).cast("bigint").alias("pool_matches")))


def _slice_id(kickoff: F.Column, slice_months: int, anchor_month: int) -> F.Column:
    months = F.year(kickoff) * 12 + F.month(kickoff) - 1 - (anchor_month - 1)
    return F.floor(months / F.lit(slice_months)).cast("long")


def _run_group(k: float, scale: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["kickoff", "match_id"], kind="mergesort")
        ratings: dict[int, float] = {}
        n = len(pdf)
        home_pre, away_pre, home_post, away_post = ([0.0] * n for _ in range(4))
        hs, as_ = pdf["home_team_id"].to_numpy(), pdf["away_team_id"].to_numpy()
        h0, a0 = pdf["home_start"].to_numpy(), pdf["away_start"].to_numpy()
        res = pdf["score"].to_numpy()
        for i in range(n):
            h, a = int(hs[i]), int(as_[i])
            rh = ratings.get(h, float(h0[i]))
            ra = ratings.get(a, float(a0[i]))
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / scale))
            delta = k * (float(res[i]) - expected)
            home_pre[i], away_pre[i] = rh, ra
            ratings[h], ratings[a] = rh + delta, ra - delta
            home_post[i], away_post[i] = rh + delta, ra - delta
        return pd.DataFrame({
            "match_id": pdf["match_id"].to_numpy(), "home_team_id": hs, "away_team_id": as_,
            "kickoff": pdf["kickoff"].to_numpy(), "score": res,
            "home_elo": home_pre, "away_elo": away_pre, "home_elo_after": home_post, "away_elo_after": away_post})
    return run


def _end_ratings(slice_out: DataFrame) -> DataFrame:
    """Each team's rating after its last match of a slice."""
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_elo_after").alias("rating")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_elo_after").alias("rating")))
    rows = slice_out.select("kickoff", "match_id", F.explode(sides).alias("s"))
    return (rows.groupBy(F.col("s.team_id").alias("team_id"))
            .agg(F.max_by("s.rating", F.struct("kickoff", "match_id")).alias("rating")))


def _scored(matches: DataFrame) -> DataFrame:
    """Matches with ``score``, the home side's share of the result: 1, 0.5 or 0."""
    score = (F.when(F.col("home_score") > F.col("away_score"), 1.0)
             .when(F.col("home_score") == F.col("away_score"), 0.5).otherwise(0.0))
    return matches.select("match_id", "kickoff", "home_team_id", "away_team_id", score.alias("score"))


def elo_history(matches: DataFrame, start: float = ELO_START, k: float = ELO_K, scale: float = ELO_SCALE,
                slice_months: int = 12, anchor_month: int = 7, ratings: DataFrame | None = None) -> DataFrame:
    """Pre- and post-match ratings for ``matches`` (match_id, kickoff, home_team_id,
    away_team_id, home_score, away_score), processed in (kickoff, match_id) order.

    Teams start at their rating in ``ratings`` (team_id, rating), else at ``start``.
    Returns match_id, home_team_id, away_team_id, kickoff, score, home_elo,
    away_elo, home_elo_after, away_elo_after.
    """
    spark = matches.sparkSession
    shared_dir(spark)
    m = (_scored(matches)
         .withColumn("slice", _slice_id(F.col("kickoff"), slice_months, anchor_month))
         .checkpoint())
    comp = connected_components(
        m.select(F.col("slice").alias("grp"), F.col("home_team_id").alias("a"), F.col("away_team_id").alias("b")))
    m = m.join(comp.select(F.col("grp").alias("slice"), F.col("node").alias("home_team_id"), "component"),
               ["slice", "home_team_id"])
    slices = [r["slice"] for r in m.select("slice").distinct().orderBy("slice").collect()]
    if ratings is None:
        ratings = spark.createDataFrame([], "team_id LONG, rating DOUBLE")
    outputs = []
    for s in slices:
        part = m.filter(F.col("slice") == s)
        hr = ratings.select(F.col("team_id").alias("home_team_id"), F.col("rating").alias("home_start"))
        ar = ratings.select(F.col("team_id").alias("away_team_id"), F.col("rating").alias("away_start"))
        seeded = (part.join(hr, "home_team_id", "left").join(ar, "away_team_id", "left")
                  .withColumn("home_start", F.coalesce("home_start", F.lit(float(start))))
                  .withColumn("away_start", F.coalesce("away_start", F.lit(float(start)))))
        out = (seeded.groupBy("component").applyInPandas(_run_group(k, scale), ELO_SCHEMA)
               .checkpoint())
        outputs.append(out)
        ends = _end_ratings(out)
        ratings = (ratings.join(ends.withColumnRenamed("rating", "new"), "team_id", "full")
                   .select("team_id", F.coalesce("new", "rating").alias("rating"))
                   .checkpoint())
    if not outputs:
        return spark.createDataFrame([], ELO_SCHEMA)
    result = outputs[0]
    for o in outputs[1:]:
        result = result.unionByName(o)
    return result


def update_elo_history(stored: DataFrame, matches: DataFrame, **kw) -> DataFrame:
    """``stored``, an earlier result of :func:`elo_history`, brought up to date with ``matches``.

    Only matches from the first difference on are replayed: usually the new ones,
    but also all after a result that came late, was corrected or withdrawn. The
    result equals a full replay, provided that ``kw`` are those of the stored run.
    """
    columns = ["match_id", "kickoff", "home_team_id", "away_team_id", "score"]
    both = _scored(matches).withColumn("n", F.lit(1)).unionByName(stored.select(*columns, F.lit(-1).alias("n")))
    place = F.struct(F.unix_micros("kickoff").alias("at"), "match_id")
    changed = both.groupBy(*columns).agg(F.sum("n").alias("n")).filter("n <> 0")
    first = changed.agg(F.min(place).alias("p")).select("p.*").first()
    if first["match_id"] is None:
        return stored
    change = F.struct(F.lit(first["at"]).alias("at"), F.lit(first["match_id"]).alias("match_id"))
    kept = stored.filter(place < change)
    return kept.unionByName(elo_history(matches.filter(place >= change), ratings=_end_ratings(kept).checkpoint(), **kw))


def elo_ratings(fixtures: DataFrame, **kw) -> DataFrame:
    """Pre-match and post-match Elo of both teams for every finished match."""
    h = elo_history(finished_matches(fixtures), **kw)
    return h.select("match_id", "home_elo", "away_elo", (F.col("home_elo") - F.col("away_elo")).alias("elo_diff"),
                    "home_elo_after", "away_elo_after")
