"""Form windows, Elo (against a brute-force loop), pools, as-of features."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from touchline.operators import elo, features

from touchline.sources.warehouse import SCHEMAS

from .tables import T0, fixtures_df

T = dt.datetime(2023, 8, 1, tzinfo=dt.timezone.utc)


def _league(spark, n_matches, seed=7, teams=6, start=T):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_matches):
        h, a = rnd.sample(range(1, teams + 1), 2)
        when = start + dt.timedelta(days=3 * (i // 2))  # two matches share each kickoff
        rows.append((1000 + i, f"m{i}", when, "finished", rnd.randint(0, 4), rnd.randint(0, 3), h, a))
    return rows


def brute_elo(rows):
    ratings, out = {}, {}
    for mid, _, when, _, hs, as_, h, a in sorted(rows, key=lambda r: (r[2], r[0])):
        rh, ra = ratings.get(h, 1500.0), ratings.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        ratings[h], ratings[a] = rh + 20 * (s - e), ra - 20 * (s - e)
        out[mid] = (rh, ra)
    return out, ratings


def test_first_home_win_and_draw(spark):
    rows = [(1, "a", T, "finished", 1, 0, 1, 2), (2, "b", T, "finished", 0, 0, 3, 4)]
    got = {r["match_id"]: r for r in elo.elo_ratings(fixtures_df(spark, rows)).collect()}
    assert (got[1]["home_elo_after"], got[1]["away_elo_after"]) == (1510.0, 1490.0)
    assert (got[2]["home_elo_after"], got[2]["away_elo_after"]) == (1500.0, 1500.0)


@pytest.mark.parametrize("slice_months", [1, 12])
def test_elo_matches_brute_force_across_slices(spark, slice_months):
    rows = _league(spark, 120) + [
        (5000 + i, f"x{i}", T + dt.timedelta(days=400 + i), "finished", i % 3, 1, 1 + i % 6, 7) for i in range(10)]
    expected, final = brute_elo(rows)
    got = elo.elo_ratings(fixtures_df(spark, rows), slice_months=slice_months).collect()
    assert len(got) == len(rows)
    for r in got:
        eh, ea = expected[r["match_id"]]
        assert abs(r["home_elo"] - eh) < 1e-9 and abs(r["away_elo"] - ea) < 1e-9
    assert abs(sum(final.values()) - 1500.0 * len(final)) < 1e-6


def test_pools_are_components(spark):
    rows = [(1, "a", T, "finished", 1, 0, 1, 2), (2, "b", T, "finished", 1, 0, 2, 3),
            (3, "c", T, "finished", 1, 0, 10, 11), (4, "d", T, "scheduled", None, None, 3, 10)]
    got = {r["team_id"]: r for r in elo.elo_pools(fixtures_df(spark, rows)).collect()}
    assert {t: (r["pool_id"], r["pool_size"], r["pool_matches"]) for t, r in got.items()} == {
        1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 10: (10, 2, 1), 11: (10, 2, 1)}


@pytest.mark.parametrize("n", [4, 5, 10, 11])
def test_rolling_form_window_fill(spark, n):
    rows = [(i, f"m{i}", T + dt.timedelta(days=i), "finished", i % 3, 1, 1, 100 + i) for i in range(n)]
    form = {r["match_id"]: r for r in features.rolling_form(fixtures_df(spark, rows)).filter("team_id = 1").collect()}
    last = form[n - 1]
    assert (last["goals_for_5"] is None) == (n < 5)
    assert (last["goals_for_10"] is None) == (n < 10)
    if n >= 5:
        assert abs(last["goals_for_5"] - sum(i % 3 for i in range(n - 5, n)) / 5) < 1e-12
    before = {r["match_id"]: r for r in features.rolling_form(fixtures_df(spark, rows), frame="before")
              .filter("team_id = 1").collect()}
    assert (before[n - 1]["goals_for_5"] is None) == (n < 6)


def test_same_kickoff_orders_by_match_id(spark):
    rows = [(2, "b", T, "finished", 3, 0, 1, 2), (1, "a", T, "finished", 0, 0, 1, 3)]
    log = {r["match_id"]: r for r in features.rest_days(fixtures_df(spark, rows)).filter("team_id = 1").collect()}
    assert log[1]["rest_days"] is None and log[2]["rest_days"] == 0


def test_finished_match_names_inner_joins_dimensions(spark):
    fx = fixtures_df(spark, [
        (1, "a", T0, "finished", 2, 0, 1, 2),
        (2, "b", T0, "finished", 1, 1, 1, 3),      # away team not stored: left out
        (3, "c", T0, "scheduled", None, None, 1, 2),
        (4, "d", T0, "finished", None, 1, 1, 2),   # missing score: left out
    ])
    leagues = spark.createDataFrame([(1, "soccer_epl", "EPL", "soccer", None, True, "PL", None, "e0", T0)],
                                    SCHEMAS["leagues"])
    teams = spark.createDataFrame([(1, "x", "Home FC", None, None, T0), (2, "y", "Away FC", None, None, T0)],
                                  SCHEMAS["teams"])
    rows = features.finished_match_names(fx, leagues, teams).collect()
    assert [(r["match_id"], r["league"], r["home_team"], r["away_team"]) for r in rows] == [
        (1, "EPL", "Home FC", "Away FC")]


@pytest.mark.parametrize("change", ["none", "new week", "late result", "corrected", "withdrawn"])
def test_updated_ratings_equal_a_full_replay(spark, monkeypatch, change):
    rows = sorted(_league(spark, 60), key=lambda r: (r[2], r[0]))
    before = rows[:50] if change == "new week" else rows[:40] + rows[41:] if change == "late result" else rows
    after = rows[:30] + rows[31:] if change == "withdrawn" else list(rows)
    if change == "corrected":
        mid, ext, when, status, hs, as_, *teams = rows[45]
        after[45] = (mid, ext, when, status, as_ + 1, as_, *teams) if hs <= as_ else (mid, ext, when, status, as_, as_, *teams)
    matches = lambda table: features.finished_matches(fixtures_df(spark, table))
    stored = elo.elo_history(matches(before)).checkpoint()
    replayed = []
    full = elo.elo_history
    monkeypatch.setattr(elo, "elo_history", lambda m, **kw: replayed.append(m.count()) or full(m, **kw))
    got = {r.match_id: (r.home_elo, r.away_elo_after) for r in elo.update_elo_history(stored, matches(after)).collect()}
    assert got == {r.match_id: (r.home_elo, r.away_elo_after) for r in full(matches(after)).collect()}
    assert replayed == {"none": [], "new week": [10], "late result": [20], "corrected": [15], "withdrawn": [29]}[change]
