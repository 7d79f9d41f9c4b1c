"""Backtest: no result reaches an earlier probability, and stakes and profits follow the rules."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from touchline.operators import backtest

from .tables import T0, fixtures_df, markets_df, quotes_df


def _history():
    rng = random.Random(6)
    rows = []
    for i in range(160):
        home, away = rng.sample(range(8), 2)
        # Two matches share each kick-off.
        kick = T0 + dt.timedelta(days=i // 2)
        rows.append((i, f"m{i}", kick, "finished", rng.randint(0, 2 + home // 3), rng.randint(0, 2), home, away))
    return rows


def _probabilities(spark, rows):
    return {r.match_id: (r.H, r.D, r.A) for r in backtest.walk_forward_probabilities(fixtures_df(spark, rows)).collect()}


def test_a_changed_result_moves_no_earlier_probability(spark):
    rows, at = _history(), 81
    before = _probabilities(spark, rows)
    rows[at] = (*rows[at][:4], 9, 0, *rows[at][6:])
    after = _probabilities(spark, rows)
    same_time_or_earlier = [r[0] for r in rows if r[2] <= rows[at][2]]
    assert all(before[i] == after[i] for i in same_time_or_earlier)
    assert any(before[r[0]] != after[r[0]] for r in rows if r[2] > rows[at][2])
    assert before[0] == before[1] == (None, None, None)
    assert all(abs(sum(p) - 1) < 1e-9 and min(p) > 0 for i, p in before.items() if i > 1)


def test_prices_stakes_and_profit(spark):
    rows = _history()
    teams = spark.createDataFrame([(i, f"Team {i}") for i in range(8)], "team_id long, name string")
    quotes = []
    for match_id, _, kick, *_, home, away in rows:
        for j, (selection, odds) in enumerate([(f"Team {home}", "2.90"), ("Draw", "3.50"), (f"Team {away}", "1.45"), ("draw", "99")]):
            quotes.append((10 * match_id + j, match_id, 1, 1, selection, odds, False, kick - dt.timedelta(hours=1)))
    quotes += [(9000, 50, 1, 1, "Draw", "4.25", False, rows[50][2]), (9001, 50, 1, 1, "Draw", "8.00", False, rows[50][2] + dt.timedelta(hours=1))]
    bets = backtest.strategy_backtest(fixtures_df(spark, rows), teams, markets_df(spark, [(1, "h2h")]), quotes_df(spark, quotes))
    got = bets.collect()
    assert len(got) == 3 * len(rows)
    by_key = {(r.match_id, r.selection): r for r in got}
    assert by_key[50, "D"].odds == Decimal("4.25") and by_key[0, "H"].probability is None
    cents = lambda x: Decimal(str(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    for r in got:
        home, away = rows[r.match_id][4:6]
        assert r.won == (r.selection == ("H" if home > away else "A" if away > home else "D"))
        value = (r.probability or 0) * float(r.odds) - 1
        stake = 1000 * value / (float(r.odds) - 1) / 4 if r.odds >= 1.5 and value >= 0.03 else 0
        assert abs(r.stake - cents(stake)) <= Decimal("0.01")
        assert r.pnl == (cents((r.odds - 1) * r.stake) if r.won else -r.stake)
    assert 0 < sum(r.stake > 0 for r in got) < len(got)
    months = backtest.monthly_yield(bets)
    assert months.agg(F.sum("profit")).first()[0] == sum(r.pnl for r in got)
