"""Comparisons between bookmakers on hand-worked cases (all rows made up)."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from touchline.operators import bookmakers

from .tables import T0, fixtures_df, markets_df, quotes_df

KICKOFF = T0 + dt.timedelta(hours=10)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def tables(spark):
    return (fixtures_df(spark, [(1, "x", KICKOFF, "finished", 1, 0), (2, "y", KICKOFF, "finished", 1, 1, 1, 99)]),
            spark.createDataFrame([(1, "Málaga "), (2, "Ayr")], "team_id long, name string"),
            markets_df(spark, [(1, "h2h"), (2, "totals"), (3, "spreads"), (4, "btts")]))


def _books(spark, *names):
    return spark.createDataFrame(list(enumerate(names, 1)), "bookmaker_id long, external_id string")


def test_arbitrage_needs_all_outcomes_of_one_line_and_moment(spark, tables):
    quotes = quotes_df(spark, [
        (1, 1, 2, 3, "MÁLAGA", "2.20", False, _at(0), -0.5), (2, 1, 1, 3, "Málaga", "2.20", False, _at(0), -0.5),
        (3, 1, 3, 3, "Ayr", "2.00", False, _at(0), 0.5), (4, 1, 3, 3, "Ayr", "9.00", False, _at(0), -0.5),
        # One outcome is missing, the line differs, or the moment does.
        (5, 1, 1, 1, "Málaga", "9.00", False, _at(0)), (6, 1, 1, 1, "Draw", "9.00", False, _at(0)), (7, 1, 1, 1, "Ayr", "9.00", False, _at(1)),
        (8, 1, 1, 2, "Over", "3.00", False, _at(0), 2.5), (9, 1, 2, 2, "Under", "3.00", False, _at(0), 3.5),
        (10, 1, 1, 2, "Over", "3.00", False, _at(0)), (11, 1, 2, 2, "Under", "3.00", False, _at(0)),
        # The away team is unknown.
        (12, 2, 1, 2, "Over", "3.00", False, _at(0), 2.5), (13, 2, 2, 2, "Under", "3.00", False, _at(0), 2.5)])
    got = {r.selection: r for r in bookmakers.arbitrages(quotes, *tables).collect()}
    assert set(got) == {"H", "A"} and {r.line for r in got.values()} == {-0.5}
    assert (got["H"].bookmaker_id, got["A"].bookmaker_id) == (1, 3)
    assert got["H"].stake_share == pytest.approx(2 / 4.2) and got["A"].stake_share == pytest.approx(2.2 / 4.2)
    # Either result pays 4.4 / 4.2 for each unit staked.
    assert got["H"].profit_pct == pytest.approx(100 * (4.4 / 4.2 - 1))


def test_accuracy_counts_the_last_complete_set_before_kick_off(spark, tables):
    price = lambda i, book, odds, hour: [(i + n, 1, book, 1, s, o, False, _at(hour)) for n, (s, o) in enumerate(zip(("Málaga", "Draw", "Ayr"), odds))]
    quotes = quotes_df(spark, price(1, 1, ("2", "4", "4"), 1) + price(11, 1, ("4", "4", "2"), 0) + price(21, 1, ("9", "9"), 2)
                       + price(31, 1, ("9", "9", "1.1"), 11) + price(41, 2, ("2", "4", "4"), 5) + price(51, 3, ("4", "4", "2"), 5))
    got = [tuple(r) for r in bookmakers.bookmaker_accuracy(quotes, *tables, _books(spark, "one", "two")).orderBy("rank").collect()]
    assert [(r[0], r[1], r[2], r[5]) for r in got] == [(1, "one", 1, 1), (2, "two", 1, 2), (3, None, 1, 3)]
    assert [r[3] for r in got] == pytest.approx([math.log(2), math.log(2), math.log(4)])
    assert [r[4] for r in got] == pytest.approx([0.375, 0.375, 0.875])


def test_sharp_prices_carry_over_hours_but_never_back(spark, tables):
    pair = lambda i, book, over, under, hour: [(i, 1, book, 2, "Over", over, False, _at(hour), 2.5), (i + 1, 1, book, 2, "Under", under, False, _at(hour), 2.5)]
    quotes = quotes_df(spark, pair(1, 1, "2", "2", 1) + pair(3, 2, "4", "1.3333", 4.5) + [
        (10, 1, 3, 2, "Over", "2.20", False, _at(0.5), 2.5),   # before any sharp price
        (11, 1, 3, 2, "Over", "2.20", False, _at(1), 2.5),     # at the same moment
        (12, 1, 9, 2, "over ", "2.10", False, _at(4.2), 2.5),  # hours later, by an unknown bookmaker
        (13, 1, 3, 2, "Over", "2.20", False, _at(4.6), 2.5),   # the later sharp price says less
        (14, 1, 3, 2, "Over", "2.20", False, _at(2), 3.5),     # another line
        (15, 1, 3, 2, "Over", "9.00", False, _at(10.5), 2.5)])  # after kick-off
    got = bookmakers.sharp_value(quotes, *tables, _books(spark, "Pinnacle", "betfair", "soft")).collect()
    assert {r.quote_id: (r.selection, round(r.fair_probability, 4), round(r.expected_value, 4)) for r in got} == {
        11: ("Over", 0.5, 0.1), 12: ("Over", 0.5, 0.05)}
    assert {r.odds for r in got} == {Decimal("2.2000"), Decimal("2.1000")}
