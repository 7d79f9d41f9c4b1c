"""Price review: ledger and quotes share one vocabulary, and prices are those of the moment."""

import datetime as dt
from decimal import Decimal

from touchline.operators import price_review

from .tables import T0, bets_df, fixtures_df, markets_df, quotes_df

KICKOFF = T0 + dt.timedelta(hours=10)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_hand_worked_case(spark):
    fixtures = fixtures_df(spark, [(1, "x", KICKOFF, "finished", 1, 0)])
    teams = spark.createDataFrame([(1, "Málaga "), (2, "Ayr")], "team_id long, name string")
    markets = markets_df(spark, [(1, "h2h"), (2, "totals"), (3, "spreads"), (4, "btts"), (5, "Match_Winner")])
    # Bets are placed at T0.
    bets = bets_df(spark, [(1, 1, 1, "Home", "2.00", "10", "pending"), (2, 1, 5, " x", "3.00", "10", "won"),
                           (3, 1, 2, "over 2", "2.00", "10", "pending"), (4, 1, 3, "Away +0.25", "2.00", "10", "pending"),
                           (5, 1, 4, "Yes", "2.00", "10", "pending"), (6, 9, 1, "draw", "2.00", "10", "pending"),
                           (7, 1, 3, "home -0", "2.00", "10", "pending")])
    quotes = quotes_df(spark, [
        (1, 1, 1, 1, "MÁLAGA", "2.50", False, _at(-3)), (2, 1, 1, 1, "málaga", "2.10", False, _at(-1)),
        (3, 1, 2, 1, "Málaga", "2.20", False, _at(-2)), (4, 1, 3, 1, "Málaga", "9.00", False, _at(1)),
        (5, 1, 2, 1, "Málaga", "1.60", False, _at(9)), (6, 1, 1, 1, "Málaga", "1.70", False, _at(9)),
        (7, 1, 1, 1, "Málaga", "1.10", False, _at(11)), (8, 1, 1, 1, "Draw", "3.10", False, _at(0)),
        (9, 1, 1, 2, "Over", "1.50", False, _at(-1), 2.5), (10, 1, 1, 2, "Over", "1.20", False, _at(-1), 2.0),
        (11, 1, 1, 3, "Ayr", "1.90", False, _at(-1), 0.25), (12, 9, 1, 1, "Draw", "4.00", False, _at(-1)),
        (13, 1, 1, 3, "Málaga", "1.80", False, _at(2), 0.0)])
    got = {r.bet_id: tuple(r)[1:] for r in price_review.review_prices(bets, quotes, fixtures, teams, markets).collect()}
    d = lambda x: None if x is None else Decimal(x)
    want = {1: ("H", None, "2.2", "1.7", "0.0882"), 2: ("D", None, "3.1", "3.1", "-0.0108"), 3: ("Over", 2.0, "1.2", "1.2", "0.3333"),
            4: ("A", 0.25, "1.9", "1.9", "0.0263"), 5: (None, None, None, None, None), 6: ("D", None, "4.0", None, None),
            7: ("H", 0.0, None, "1.8", "0.0556")}
    assert got == {k: (*v[:2], *map(d, v[2:])) for k, v in want.items()}


def test_a_hot_match_is_not_multiplied(spark, sf001):
    """Bets meet one row per bookmaker and outcome, never all quotes of their match."""
    from touchline.sources.warehouse import Warehouse

    wh = Warehouse(spark, sf001)
    bets = price_review.read_bets(wh.bet_ledger, wh.markets).filter("outcome is not null")
    quotes = price_review.read_quotes(wh.odds_quotes, wh.fixtures, wh.teams, wh.markets)
    books = quotes.select(*price_review.BET_ON, "bookmaker_id").distinct()
    most = books.groupBy(*price_review.BET_ON).count().agg({"count": "max"}).first()[0]
    assert most <= wh.odds_quotes.select("bookmaker_id").distinct().count() < 40
    assert price_review.offered_odds(bets, quotes).count() <= bets.count()
