"""Aggregate jobs checked against brute-force computations in pandas.

Approximate statistics (quantile sketches, HyperLogLog distinct counts) are
compared with exact values within their stated error; exact aggregates must
match exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from touchline.operators import market_stats
from touchline.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wh(spark, data_dir, request):
    return Warehouse(spark, f"{data_dir}/{request.param}")


def _kind(selection):
    s = (selection or "").lower() if selection is not None else None
    if s in ("draw", "over", "under"):
        return s
    return "team"


def test_price_quantiles_within_sketch_error(wh):
    got = market_stats.odds_price_quantiles(wh.odds_quotes, wh.markets).toPandas()
    q = wh.odds_quotes.select("market_id", "selection", "odds_decimal").toPandas()
    m = wh.markets.select("market_id", "key").toPandas()
    q = q.merge(m, on="market_id", how="left").rename(columns={"key": "market"})
    q["kind"] = q["selection"].map(_kind)
    q["odds"] = q["odds_decimal"].astype(float)
    for _, row in got.iterrows():
        grp = q[(q["market"].fillna("\0") == (row["market"] if row["market"] is not None else "\0"))
                & (q["kind"] == row["kind"])]
        assert row["quotes"] == len(grp)
        values = np.sort(grp["odds"].dropna().to_numpy())
        n = len(values)
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            if n == 0:
                assert pd.isna(row[col])
                continue
            # The answer is a value of the group whose rank is within n/accuracy (+1) of p*n.
            ranks = np.flatnonzero(values == row[col])
            assert len(ranks), (row["market"], row["kind"], col)
            target = p * n
            assert min(abs(r + 1 - target) for r in ranks) <= n / 10_000 + 1


def test_distinct_events_close_to_exact(wh):
    got = market_stats.distinct_events_by_book(wh.odds_quotes, wh.bookmakers).toPandas()
    got["b"] = got["bookmaker"].fillna("-")
    got["m"] = got["month"].map(lambda d: d.strftime("%Y-%m") if d is not None else "-")
    q = wh.odds_quotes.select("bookmaker_id", "match_id", "fetched_at").toPandas()
    b = wh.bookmakers.select("bookmaker_id", "external_id").toPandas()
    q = q.merge(b, on="bookmaker_id", how="left")
    q["b"] = q["external_id"].fillna("-")
    q["m"] = pd.to_datetime(q["fetched_at"]).dt.strftime("%Y-%m").fillna("-")
    exact = q.groupby(["b", "m"]).agg(quotes_x=("match_id", "size"), matches_x=("match_id", "nunique")).reset_index()
    both = got.merge(exact, on=["b", "m"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all(), both[both["_merge"] != "both"]
    assert (both["quotes"] == both["quotes_x"]).all()
    # rsd 2%: allow four standard deviations.
    assert (abs(both["matches"] - both["matches_x"]) <= np.maximum(1, 0.08 * both["matches_x"])).all()


def test_margin_survives_prices_of_zero(spark):
    from tests.tables import T0, markets_df, quotes_df
    from touchline.operators.market_stats import bookmaker_margin
    from touchline.sources.warehouse import SCHEMAS

    quotes = quotes_df(spark, [(i, m, 5, 1, s, o, False, T0) for i, (m, s, o) in enumerate([
        (1, "A", "2.00"), (1, "Draw", "4.00"), (1, "B", "4.00"),
        (2, "A", "0.00"), (2, "Draw", "4.00"), (2, "B", "4.00")])])
    rows = bookmaker_margin(quotes, spark.createDataFrame([], SCHEMAS["bookmakers"]), markets_df(spark, [(1, "h2h")]))
    assert [tuple(r) for r in rows.collect()] == [(None, "h2h", 1, 0.0)]


def test_margin_with_missing_and_repeated_rows(spark):
    from tests.tables import T0, markets_df, quotes_df
    from touchline.operators.market_stats import bookmaker_margin

    books = spark.createDataFrame([(5, "five"), (6, "six")], "bookmaker_id long, external_id string")
    markets = markets_df(spark, [(1, "h2h"), (2, "totals"), (3, "btts")])
    quotes = quotes_df(spark, [(i, m, b, k, s, o, False, T0, p) for i, (m, b, k, s, o, p) in enumerate([
        # A selection quoted twice counts once, both its prices count; so does the price of a missing selection.
        (1, 5, 1, "A", "4", None), (1, 5, 1, "A", "4", None), (1, 5, 1, "Draw", "4", None), (1, 5, 1, "B", "4", None), (1, 5, 1, None, "2", None),
        (2, 5, 1, "A", "4", None), (2, 5, 1, None, "4", None), (2, 5, 1, "B", "4", None),
        # Lines of 0 and -0 are one, a missing line is another; an unknown match or bookmaker has sets too.
        (1, 6, 2, "Over", "2", 0.0), (1, 6, 2, "Under", "2", -0.0), (1, 6, 2, "Over", "2", None),
        (None, None, 2, "Over", "1.6", 2.5), (None, None, 2, "Under", "1.6", 2.5),
        (1, 6, 3, "Yes", "2", None), (1, 6, 3, "No", "2", None)])])
    margins = lambda *tables: sorted(map(tuple, bookmaker_margin(*tables).collect()), key=str)
    assert margins(quotes, books, markets) == [("five", "h2h", 1, 0.5), ("six", "totals", 1, 0.0), (None, "totals", 1, 0.25)]
    assert margins(quotes, books.union(books), markets) == [("five", "h2h", 2, 0.5), ("six", "totals", 2, 0.0), (None, "totals", 1, 0.25)]
    assert margins(quotes, books, markets.union(markets)) == [("five", "h2h", 1, 2.0), ("six", "totals", 1, 1.0), (None, "totals", 1, 1.5)]
    assert margins(quotes.limit(0), books, markets) == []
