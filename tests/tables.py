"""Builders for small warehouse tables used by the tests (rows made up, one case taken over from a worked example)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from touchline.sources.warehouse import SCHEMAS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def fixtures_df(spark, rows):
    """rows: (match_id, external_id, kickoff, status, home_score, away_score[, home_team_id, away_team_id])."""
    full = []
    for r in rows:
        mid, ext, kickoff, status, hs, as_ = r[:6]
        home, away = (r[6], r[7]) if len(r) > 6 else (1, 2)
        full.append((mid, ext, 1, home, away, kickoff, status, hs, as_, None, None, None, None, T0, T0))
    return spark.createDataFrame(full, SCHEMAS["fixtures"])


def markets_df(spark, rows):
    return spark.createDataFrame([(mid, key, key, None, T0) for mid, key in rows], SCHEMAS["markets"])


def bets_df(spark, rows, settled_at=None, model_version="v1"):
    """rows: (bet_id, match_id, market_id, selection, odds, stake, status[, pnl, clv])."""
    full = []
    for r in rows:
        bid, mid, mkt, sel, odds, stake, status = r[:7]
        pnl = Decimal(r[7]) if len(r) > 7 and r[7] is not None else None
        clv = Decimal(r[8]) if len(r) > 8 and r[8] is not None else None
        full.append((bid, mid, mkt, sel, Decimal(odds), Decimal(stake), pnl, Decimal("0.10"), Decimal("0.05"),
                     None, clv, "m", model_version, status, T0, settled_at, None))
    return spark.createDataFrame(full, SCHEMAS["bet_ledger"])


def quotes_df(spark, rows):
    """rows: (quote_id, match_id, bookmaker_id, market_id, selection, odds, is_closing, fetched_at[, point])."""
    full = []
    for r in rows:
        qid, mid, bk, mkt, sel, odds, closing, fetched = r[:8]
        point = r[8] if len(r) > 8 else None
        full.append((qid, mid, bk, mkt, sel, point, Decimal(odds), None, None, closing, fetched, None))
    return spark.createDataFrame(full, SCHEMAS["odds_quotes"])
