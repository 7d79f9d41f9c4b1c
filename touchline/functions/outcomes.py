"""One vocabulary for what a bet and a quote are on: H, D, A, Over or Under, and a line.

The ledger writes ``Home -1.5`` or ``1``, the odds history names the team. Both
are read through these expressions before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.constants import AWAY_SELECTIONS, DRAW_SELECTIONS, HOME_SELECTIONS

UNSIGNED_NUMBER = r"(\d+(?:\.\d+)?)"
SIGNED_NUMBER = r"([+-]?\d+(?:\.\d+)?)"


def first_number(text: Column, pattern: str, default: float) -> Column:
    # Adding 0 turns a line of -0 into 0.
    return F.coalesce(F.regexp_extract(text, pattern, 1).try_cast("double") + 0.0, F.lit(default))


def bet_outcome(kind: Column, text: Column) -> Column:
    """Outcome of a ledger selection (trimmed, lower-case); null if it cannot be read."""
    return (F.when((kind == "result") & text.isin(*HOME_SELECTIONS), "H")
            .when((kind == "result") & text.isin(*AWAY_SELECTIONS), "A")
            .when((kind == "result") & text.isin(*DRAW_SELECTIONS), "D")
            .when((kind == "totals") & text.contains("over"), "Over")
            .when((kind == "totals") & text.contains("under"), "Under")
            .when((kind == "handicap") & text.startswith("home"), "H")
            .when((kind == "handicap") & text.startswith("away"), "A"))


def bet_line(kind: Column, text: Column) -> Column:
    """Line of a ledger selection: goals for totals (2.5 unless named), the side's signed handicap (0 unless named)."""
    return (F.when(kind == "totals", first_number(text, UNSIGNED_NUMBER, 2.5))
            .when(kind == "handicap", first_number(text, SIGNED_NUMBER, 0.0)))


def quote_outcome(text: Column, home: Column, away: Column) -> Column:
    """Outcome of a quoted selection; all three are name keys. Null if it is neither a team of the match nor a known word."""
    return (F.when(text == home, "H").when(text == away, "A").when(text == "draw", "D")
            .when(text == "over", "Over").when(text == "under", "Under"))
