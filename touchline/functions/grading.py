"""Bet grading expressions: route by market, read the line, grade by final score.

Rules kept from the original settlement logic:

* The market key and the selection are compared lower-cased.
* The line is the first *unsigned* number in the selection, so ``Home -1.5``
  is graded at 1.5; the default is 2.5 for totals and 0 for handicaps.
* Landing exactly on the line loses; there is no push.
* Handicap sides are chosen by substring: any selection containing ``h`` is
  the home side, else one containing ``a`` is the away side.
* Unknown market keys and unreadable selections are void.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.constants import (AWAY_SELECTIONS, DRAW_SELECTIONS, HANDICAP_MARKETS, HOME_SELECTIONS,
                                 RESULT_MARKETS, TOTALS_MARKETS)
from touchline.functions.outcomes import SIGNED_NUMBER, UNSIGNED_NUMBER, first_number

# First unsigned decimal number in a selection, such as 2.5 in "over 2.5".
LINE_PATTERN = r"(\d+\.?\d*)"


def market_kind(market_key: Column) -> Column:
    """result, totals, handicap or other, from a market key."""
    k = F.lower(market_key)
    return (F.when(k.isin(*RESULT_MARKETS), F.lit("result"))
            .when(k.isin(*TOTALS_MARKETS), F.lit("totals"))
            .when(k.isin(*HANDICAP_MARKETS), F.lit("handicap"))
            .otherwise(F.lit("other")))


def selection_line(selection: Column, default: Column) -> Column:
    """First unsigned number in the selection as a double, else ``default``."""
    found = F.regexp_extract(F.lower(selection), LINE_PATTERN, 1)
    return F.coalesce(found.try_cast("double"), default)


def line_for(kind: Column, selection: Column) -> Column:
    """The line used for grading: default 2.5 for totals, 0 for handicaps."""
    default = F.when(kind == "totals", F.lit(2.5)).when(kind == "handicap", F.lit(0.0))
    return F.when(kind.isin("totals", "handicap"), selection_line(selection, default))


def grade(kind: Column, selection: Column, home: Column, away: Column, line: Column) -> Column:
    """won, lost or void for one bet, given the final score."""
    s = F.lower(selection)
    h = home.cast("double")
    a = away.cast("double")
    result = (F.when(s.isin(*HOME_SELECTIONS), F.when(h > a, "won").otherwise("lost"))
              .when(s.isin(*AWAY_SELECTIONS), F.when(a > h, "won").otherwise("lost"))
              .when(s.isin(*DRAW_SELECTIONS), F.when(h == a, "won").otherwise("lost"))
              .otherwise("void"))
    totals = (F.when(s.contains("over"), F.when(h + a > line, "won").otherwise("lost"))
              .when(s.contains("under"), F.when(h + a < line, "won").otherwise("lost"))
              .otherwise("void"))
    handicap = (F.when(s.contains("h"), F.when(h + line > a, "won").otherwise("lost"))
                .when(s.contains("a"), F.when(a + line > h, "won").otherwise("lost"))
                .otherwise("void"))
    return (F.when(kind == "result", result)
            .when(kind == "totals", totals)
            .when(kind == "handicap", handicap)
            .otherwise(F.lit("void")))


def profit(grade_col: Column, odds: Column, stake: Column) -> Column:
    """Profit of a graded bet as decimal(10,2): (odds-1)*stake, -stake or 0."""
    won = ((odds - F.lit(1)) * stake)
    return (F.when(grade_col == "won", won)
            .when(grade_col == "lost", -stake)
            .otherwise(F.lit(0))).cast("decimal(10,2)")


def grade_by_book_rules(kind: Column, selection: Column, home: Column, away: Column) -> Column:
    """won, lost or void as bookmakers settle: landing on the line is a push, and handicaps keep their sign.

    ``selection`` is trimmed and lower-case. The side of a handicap is its first word.
    """
    h, a = home.cast("double"), away.cast("double")
    side = F.regexp_extract(selection, r"^\S+", 0)
    number = first_number(selection, SIGNED_NUMBER, 0.0)
    goals = h + a - first_number(selection, UNSIGNED_NUMBER, 2.5)
    margin = (F.when((kind == "totals") & selection.contains("over"), goals)
              .when((kind == "totals") & selection.contains("under"), -goals)
              .when((kind == "handicap") & side.isin("home", "h"), h + number - a)
              .when((kind == "handicap") & side.isin("away", "a"), a + number - h))
    return (F.when(kind == "result", grade(kind, selection, home, away, F.lit(None).cast("double")))
            .when(margin > 0, "won").when(margin < 0, "lost").otherwise("void"))
