"""Domain constants. Every job takes these as overridable parameters."""

from __future__ import annotations

import datetime as _dt

# Bookmakers whose prices are treated as sharp (efficient), by lower-case key.
SHARP_BOOKMAKERS = ("pinnacle", "sbobet", "betfair", "circa", "bookmaker")

# Value-bet thresholds: minimum expected value, minimum decimal odds, and the
# Kelly divisor (4 = quarter Kelly).
MIN_EV = 0.03
MIN_ODDS = 1.50
KELLY_DIVISOR = 4.0

# Elo settings: starting rating, K factor and logistic scale; no home advantage.
ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0

# Rolling goal-form windows, in matches.
FORM_WINDOWS = (5, 10)

# Freshness lifetimes of landed feeds, in hours.
ODDS_TTL_HOURS = 6
OTHER_FEED_TTL_HOURS = 24

# Default point in time for jobs that would otherwise read the clock.
DEFAULT_AS_OF = _dt.datetime(2025, 3, 1, 0, 0, tzinfo=_dt.timezone.utc)

# Market-key routing for settlement.
RESULT_MARKETS = ("h2h", "1x2", "match_winner")
TOTALS_MARKETS = ("totals", "over_under")
HANDICAP_MARKETS = ("spreads", "handicap")

# Selection spellings for 1X2 grading.
HOME_SELECTIONS = ("home", "h", "1")
AWAY_SELECTIONS = ("away", "a", "2")
DRAW_SELECTIONS = ("draw", "d", "x")

# Season start years covered by the result files.
RESULT_SEASONS = (2021, 2022, 2023)

# Model features in order: goal form, form differences and nets, and pre-match
# Elo. The final score is deliberately not a feature.
MODEL_FEATURES = (
    "home_goals_for_5", "home_goals_against_5", "away_goals_for_5", "away_goals_against_5",
    "home_goals_for_10", "home_goals_against_10", "away_goals_for_10", "away_goals_against_10",
    "goal_form_diff_5", "goal_form_diff_10",
    "home_goal_net_5", "away_goal_net_5", "home_goal_net_10", "away_goal_net_10",
    "home_elo", "away_elo", "elo_diff",
)

# Serving defaults for a side without history: goals for and against per
# match, and the starting rating.
SERVING_DEFAULTS = {
    "home_goals_for": 1.5, "home_goals_against": 1.0,
    "away_goals_for": 1.2, "away_goals_against": 1.3,
    "elo": ELO_START,
}
