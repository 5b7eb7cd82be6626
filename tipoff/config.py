"""Names and defaults shared across the library.

The defaults reproduce the original home-win workflow: the 25 regular fetch
seasons of the main league, windows of 3, 5, 10 and 20 games, a rest default of
3 days capped at 7, a hold-out that starts on 2022-10-01 and a boosted-tree
model of 300 depth-4 trees.
"""

from __future__ import annotations

# League code of the main competition.
MAIN_LEAGUE = "00"

# Seasons fetched for the history, oldest first.
FETCH_SEASONS = (
    "2000-01", "2001-02", "2002-03", "2003-04", "2004-05",
    "2005-06", "2006-07", "2007-08", "2008-09", "2009-10",
    "2010-11", "2011-12", "2012-13", "2013-14", "2014-15",
    "2015-16", "2016-17", "2017-18", "2018-19", "2019-20",
    "2020-21", "2021-22", "2022-23", "2023-24", "2024-25",
)

# Columns of a team-game row as the provider sends them, in output order.
LOG_COLUMNS = (
    "GAME_ID", "GAME_DATE", "TEAM_ID", "TEAM_ABBREVIATION",
    "MATCHUP", "WL", "PTS", "FG_PCT", "FG3_PCT", "FT_PCT",
    "REB", "AST", "STL", "BLK", "TOV", "PLUS_MINUS",
)

# Flags derived by cleaning.
FLAG_COLUMNS = ("WIN", "HOME")

CLEAN_COLUMNS = LOG_COLUMNS + FLAG_COLUMNS

DEFAULT_WINDOWS = (3, 5, 10, 20)
DEFAULT_REST_DAYS = 3
MAX_REST_DAYS = 7
FATIGUE_DAYS = 7

# First day of the hold-out games.
DEFAULT_CUT = "2022-10-01"

# Boosted-tree settings: trees, depth, learning rate, row and feature sampling, seed.
MODEL_TREES = 300
MODEL_DEPTH = 4
MODEL_RATE = 0.05
MODEL_ROW_SAMPLE = 0.8
MODEL_FEATURE_SAMPLE = 0.8
MODEL_SEED = 42

# Probabilities are clipped to [eps, 1 - eps] before taking logs.
LOG_LOSS_EPS = 1e-15

CALIBRATION_BINS = 10

# Integer-valued features; every other feature is a double.
INT_FEATURES = ("REST_DAYS", "BACK_TO_BACK", "GAMES_LAST_7D")


def side_features(windows=DEFAULT_WINDOWS) -> list[str]:
    """The 14 per-side model features, in matchup order, for the given windows.

    With the default windows these are the margins, the win shares, the
    10-game points for and against, the schedule strength and the three rest
    measures.
    """
    ws = list(windows)
    cols = [f"L{w}_MARGIN" for w in ws] + [f"L{w}_WIN_PCT" for w in ws]
    mid = 10 if 10 in ws else max(ws)
    cols += [f"L{mid}_PTS", f"L{mid}_OPP_PTS", "SCHEDULE_STRENGTH"]
    cols += list(INT_FEATURES)
    return cols


def model_features(windows=DEFAULT_WINDOWS) -> list[str]:
    """The 28 matchup features fed to the model: home side first, then away."""
    side = side_features(windows)
    return [f"HOME_{c}" for c in side] + [f"AWAY_{c}" for c in side]
