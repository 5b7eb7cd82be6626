"""Hand-derived expectations on a six-game log and eight scored rows."""

import math

import pytest
from pyspark.sql import functions as F

from builders import SIX_GAMES, extract_frame, extract_rows, game_id
from tipoff.operators import cleaning, features, matchups


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_log(extract_frame(spark, extract_rows(SIX_GAMES))).cache()


def _aaa(df):
    rows = df.where(F.col("TEAM_ID") == 1).orderBy("GAME_DATE").collect()
    return {int(r.GAME_ID): r for r in rows}


def test_form_of_one_team(clean):
    form = _aaa(features.team_form(clean))
    assert form[1].L3_PTS is None and form[1].L10_MARGIN is None and form[1].L3_WIN_PCT is None
    assert form[2].L3_PTS == 100 and form[2].L3_OPP_PTS == 90 and form[2].L3_WIN_PCT == 1
    assert form[4].L3_PTS == 102.5 and form[4].L3_OPP_PTS == 92.5 and form[4].L10_MARGIN == 10
    assert form[5].L3_PTS == 101 and math.isclose(form[5].L3_OPP_PTS, 95.6667, abs_tol=1e-4)
    assert math.isclose(form[5].L3_WIN_PCT, 0.6667, abs_tol=1e-4)
    assert math.isclose(form[5].L10_MARGIN, 5.3333, abs_tol=1e-4)
    assert math.isclose(form[6].L3_PTS, 100.6667, abs_tol=1e-4)
    assert math.isclose(form[6].L3_OPP_PTS, 99.3333, abs_tol=1e-4)
    assert math.isclose(form[6].L3_WIN_PCT, 0.3333, abs_tol=1e-4)
    assert form[6].L10_MARGIN == 3.5


def test_rest_of_one_team(clean):
    tf = _aaa(features.team_features(clean))
    assert [tf[g].REST_DAYS for g in (1, 2, 4, 5, 6)] == [3, 1, 6, 4, 7]
    assert [tf[g].GAMES_LAST_7D for g in (1, 2, 4, 5, 6)] == [0, 1, 2, 2, 2]
    assert [tf[g].BACK_TO_BACK for g in (1, 2, 4, 5, 6)] == [0, 1, 0, 0, 0]


def test_matchups(clean):
    rows = matchups.complete_matchups(matchups.matchup_rows(features.team_features(clean)))
    got = {int(r.GAME_ID): r for r in rows.collect()}
    assert sorted(got) == [3, 4, 5, 6]
    g3, g4, g5, g6 = got[3], got[4], got[5], got[6]
    assert (g3.HOME_WIN, g3.HOME_L10_MARGIN, g3.AWAY_L10_MARGIN) == (1, -10, -10)
    assert (g3.HOME_REST_DAYS, g3.AWAY_REST_DAYS, g3.HOME_GAMES_LAST_7D, g3.AWAY_GAMES_LAST_7D) == (4, 3, 1, 1)
    assert (g4.HOME_WIN, g4.HOME_L10_MARGIN, g4.AWAY_L10_MARGIN) == (0, 10, 0)
    assert (g4.HOME_REST_DAYS, g4.AWAY_REST_DAYS) == (6, 3)
    assert (g5.HOME_WIN, g5.HOME_L10_MARGIN) == (1, -10)
    assert math.isclose(g5.AWAY_L10_MARGIN, 5.3333, abs_tol=1e-4)
    assert (g5.HOME_REST_DAYS, g5.AWAY_REST_DAYS, g5.HOME_GAMES_LAST_7D, g5.AWAY_GAMES_LAST_7D) == (7, 4, 2, 2)
    assert g6.HOME_L10_MARGIN == 3.5 and math.isclose(g6.AWAY_L10_MARGIN, 1.3333, abs_tol=1e-4)
    assert (g6.HOME_REST_DAYS, g6.AWAY_REST_DAYS) == (7, 7)
    # Each side's schedule strength is the other side's margin.
    for r in got.values():
        assert r.HOME_SCHEDULE_STRENGTH == r.AWAY_L10_MARGIN
        assert r.AWAY_SCHEDULE_STRENGTH == r.HOME_L10_MARGIN
    assert game_id(3) == g3.GAME_ID


SCORED = [(0, 0.05), (0, 0.10), (1, 0.35), (0, 0.35), (1, 0.50), (0, 0.65), (1, 0.80), (1, 0.95)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(SCORED, "y int, p double")
