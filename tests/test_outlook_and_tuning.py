"""Win totals of coming games, and the choice of model settings."""

import datetime as dt
from dataclasses import replace
from itertools import product
from math import prod

import numpy as np
import pytest
from pyspark.sql import functions as F
from tipoff.operators.wintotals import win_totals
from tipoff.plans import outlook
from tipoff.sources import tables


def enumerated(chances):
    """Weight of each number of wins, from all combinations of results."""
    weights = [0.0] * (len(chances) + 1)
    for results in product((0, 1), repeat=len(chances)):
        weights[sum(results)] += prod(p if won else 1 - p for p, won in zip(chances, results))
    return weights


def test_win_totals_match_enumeration(spark):
    rng = np.random.default_rng(4)
    chances = {1: [0.3], 2: [0.0, 1.0, 1.0], 3: [0.95], 4: rng.random(9).tolist(), 5: [0.5] * 10}
    rows = [(team, p) for team, own in chances.items() for p in own]
    found = {r.TEAM_ID: r for r in win_totals(spark.createDataFrame(rows, "TEAM_ID long, CHANCE double").repartition(5)).collect()}
    assert found.keys() == chances.keys()
    for team, own in chances.items():
        upto = np.cumsum(enumerated(own)) + 1e-12
        right = [int((upto >= share).argmax()) for share in (0.05, 0.95)]
        assert [found[team].LOW_WINS, found[team].HIGH_WINS] == right
        assert found[team].GAMES == len(own) and found[team].EXPECTED_WINS == pytest.approx(sum(own))


def test_win_totals_of_very_many_games(spark):
    found = win_totals(spark.range(200_000).select(F.lit(1).alias("TEAM_ID"), F.lit(0.5).alias("CHANCE"))).first()
    spread = 1.6449 * (200_000 * 0.25) ** 0.5
    assert found.LOW_WINS == pytest.approx(100_000 - spread, abs=1) and found.HIGH_WINS == pytest.approx(100_000 + spread, abs=1)


def test_only_open_games_with_two_teams_are_to_come(spark):
    day, late = dt.date(2024, 1, 5), dt.datetime(2024, 1, 4)
    rows = [
        ("open", day, 1, "7:00 pm", 1, 2, "00", "s", late), ("over", day, 1, "7:00 pm", 1, 2, "00", "s", late),
        ("over", day, 1, "Final", 1, 2, "00", "s", late + dt.timedelta(1)), ("off", day, 1, "PPD", 1, 2, "00", "s", late),
        ("self", day, 1, "7:00 pm", 1, 1, "00", "s", late), ("half", day, 1, "7:00 pm", 1, None, "00", "s", late),
        ("past", dt.date(2024, 1, 3), 1, "7:00 pm", 1, 2, "00", "s", late), ("other", day, 1, "7:00 pm", 1, 2, "10", "s", late),
    ]
    board = spark.createDataFrame(rows, tables.SCOREBOARD_SCHEMA)
    assert [r.GAME_ID for r in outlook.coming_games(board, dt.date(2024, 1, 3)).collect()] == ["open"]


def test_features_of_coming_games(spark):
    """Team 1 has won twice, team 2 has lost twice, team 3 is new. All games are made up for the test."""
    day = lambda n: dt.date(2024, 1, n)
    columns = "GAME_ID string, TEAM_ID long, GAME_DATE date, TEAM_ABBREVIATION string, PTS long, PLUS_MINUS double, WIN int, HOME int"
    log = [row for n in (1, 3) for row in ((str(n), 1, day(n), "A", 100, 10.0, 1, 1), (str(n), 2, day(n), "B", 90, -10.0, 0, 0))]
    history = spark.createDataFrame(log, columns)
    games = spark.createDataFrame([("a", day(5), 1, 2), ("b", day(6), 3, 1)], "GAME_ID string, GAME_DATE date, HOME_TEAM_ID long, VISITOR_TEAM_ID long")
    found = {r.GAME_ID: r for r in outlook.coming_features(history, games, day(3)).collect()}
    assert (found["a"].HOME_L3_MARGIN, found["a"].AWAY_L3_MARGIN, found["a"].AWAY_L20_WIN_PCT) == (10, -10, 0)
    assert (found["a"].HOME_REST_DAYS, found["b"].AWAY_REST_DAYS, found["b"].HOME_REST_DAYS) == (2, 1, 3)
    assert (found["b"].AWAY_BACK_TO_BACK, found["b"].AWAY_GAMES_LAST_7D) == (1, 3)
    assert found["b"].HOME_L3_MARGIN is None and found["b"].AWAY_L3_MARGIN == 10
