"""Results against day boards. All games are invented."""

import datetime as dt

from tipoff.operators import quality

BOARD = "GAME_ID string, TEAM_ID long, GAME_STATUS_TEXT string, PTS long, LEAGUE_ID string, FETCHED_AT timestamp_ntz"


def at(hour):
    return dt.datetime(2022, 11, 1) + dt.timedelta(hours=hour)


def test_each_finding(spark):
    clean = [("agree", 1, 1, 90), ("agree", 2, 0, 80), ("points", 1, 1, 90), ("points", 2, 0, None), ("result", 1, 0, 90), ("off", 1, 1, 90),
             ("level", 1, 0, 70), ("level", 2, 0, 70), ("alone", 1, 1, 70)]
    clean = spark.createDataFrame(clean, "GAME_ID string, TEAM_ID long, WIN int, PTS long")
    scores = [("agree", 1, 90), ("agree", 2, 80), ("points", 1, 91), ("points", 2, 80), ("result", 1, 90), ("result", 2, 80), ("level", 1, 70), ("level", 2, 70), ("alone", 1, 70)]
    boards = [(g, t, "Final", p, "00", at(30)) for g, t, p in scores]
    # Earlier scores, one fetched together with the final one, and rows that aren't final scores.
    boards += [("agree", 1, "Final", 88, "00", at(20)), ("agree", 2, "Final", 79, "00", at(30)), ("off", 1, "Halftime", 40, "00", at(40)), ("off", 1, "Final", 90, "10", at(40))]
    boards = spark.createDataFrame(boards, BOARD)
    found = quality.reconcile(clean, boards.union(boards)).collect()
    assert {(r.GAME_ID, r.TEAM_ID): (r.BOARD_WIN, r.FINDING) for r in found} == {
        ("agree", 1): (1, "agree"), ("agree", 2): (0, "agree"), ("points", 1): (1, "points_differ"), ("points", 2): (0, "points_differ"),
        ("result", 1): (1, "result_differs"), ("result", 2): (0, "missing_in_log"), ("off", 1): (None, "missing_on_board"),
        ("level", 1): (0, "agree"), ("level", 2): (0, "agree"), ("alone", 1): (None, "agree"),
    }
    assert len(found) == 10


def test_boards_fetched_later_never_change_the_status(spark):
    rows = spark.createDataFrame([("s", i, "g", 1, None, at(h)) for i, h in enumerate((1, 5, 9))] + [("s", 3, "h", 1, None, at(5)), ("s", 4, "g", 1, "W", at(5))],
                                 "SEASON string, SRC_ROW long, GAME_ID string, TEAM_ID long, WL string, FETCHED_AT timestamp_ntz")
    boards = [("g", 1, status, None, "00", at(h)) for status, h in (("7:30 pm ET", 3), ("End of Q1", 5), ("Halftime", 5))]
    status = lambda shown: {r.SRC_ROW: (r.BOARD_STATUS, r.HAS_FINAL) for r in quality.incomplete_copies(rows.union(rows), spark.createDataFrame(shown, BOARD)).collect()}
    assert status(boards) == {0: (None, False), 1: ("Halftime", False), 2: ("Halftime", False), 3: (None, False)}
    assert status([*boards, ("g", 1, "Final", 90, "00", at(20))]) == {0: (None, True), 1: ("Halftime", True), 2: ("Halftime", True), 3: (None, False)}
