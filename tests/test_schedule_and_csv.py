"""Features of a day's schedule, its default day, and CSV folders. All rows are invented for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from builders import SIX_GAMES, extract_frame, extract_rows
from tipoff.operators import cleaning
from tipoff.plans import modelling, quality
from tipoff.sources.csv_text import read_csv_by_name


def test_games_of_one_day_share_the_form_before_it(spark):
    log = cleaning.first_copies(extract_frame(spark, extract_rows(SIX_GAMES)))
    history = cleaning.project_available(cleaning.with_flags(cleaning.completed_games(log)))
    history = history.select("GAME_ID", "GAME_DATE", "TEAM_ID", "TEAM_ABBREVIATION", "PTS", "PLUS_MINUS", "WIN", "HOME")
    teams = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, None)], "TEAM_ID long, TEAM_ABBREVIATION string")
    games = [("g1", 1, 2), ("g2", 3, 1), ("g3", 1, None), ("g4", 4, 1)]
    schedule = spark.createDataFrame(games, "GAME_ID string, HOME_TEAM_ID long, VISITOR_TEAM_ID long")
    found = {r.GAME_ID: r for r in modelling.day_features(spark, history, schedule, teams, "2022-10-22").collect()}
    assert set(found) == {"g1", "g2", "g3", "g4"}
    first = found["g1"]
    # The last three games of AAA brought 98, 99 and 120 points against 102, 101 and 100.
    assert abs(first.HOME_L3_MARGIN - (317 - 303) / 3) < 1e-9
    assert first.HOME_L3_MARGIN == found["g2"].AWAY_L3_MARGIN == found["g3"].HOME_L3_MARGIN
    assert first.HOME_REST_DAYS == found["g2"].AWAY_REST_DAYS == 2
    assert first.HOME_SCHEDULE_STRENGTH == first.AWAY_L10_MARGIN
    assert found["g3"].AWAY_L3_MARGIN is None and found["g4"].HOME_L3_MARGIN is None


def test_schedule_defaults_to_today(spark):
    today = spark.range(1).select(F.current_date()).first()[0]
    rows = [(g, day, "00", 1, 2, dt.datetime(2024, 1, 1)) for g, day in (("now", today), ("then", today - dt.timedelta(days=1)))]
    board = spark.createDataFrame(rows, "GAME_ID string, GAME_DATE date, LEAGUE_ID string, HOME_TEAM_ID long, VISITOR_TEAM_ID long, FETCHED_AT timestamp")
    assert [r.GAME_ID for r in quality.schedule_frame(board).collect()] == ["now"]


def test_csv_files_of_one_folder_may_order_columns_differently(spark, tmp_path):
    folder = tmp_path / "two%41 files"
    folder.mkdir()
    (folder / "a.csv").write_text("ID,PTS,NAME\n001,7,x\n")
    (folder / "b.csv").write_text("NAME,ID,PTS\ny,002,8\n")
    (folder / "c.csv").write_text("PTS,ID\n9,003\n")
    found = read_csv_by_name(spark, str(folder), {"ID": "string", "NAME": "string", "PTS": "long"})
    assert sorted(map(tuple, found.collect())) == [("001", "x", 7), ("002", "y", 8), ("003", None, 9)]
