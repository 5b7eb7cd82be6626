"""Small hand-made game logs for tests.

All teams, games and scores here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tipoff.sources.tables import GAME_LOG_SCHEMA

TEAM_IDS = {"AAA": 1, "BBB": 2, "CCC": 3, "DDD": 4}

# The six-game log: (game, date, home, away, home points, away points).
SIX_GAMES = [
    (1, "2022-09-20", "AAA", "BBB", 100, 90),
    (2, "2022-09-21", "CCC", "AAA", 95, 105),
    (3, "2022-09-24", "BBB", "CCC", 110, 100),
    (4, "2022-09-27", "AAA", "BBB", 98, 102),
    (5, "2022-10-01", "CCC", "AAA", 101, 99),
    (6, "2022-10-20", "AAA", "BBB", 120, 100),
]


def game_id(n: int) -> str:
    return str(n).zfill(10)


def extract_rows(games, season: str = "2022-23", league: str = "00") -> list[tuple]:
    """Two raw extract rows per game, home first, in the stored column order."""
    rows = []
    src = 0
    for g, day, home, away, hp, ap in games:
        for team, opp, pts, opp_pts, is_home in ((home, away, hp, ap, True), (away, home, ap, hp, False)):
            matchup = f"{team} vs. {opp}" if is_home else f"{team} @ {opp}"
            wl = "W" if pts > opp_pts else "L"
            rows.append((
                game_id(g), day, TEAM_IDS[team], team, matchup, wl, pts,
                0.45, 0.35, 0.75, 40, 20, 7, 5, 12, float(pts - opp_pts),
                season, league, src, dt.datetime.fromisoformat(day) + dt.timedelta(days=1),
            ))
            src += 1
    return rows


def extract_frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, GAME_LOG_SCHEMA)


def write_tables(spark: SparkSession, folder: str, rows) -> str:
    """Write a game_log table built from extract rows into ``folder``; returns the folder."""
    extract_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/game_log.parquet")
    return folder
