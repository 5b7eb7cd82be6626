"""Readers for the stored tables: team-game extracts, scoreboard snapshots, line scores,
outside forecasts, the team directory and the season calendar.

Each table is a Parquet dataset (a file or a folder of files) named after the
table inside a data folder. Reads are lazy, so filters and column selections
of later steps reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GAME_LOG = "game_log"
SCOREBOARD = "scoreboard"
FORECASTS = "forecasts"
LINE_SCORES = "line_scores"
TEAMS = "teams"
SEASONS = "seasons"

# Declared schema of a stored team-game extract row.
GAME_LOG_SCHEMA = T.StructType([
    T.StructField("GAME_ID", T.StringType()),
    T.StructField("GAME_DATE", T.StringType()),
    T.StructField("TEAM_ID", T.LongType()),
    T.StructField("TEAM_ABBREVIATION", T.StringType()),
    T.StructField("MATCHUP", T.StringType()),
    T.StructField("WL", T.StringType()),
    T.StructField("PTS", T.LongType()),
    T.StructField("FG_PCT", T.DoubleType()),
    T.StructField("FG3_PCT", T.DoubleType()),
    T.StructField("FT_PCT", T.DoubleType()),
    T.StructField("REB", T.LongType()),
    T.StructField("AST", T.LongType()),
    T.StructField("STL", T.LongType()),
    T.StructField("BLK", T.LongType()),
    T.StructField("TOV", T.LongType()),
    T.StructField("PLUS_MINUS", T.DoubleType()),
    T.StructField("SEASON", T.StringType()),
    T.StructField("LEAGUE_ID", T.StringType()),
    T.StructField("SRC_ROW", T.LongType()),
    T.StructField("FETCHED_AT", T.TimestampNTZType()),
])

SCOREBOARD_SCHEMA = T.StructType([
    T.StructField("GAME_ID", T.StringType()),
    T.StructField("GAME_DATE", T.DateType()),
    T.StructField("GAME_SEQUENCE", T.IntegerType()),
    T.StructField("GAME_STATUS_TEXT", T.StringType()),
    T.StructField("HOME_TEAM_ID", T.LongType()),
    T.StructField("VISITOR_TEAM_ID", T.LongType()),
    T.StructField("LEAGUE_ID", T.StringType()),
    T.StructField("SEASON", T.StringType()),
    T.StructField("FETCHED_AT", T.TimestampNTZType()),
])

FORECAST_SCHEMA = T.StructType([
    T.StructField("FORECAST_ID", T.LongType()),
    T.StructField("GAME_ID", T.StringType()),
    T.StructField("SOURCE", T.StringType()),
    T.StructField("ISSUED_AT", T.TimestampNTZType()),
    T.StructField("P_HOME", T.DoubleType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table in a data folder on any file system: ``name.parquet`` if present, else ``name``."""
    base = data_dir.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.read.parquet(f"{base}/{name}")


def game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GAME_LOG)


def scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCOREBOARD)


def line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINE_SCORES)


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORECASTS)


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEAMS)


def seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SEASONS)
