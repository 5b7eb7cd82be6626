"""Quality and summary jobs over the clean log, the scoreboard snapshots and the extracts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff import config
from tipoff.operators import cleaning, quality
from tipoff.operators.latest import latest_values
from tipoff.plans.collect import clean_frame, union_seasons
from tipoff.session import job_dir
from tipoff.sources import tables

log = logging.getLogger(__name__)


def inconsistent_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.inconsistent_games(clean_frame(spark, data_dir))


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result of the clean log held against the final scores on the day boards."""
    return quality.reconcile(clean_frame(spark, data_dir), tables.line_scores(spark, data_dir))


def incomplete_copy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why extract rows came without a result: what the day boards showed when they were fetched."""
    return quality.incomplete_copies(union_seasons(spark, data_dir), tables.line_scores(spark, data_dir))


def unpaired_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unpaired_games(clean_frame(spark, data_dir))


def _clean_seasons(spark, data_dir):
    return quality.clean_with_season(cleaning.first_copies(union_seasons(spark, data_dir)))


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, wins, losses and win share of each team in each season extract."""
    return quality.team_season_records(_clean_seasons(spark, data_dir))


def home_win_rate_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of home rows that won, per season extract."""
    return quality.home_win_rate_by_season(_clean_seasons(spark, data_dir))


def abbreviation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.abbreviation_history(clean_frame(spark, data_dir))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.margin_quantiles(clean_frame(spark, data_dir))


def unplayed_scheduled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-league scoreboard games without a clean-log result, with their last known status."""
    board = quality.main_league_board(tables.scoreboard(spark, data_dir))
    played = clean_frame(spark, data_dir).select("GAME_ID")
    missing = board.join(played, "GAME_ID", "left_anti")
    latest = latest_values(missing, ["GAME_ID"], ["FETCHED_AT"], ["GAME_DATE", "GAME_STATUS_TEXT"])
    return latest.select("GAME_ID", "GAME_DATE", F.col("GAME_STATUS_TEXT").alias("LAST_STATUS"))


def unscheduled_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-log games that no main-league scoreboard snapshot ever listed."""
    board = quality.main_league_board(tables.scoreboard(spark, data_dir)).select("GAME_ID")
    games = clean_frame(spark, data_dir).groupBy("GAME_ID").agg(
        F.min("GAME_DATE").alias("GAME_DATE"), F.count(F.lit(1)).alias("N_ROWS")
    )
    return games.join(board, "GAME_ID", "left_anti")


def schedule_frame(board: DataFrame, day=None, league: str = config.MAIN_LEAGUE) -> DataFrame:
    """One day's games of a league with home and visiting team ids from the latest snapshot.

    ``day`` defaults to the current date. Among snapshots fetched at the same
    latest time, a non-null team id wins.
    """
    day_col = F.current_date() if day is None else F.to_date(F.lit(str(day)))
    rows = board.where((F.col("GAME_DATE") == day_col) & (F.col("LEAGUE_ID") == F.lit(league)))
    return latest_values(rows, ["GAME_ID"], ["FETCHED_AT"], ["HOME_TEAM_ID", "VISITOR_TEAM_ID"])


def schedule_for_date(spark: SparkSession, data_dir: str, day: str | dt.date | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Write one day's main-league schedule, today's by default (empty on a day without games), and return it."""
    out_dir = out_dir or job_dir(spark, "schedule")
    schedule = schedule_frame(tables.scoreboard(spark, data_dir), day)
    schedule.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
