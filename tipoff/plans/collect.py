"""Collection jobs: from stored season extracts to the clean team-game log.

Every function here takes a session and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tipoff import config
from tipoff.operators import cleaning, sequence
from tipoff.session import job_dir
from tipoff.sources import extracts, tables
from tipoff.sources.csv_text import read_csv_by_name, write_csv

log = logging.getLogger(__name__)

# Season used when a single extract is scanned without naming one.
EXAMPLE_SEASON = "2012-13"


def season_scan(spark: SparkSession, data_dir: str, season: str = EXAMPLE_SEASON,
                league: str = config.MAIN_LEAGUE) -> DataFrame:
    """Raw rows of one season extract of one league, as stored."""
    return extracts.season_scan(tables.game_log(spark, data_dir), season, league)


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 fetch-season extracts of the main league stacked into one bag of rows."""
    return extracts.union_seasons(tables.game_log(spark, data_dir))


def dedup_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (GAME_ID, TEAM_ID): the first copy in (SEASON, SRC_ROW) order."""
    return cleaning.first_copies(union_seasons(spark, data_dir))


def completed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copies that carry a result."""
    return cleaning.completed_games(dedup_team_games(spark, data_dir))


def win_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    from tipoff.functions.columns import win_flag as flag
    return completed_games(spark, data_dir).select("GAME_ID", "TEAM_ID", "WL", flag("WL").alias("WIN"))


def parse_game_date(spark: SparkSession, data_dir: str) -> DataFrame:
    from tipoff.functions.columns import strict_date
    return completed_games(spark, data_dir).select("GAME_ID", "TEAM_ID", strict_date("GAME_DATE").alias("GAME_DATE"))


def home_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    from tipoff.functions.columns import home_flag as flag
    return completed_games(spark, data_dir).select("GAME_ID", "TEAM_ID", "MATCHUP", flag("MATCHUP").alias("HOME"))


def project_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged completed rows cut down to the provider's columns that are present."""
    return cleaning.project_available(cleaning.with_flags(completed_games(spark, data_dir)))


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log as a lazy DataFrame, for jobs that build on it."""
    return cleaning.clean_log(union_seasons(spark, data_dir))


def clean_with(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """The clean log with a further column of the extract row that each of its rows comes from."""
    rows = cleaning.with_flags(completed_games(spark, data_dir))
    return cleaning.project_available(rows, (*config.CLEAN_COLUMNS, column))


def lost_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-games lost because their first copy had no result while a later copy did."""
    return cleaning.lost_team_games(union_seasons(spark, data_dir))


def profile(dedup: DataFrame) -> DataFrame:
    """Rows before and after the result filter, date range and exact distinct games.

    One aggregate pass over the deduplicated rows: the clean-log figures look
    only at rows with a result.
    """
    from tipoff.functions.columns import strict_date
    done = F.col("WL").isNotNull()
    day = F.when(done, strict_date("GAME_DATE"))
    return dedup.agg(
        F.count(F.lit(1)).alias("ROWS_BEFORE"),
        F.count(F.when(done, F.lit(1))).alias("ROWS_AFTER"),
        F.min(day).alias("FIRST_DATE"),
        F.max(day).alias("LAST_DATE"),
        F.count_distinct(F.when(done, F.col("GAME_ID"))).alias("GAMES"),
    )


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(dedup_team_games(spark, data_dir))


def save_clean_log(stacked: DataFrame, out_dir: str) -> dict[str, int | dt.date | None]:
    """Write the clean log of stacked extracts as Parquet, replacing what was in ``out_dir``, and return its profile.

    Rows before cleaning are counted as they pass by on the way to the table; all else is read from it.
    """
    passed = Observation("clean log")
    dedup = cleaning.first_copies(stacked).observe(passed, F.count(F.lit(1)).alias("ROWS_BEFORE"))
    cleaning.project_available(cleaning.with_flags(cleaning.completed_games(dedup))).write.mode("overwrite").parquet(out_dir)
    figures = stacked.sparkSession.read.parquet(out_dir).agg(
        F.count(F.lit(1)).alias("ROWS_AFTER"), F.min("GAME_DATE").alias("FIRST_DATE"), F.max("GAME_DATE").alias("LAST_DATE"),
        F.count_distinct("GAME_ID").alias("GAMES"),
    ).first()
    return passed.get | figures.asDict()


def clean_game_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the clean log, write it, report its profile and return the written table.

    Seasons without rows are skipped; the job fails when none has rows.
    Reading the written table back cuts the lineage for later stages.
    """
    out_dir = out_dir or job_dir(spark, "clean_game_log")
    log.info("clean game log at %s: %s", out_dir, save_clean_log(union_seasons(spark, data_dir), out_dir))
    return spark.read.parquet(out_dir)


def write_clean_log_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean log as header CSV, replacing the folder, and read it back by name."""
    out_dir = out_dir or job_dir(spark, "clean_game_log_csv")
    write_csv(clean_frame(spark, data_dir), out_dir)
    return read_csv_by_name(spark, out_dir, CLEAN_TYPES)


CLEAN_TYPES = {
    "GAME_ID": "string", "GAME_DATE": "date", "TEAM_ID": "bigint", "TEAM_ABBREVIATION": "string",
    "MATCHUP": "string", "WL": "string", "PTS": "bigint", "FG_PCT": "double", "FG3_PCT": "double",
    "FT_PCT": "double", "REB": "bigint", "AST": "bigint", "STL": "bigint", "BLK": "bigint",
    "TOV": "bigint", "PLUS_MINUS": "double", "WIN": "int", "HOME": "int",
}


def chronological_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean log rows numbered 1.. by (GAME_DATE, GAME_ID, TEAM_ID).

    The numbering is global, so rows are numbered within ranges of that order; no
    single task ever holds the whole log, or all games of a date.
    """
    clean = clean_frame(spark, data_dir).select("GAME_ID", "TEAM_ID", "GAME_DATE")
    rows = sequence.numbered(clean, ["GAME_DATE", "GAME_ID", "TEAM_ID"])
    return rows.select(F.col(sequence.POS).alias("ROW_NUM"), "GAME_ID", "TEAM_ID", "GAME_DATE")


def earliest_games(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n clean log rows by (GAME_DATE, GAME_ID, TEAM_ID); a top-n, so each task keeps n rows."""
    return clean_frame(spark, data_dir).orderBy("GAME_DATE", "GAME_ID", "TEAM_ID").limit(n)


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fetch-list season and competition; MISSING marks seasons with no extract rows."""
    cal = tables.seasons(spark, data_dir).where(F.col("IN_FETCH_LIST")).select("SEASON", "LEAGUE_ID").distinct()
    counts = tables.game_log(spark, data_dir).groupBy("SEASON", "LEAGUE_ID").agg(F.count(F.lit(1)).alias("ROWS"))
    return cal.join(counts, ["SEASON", "LEAGUE_ID"], "left").select(
        "SEASON", "LEAGUE_ID", F.coalesce("ROWS", F.lit(0)).cast("long").alias("ROWS"),
        (F.coalesce("ROWS", F.lit(0)) == 0).alias("MISSING"),
    )


def late_fetches(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per season: rows, rows fetched more than a week after the game, and the longest delay in days."""
    from tipoff.functions.columns import strict_date
    gl = tables.game_log(spark, data_dir)
    # Whole days from 00:00 of the game date, rounded down, equal the calendar-day
    # difference of the fetch time's date; no time zone is involved.
    delay = F.datediff(F.to_date(F.col("FETCHED_AT")), strict_date("GAME_DATE")).cast("long")
    return gl.withColumn("_delay", delay).groupBy("SEASON").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count(F.when(F.col("_delay") > late_after_days, True)).alias("LATE_ROWS"),
        F.max("_delay").alias("MAX_DELAY_DAYS"),
    )


def approx_distinct_games(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct game ids per competition and season extract.

    Uses mergeable HLL sketches (Apache DataSketches): each partition builds a
    bounded sketch of 2**lg_k registers per group and the shuffle only moves
    sketches. Small groups are counted exactly (the sketch keeps the hashes
    themselves until it fills); large ones have a relative standard error of
    about 1.04 / sqrt(2**lg_k), under 1% by default.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg("GAME_ID", lg_k))
    return tables.game_log(spark, data_dir).groupBy("LEAGUE_ID", "SEASON").agg(
        est.cast("double").alias("APPROX_GAMES")
    )
