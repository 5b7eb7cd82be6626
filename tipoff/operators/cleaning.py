"""From stacked extracts to the clean team-game log.

Order matters: the first copy of each team-game in extract order is kept
*before* rows without a result are dropped, so a team-game whose first copy was
taken mid-game (no result yet) disappears even when a later copy has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff import config
from tipoff.functions.columns import home_flag, nan_to_null, strict_date, win_flag

KEY = ("GAME_ID", "TEAM_ID")
EXTRACT_ORDER = ("SEASON", "SRC_ROW")


def first_copies(stacked: DataFrame, key=KEY, order=EXTRACT_ORDER) -> DataFrame:
    """One row per key: the row that comes first in extract order.

    Rows equal in (SEASON, SRC_ROW) are copies of one stored row, so exact
    repeats count once. The window is partitioned by the team-game key, which
    holds a handful of copies at most, so no partition grows with the data.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return stacked.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def completed_games(df: DataFrame) -> DataFrame:
    """Team-game rows that have a result, whatever its text."""
    return df.where(F.col("WL").isNotNull())


def with_flags(df: DataFrame) -> DataFrame:
    """Parse the date, add the win and home flags and turn NaN doubles into nulls."""
    out = df.withColumn("GAME_DATE", strict_date("GAME_DATE", result="WL"))
    out = out.withColumn("WIN", win_flag("WL")).withColumn("HOME", home_flag("MATCHUP"))
    for name, dtype in out.dtypes:
        if dtype == "double":
            out = out.withColumn(name, nan_to_null(name))
    return out


def project_available(df: DataFrame, columns=config.CLEAN_COLUMNS) -> DataFrame:
    """Keep the listed columns that the frame has, in list order; absent ones are skipped."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def clean_log(stacked: DataFrame) -> DataFrame:
    """The clean log: first copies, with a result, typed and flagged, in the provider's columns."""
    return project_available(with_flags(completed_games(first_copies(stacked))))


def lost_team_games(stacked: DataFrame, key=KEY, order=EXTRACT_ORDER) -> DataFrame:
    """Team-games dropped because their first copy had no result while a later one did.

    One grouped pass per key: the first row in extract order, the first row
    that has a result, and the number of distinct stored rows.
    """
    order_cols = [F.col(c) for c in order]
    with_result = F.when(F.col("WL").isNotNull(), F.struct(*order_cols, F.col("WL").alias("WL")))
    grouped = stacked.groupBy(*key).agg(
        F.min(F.struct(*order_cols, F.col("WL").isNull().alias("no_result"))).alias("_first"),
        F.min(with_result).alias("_first_result"),
        F.count_distinct(*order_cols).alias("N_COPIES"),
    )
    return grouped.where(
        F.col("_first.no_result") & F.col("_first_result").isNotNull()
    ).select(*key, "N_COPIES", F.col("_first_result.WL").alias("WL_LATER"))
