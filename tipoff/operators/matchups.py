"""One row per game: the home side's and the away side's pre-game features side by side."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff import config


def matchup_columns(windows: Sequence[int] = config.DEFAULT_WINDOWS) -> list[str]:
    side = config.side_features(windows)
    return (["GAME_ID", "GAME_DATE", "HOME_TEAM", "HOME_WIN"] + [f"HOME_{c}" for c in side]
            + ["AWAY_TEAM"] + [f"AWAY_{c}" for c in side])


def matchup_rows(features: DataFrame, windows: Sequence[int] = config.DEFAULT_WINDOWS) -> DataFrame:
    """Pair every home row with every away row of the same game id; nulls are kept.

    The label and date come from the home row. A game without both a home and
    an away row gives nothing, but its rows still counted in both teams'
    history upstream.
    """
    side = config.side_features(windows)
    home = features.where(F.col("HOME") == 1).select(
        "GAME_ID", "GAME_DATE", F.col("TEAM_ABBREVIATION").alias("HOME_TEAM"),
        F.col("WIN").alias("HOME_WIN"), *[F.col(c).alias(f"HOME_{c}") for c in side],
    )
    away = features.where(F.col("HOME") == 0).select(
        "GAME_ID", F.col("TEAM_ABBREVIATION").alias("AWAY_TEAM"),
        *[F.col(c).alias(f"AWAY_{c}") for c in side],
    )
    return home.join(away, "GAME_ID", "inner").select(*matchup_columns(windows))


def complete_matchups(rows: DataFrame) -> DataFrame:
    """Pairs without any null column: the rows the model can use."""
    return rows.na.drop("any")


def null_count(columns: Sequence[str]):
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in columns])


def incomplete_matchups(rows: DataFrame) -> DataFrame:
    """Pairs with at least one null column, with the number of null columns."""
    n_null = null_count(rows.columns)
    return rows.withColumn("N_NULL", n_null.cast("int")).where(F.col("N_NULL") > 0)
