"""Outside win-probability forecasts.

A forecast counts only if it was published before the day of the game and
gives a probability in [0, 1]. Percent-style values above 1 are rejected, not
rescaled, and the last valid forecast of each source for a game is the one
scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_forecast(p: str = "P_HOME", issued: str = "ISSUED_AT", game_date: str = "GAME_DATE"):
    """A probability in [0, 1] issued before 00:00 of the game date."""
    start = F.col(game_date).cast("timestamp_ntz")
    return (
        F.col(p).isNotNull() & ~F.isnan(F.col(p)) & (F.col(p) >= 0) & (F.col(p) <= 1)
        & (F.col(issued) < start)
    )


def latest_valid(forecasts: DataFrame, games: DataFrame, carry=()) -> DataFrame:
    """Per (GAME_ID, SOURCE), the valid forecast with the latest ISSUED_AT, ties to the larger id.

    ``games`` holds GAME_ID, GAME_DATE and any ``carry`` columns, which are
    constant per game and kept. The choice is a grouped maximum, so repeated
    revisions of a busy game are combined before the shuffle.
    """
    cols = ["GAME_ID", "GAME_DATE", *carry]
    joined = forecasts.join(games.select(*cols), "GAME_ID", "inner").where(valid_forecast())
    best = F.max(F.struct("ISSUED_AT", "FORECAST_ID", "P_HOME")).alias("_best")
    kept = [F.max(c).alias(c) for c in cols[1:]]
    return joined.groupBy("GAME_ID", "SOURCE").agg(best, *kept).select(
        "GAME_ID", "SOURCE", *cols[1:],
        F.col("_best.FORECAST_ID").alias("FORECAST_ID"), F.col("_best.P_HOME").alias("P_HOME"),
    )


def scored_forecasts(forecasts: DataFrame, games: DataFrame) -> DataFrame:
    """Latest valid forecast per game and source with the game's date and home result Y."""
    best = latest_valid(forecasts, games, carry=("Y",))
    return best.select("GAME_ID", "SOURCE", "GAME_DATE", "Y", F.col("P_HOME").alias("P"))
