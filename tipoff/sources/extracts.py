"""Season extracts of the team-game log.

The original workflow fetched one season at a time from a web service and
stacked the answers. Here the extracts are already in storage, so a season
fetch becomes a pruned scan: the season and league predicates are pushed to the
Parquet reader (and prune folders when the data is partitioned by them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff import config


def season_scan(log: DataFrame, season: str, league: str = config.MAIN_LEAGUE) -> DataFrame:
    """Raw rows of one season extract of one league, as stored (a bag: repeats kept)."""
    return log.where((F.col("SEASON") == F.lit(season)) & (F.col("LEAGUE_ID") == F.lit(league)))


def union_seasons(log: DataFrame, seasons: Sequence[str] = config.FETCH_SEASONS,
                  league: str = config.MAIN_LEAGUE) -> DataFrame:
    """All rows of the listed season extracts of one league, stacked as a bag.

    A season without rows is simply absent. When no listed season has any row
    the job fails, as stacking zero extracts has nothing to return. The check
    stops at the first row found, so it reads next to nothing when data exists.
    """
    stacked = log.where(F.col("SEASON").isin(list(seasons)) & (F.col("LEAGUE_ID") == F.lit(league)))
    if stacked.isEmpty():
        raise ValueError(f"no listed season of league {league} has any extract row")
    return stacked
