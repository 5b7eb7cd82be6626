"""Latest snapshot per key.

Snapshots of the same object (a scoreboard line, a forecast) arrive several
times. The latest one is found with a grouped maximum over a struct that starts
with the ordering fields, which Spark aggregates partially on each partition
before the shuffle, so a key with many snapshots never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_values(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """Per key, each value column taken from the rows with the greatest ``order``.

    Among rows tied on ``order``, a non-null value wins over a null one (and
    the greatest non-null value over smaller ones, so the pick is stable).
    """
    aggs = []
    for v in values:
        pick = F.max(F.struct(*[F.col(o) for o in order], F.col(v).isNotNull().alias("_has"), F.col(v).alias("_v")))
        aggs.append(pick.getField("_v").alias(v))
    return df.groupBy(*key).agg(*aggs)
