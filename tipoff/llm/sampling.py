"""Bounded samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by the hash of ``key``; rows without a key are left out.

    Only the key column is ordered. The chosen keys, at most ``rows`` of them, are the
    broadcast side of the join that fetches the rest of their rows.
    """
    name = unused(df, "chosen")
    chosen = df.where(F.col(key).isNotNull()).select(F.col(key).alias(name)).orderBy(F.xxhash64(name), name).limit(rows)
    return df.join(F.broadcast(chosen), F.col(key) == F.col(name), "left_semi").limit(rows)


def sample_by_group(df: DataFrame, group: str, by: list[str], rows: int) -> DataFrame:
    """About ``rows`` rows for each value of ``group``, chosen by the hash of the columns ``by``; all rows of values that have no more.

    Rows without a group are left out. Only the sizes of groups are gathered, so a large group stays spread over its tasks.
    """
    name, size = unused(df, "group"), unused(df, "size")
    sizes = df.groupBy(F.col(group).alias(name)).agg(F.count("*").alias(size))
    place = F.pmod(F.xxhash64(*by), F.lit(1 << 32)) / F.lit(float(1 << 32))
    return df.join(F.broadcast(sizes), F.col(group) == F.col(name)).where(place * F.col(size) < rows).select(df.columns)
