"""Per-entity sequences without one task per entity.

Rolling form and rest are defined over each team's games in date order. The
obvious plan, ``Window.partitionBy(team).orderBy(date)``, sends every row of a
team to one task. That breaks on a catch-all opponent that may hold a third of
all rows. This module gives the same answers with bounded tasks:

1. **Position.** Rows are range-partitioned in the wanted order and numbered
   within each range. A table with one row per range says how many rows come
   before it. Ranges follow the data, so thousands of rows of one entity on one
   day are spread like any others. An entity's rows follow one another.
2. **Chunks.** Positions are cut into fixed-size chunks. The last ``lookback``
   rows of each chunk are copied into the next chunk, flagged as look-back
   rows, so a trailing frame of up to ``lookback`` rows sees exactly the rows
   it would see in one long partition. Windows run per (entity, chunk) and the
   copies are dropped afterwards.

Most entities have far fewer rows than a chunk. They need none of this: one shuffle by
entity brings their rows together, and ``by_size`` tells them from the others.

Where an entity's own numbering is wanted, it starts at the entity's first row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tipoff.session import stage

# Rows per chunk of one entity's sequence. Large enough that ordinary teams
# never split, small enough that one task sorts it comfortably.
DEFAULT_CHUNK_ROWS = 250_000

POS = "_pos"
DAY_ROWS = "_day_rows"
DAY_START = "_day_start"
ROWS_BEFORE_DAY = "_rows_before_day"

# Bits of a generated row id that count the rows of a partition; those above name the partition.
ROW_BITS = 33


def day_totals(rows: DataFrame, entity: str, day: str) -> DataFrame:
    """Rows per (entity, day), the first ``_pos`` among them and the number of the entity's rows on earlier days."""
    daily = rows.groupBy(entity, day).agg(F.count(F.lit(1)).alias(DAY_ROWS), F.min(POS).alias(DAY_START))
    w = Window.partitionBy(entity).orderBy(day)
    earlier = F.sum(DAY_ROWS).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return daily.withColumn(ROWS_BEFORE_DAY, F.coalesce(earlier, F.lit(0)).cast("long"))


def numbered(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_pos``: 1-based position of each row in the order of the given columns.

    The rows are written once in their ranges, as the numbers hold only for one way of cutting them.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stage(ranged.withColumn("_id", F.monotonically_increasing_id()), df.sparkSession, "numbered")
    rows = rows.withColumn("_range", F.shiftright("_id", ROW_BITS))
    # One row for each range.
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return rows.join(F.broadcast(starts), "_range").withColumn(POS, place).drop("_id", "_range", "_before")


def with_position(df: DataFrame, entity: str, day: str, tiebreak: Sequence[str]) -> DataFrame:
    """Add ``_pos``: 1-based position of the row in its entity's (day, *tiebreak) order."""
    rows = numbered(df, [entity, day, *tiebreak])
    starts = rows.groupBy(entity).agg((F.min(POS) - 1).alias("_start"))
    return rows.join(starts, entity).withColumn(POS, F.col(POS) - F.col("_start")).drop("_start")


def chunked(df: DataFrame, lookback: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign chunks by ``_pos`` and copy each chunk's tail into the next as look-back rows.

    Adds ``_chunk`` and ``_lookback`` (true on the copies).
    """
    if chunk_rows <= lookback:
        raise ValueError("chunk_rows must exceed the longest trailing frame")
    home_chunk = F.floor((F.col(POS) - 1) / F.lit(chunk_rows)).cast("long")
    in_tail = ((F.col(POS) - 1) % F.lit(chunk_rows)) >= F.lit(chunk_rows - lookback)
    targets = F.when(in_tail, F.array(home_chunk, home_chunk + 1)).otherwise(F.array(home_chunk))
    return (
        df.withColumn("_chunk", F.explode(targets))
        .withColumn("_lookback", F.col("_chunk") != home_chunk)
    )


def chunk_window(entity: str) -> WindowSpec:
    return Window.partitionBy(entity, "_chunk").orderBy(POS)


def by_size(rows: DataFrame, entity: str, most: int = DEFAULT_CHUNK_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """The rows of entities with up to ``most`` rows, and those of larger ones (None without any).

    ``rows`` should be a written table, as it is read more than once. There is at most one large
    entity for each ``most`` rows, so their names are a short list.
    """
    large = rows.groupBy(entity).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).where(F.col(entity).isNotNull())
    names = [r[0] for r in large.select(entity).collect()]
    if not names:
        return rows, None
    among = F.coalesce(F.col(entity).isin(names), F.lit(False))
    return rows.where(~among), rows.where(among)


def trailing_columns(df: DataFrame, entity: str, day: str, tiebreak: Sequence[str],
                     columns: Callable[[WindowSpec], dict[str, Column]], lookback: int,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add columns whose expressions use frames that reach back at most ``lookback`` rows of the entity.

    ``columns`` maps new names to expressions over the window that it is given. Large entities are cut into chunks
    from the order of all their rows: the rows before a cut that belong to the entity after it are its latest ones.
    """
    def added(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.select("*", *[expr.alias(name) for name, expr in columns(window).items()])

    small, large = by_size(stage(df, df.sparkSession, "sequence"), entity, chunk_rows)
    out = added(small, Window.partitionBy(entity).orderBy(day, *tiebreak))
    if large is None:
        return out
    staged = added(chunked(numbered(large, [entity, day, *tiebreak]), lookback, chunk_rows), chunk_window(entity))
    return out.unionByName(staged.where(~F.col("_lookback")).drop(POS, "_chunk", "_lookback"))
