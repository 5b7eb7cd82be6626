"""Merging newly fetched extract rows into a stored clean log.

The stored table keeps, per team-game, the first copy in extract order seen
so far, with its SEASON and SRC_ROW and even when it has no result: that is
what a later copy must be judged against. The clean log is that table's rows
with a result, typed and flagged. A merge only touches keys present in the
batch; keys of the stored table that the batch does not mention pass through
unchanged. Merging the same batch twice changes nothing, since the first copy
of a set does not change when rows already in it are added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tipoff.operators import cleaning

KEY = ["GAME_ID", "TEAM_ID"]


def merge_first_copies(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """New first-copy table after applying ``batch`` (raw extract rows) to ``stored``."""
    batch = batch.select(*stored.columns)
    keys = batch.select(*KEY).distinct()
    untouched = stored.join(keys, KEY, "left_anti")
    touched = cleaning.first_copies(stored.join(keys, KEY, "left_semi").unionByName(batch))
    return untouched.unionByName(touched)


def clean_from_first_copies(first: DataFrame) -> DataFrame:
    """The clean log held by a first-copy table."""
    return cleaning.project_available(cleaning.with_flags(cleaning.completed_games(first)))
