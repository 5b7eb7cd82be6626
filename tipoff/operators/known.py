"""Form from the results that were known on the morning of each game.

A result that was fetched later is passed over and takes no place among a team's last games.
So the last games known before a day can lie any number of games back, and a window of a fixed number of
rows doesn't hold them. Instead, each result enters on the first day that may use it:
the day after the game, or after it was fetched, if that was later. What is known only grows
from day to day, so of the results that enter on one day, the last 20 are all that is ever needed.
These few rows go to every stretch of the team's games, and each stretch is walked through once.

A result fetched before its own day counts for later games of that same day as well.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff import config
from tipoff.functions.columns import opponent_points
from tipoff.operators import sequence as seq
from tipoff.operators.features import DAY, FORM_INPUT, TEAM, form_columns
from tipoff.session import stage

VALUES = ["PTS", "OPP_PTS", "WIN"]


def form_as_known(clean: DataFrame, windows: Sequence[int] = config.DEFAULT_WINDOWS, chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Like ``team_form``, but over the last games of each team that had been fetched before 00:00 of the row's date.

    ``clean`` has FETCHED_AT besides the clean log's columns. Form is null where no earlier result was known.
    """
    most = max(windows)
    known_from = F.date_add(F.to_date("FETCHED_AT"), 1)
    base = clean.select(*FORM_INPUT, opponent_points().alias("OPP_PTS"), (known_from <= F.col(DAY)).alias("_early"),
                        F.greatest(known_from, F.date_add(DAY, 1)).alias("_enters"))
    rows = seq.with_position(base, TEAM, DAY, ["GAME_ID"]).withColumn("_chunk", F.floor((F.col(seq.POS) - 1) / chunk_rows))
    rows = stage(rows, clean.sparkSession, "known_rows")
    # At most ``most`` rows for each day of a team's stretch.
    latest = F.row_number().over(Window.partitionBy(TEAM, "_chunk", "_enters", "_early").orderBy(F.desc(seq.POS)))
    entering = rows.withColumn("_latest", latest).where(F.col("_latest") <= most).select(TEAM, seq.POS, DAY, "_chunk", "_enters", "_early", *VALUES)
    stretches = rows.select(TEAM, F.col("_chunk").alias("_into")).distinct()
    entering = stage(entering.join(stretches, TEAM).where("_chunk <= _into"), clean.sparkSession, "known_results")

    def walk(games: pd.DataFrame, results: pd.DataFrame) -> pd.DataFrame:
        games, results = games.sort_values(seq.POS), results.sort_values("_enters")
        chunk = games["_chunk"].iloc[0]
        ahead = list(results[["_enters", seq.POS, *VALUES]].itertuples(index=False, name=None))[::-1]
        before = results[results["_early"] & (results["_chunk"] < chunk)].sort_values(seq.POS)
        known, today, day, form, out = [], [], None, None, []
        for now, early, *own in games[[DAY, "_early", seq.POS, *VALUES]].itertuples(index=False, name=None):
            if now != day:
                entered = []
                while ahead and ahead[-1][0] <= now:
                    entered.append(ahead.pop()[1:])
                known = sorted(known + entered)[-most:]
                today = list(before[before[DAY] == now][[seq.POS, *VALUES]].itertuples(index=False, name=None)) if len(before) else []
                day, form = now, None
            if form is None:
                form = _means(sorted(known + today)[-most:], windows)
            out.append(form)
            if early:
                today, form = [*today, tuple(own)][-most:], None
        return pd.concat([games[kept].reset_index(drop=True), pd.DataFrame(out, columns=form_columns(windows), dtype=float)], axis=1)

    kept = ["GAME_ID", TEAM, DAY, "TEAM_ABBREVIATION", "WIN", "HOME", "OPP_PTS"]
    types = dict(rows.dtypes)
    schema = ", ".join([f"{c} {types[c]}" for c in kept] + [f"{c} double" for c in form_columns(windows)])
    found = rows.groupBy(TEAM, "_chunk").cogroup(entering.groupBy(TEAM, "_into")).applyInPandas(
        lambda games, results: walk(games, results) if len(games) else pd.DataFrame(columns=[*kept, *form_columns(windows)]), schema)
    # Undefined means come back from pandas as NaN.
    return found.select(*kept, *(F.nanvl(c, F.lit(None)).alias(c) for c in form_columns(windows)))


def _means(results: list[tuple], windows: Sequence[int]) -> list[float]:
    """Mean points, points conceded, their difference and wins of the last results, for each window; nulls take a place but don't count."""
    out = []
    for n in windows:
        means = []
        for i in range(1, len(VALUES) + 1):
            own = [r[i] for r in results[-n:] if r[i] == r[i] and r[i] is not None]
            means.append(sum(own) / len(own) if own else float("nan"))
        out += [means[0], means[1], means[0] - means[1], means[2]]
    return out
