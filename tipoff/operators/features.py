"""Pre-game features of each team-game, computed from earlier games only.

Stage order follows the original workflow and changes results:

* form (trailing means) is computed over every clean team-game, so a game with
  only one row still counts towards the team's later form;
* the opponent pairing then keeps only rows that have an opponent;
* rest and the 7-day game count are computed over the paired rows only.

Windows are per team and ordered by date with key tie-breaks; see
``tipoff.operators.sequence`` for how a very large team is split into bounded
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tipoff import config
from tipoff.functions.columns import back_to_back, opponent_points, rest_days
from tipoff.operators import sequence as seq
from tipoff.session import stage

TEAM = "TEAM_ID"
DAY = "GAME_DATE"

# Columns of the clean log that form is computed from or that go with it.
FORM_INPUT = ["GAME_ID", TEAM, DAY, "TEAM_ABBREVIATION", "PTS", "PLUS_MINUS", "WIN", "HOME"]


def form_columns(windows: Sequence[int]) -> list[str]:
    cols = []
    for w in windows:
        cols += [f"L{w}_PTS", f"L{w}_OPP_PTS", f"L{w}_MARGIN", f"L{w}_WIN_PCT"]
    return cols


def team_form(clean: DataFrame, windows: Sequence[int] = config.DEFAULT_WINDOWS,
              chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each clean team-game with OPP_PTS and the team's form over its previous games.

    For each window w: mean points scored (L{w}_PTS), conceded (L{w}_OPP_PTS),
    their difference (L{w}_MARGIN) and the share of games won (L{w}_WIN_PCT)
    over the team's w rows just before the current one. A null value takes its
    slot in the frame but is left out of the mean, so a null PLUS_MINUS removes
    a game from the points-conceded mean only. The margin is a difference of
    two means, never the mean of PLUS_MINUS.
    """
    windows = [int(w) for w in windows]
    base = clean.select(*FORM_INPUT).withColumn("OPP_PTS", opponent_points())

    def means(w: WindowSpec) -> dict[str, Column]:
        exprs = {}
        for n in windows:
            frame = w.rowsBetween(-n, -1)
            exprs[f"L{n}_PTS"] = F.avg(F.col("PTS").cast("double")).over(frame)
            exprs[f"L{n}_OPP_PTS"] = F.avg("OPP_PTS").over(frame)
            exprs[f"L{n}_WIN_PCT"] = F.avg(F.col("WIN").cast("double")).over(frame)
        return exprs

    out = seq.trailing_columns(base, TEAM, DAY, ["GAME_ID"], means, max(windows), chunk_rows)
    for n in windows:
        out = out.withColumn(f"L{n}_MARGIN", F.col(f"L{n}_PTS") - F.col(f"L{n}_OPP_PTS"))
    keep = ["GAME_ID", TEAM, DAY, "TEAM_ABBREVIATION", "WIN", "HOME", "OPP_PTS"] + form_columns(windows)
    return out.select(*keep)


def opponent_strength(form: DataFrame, strength_window: int = 10) -> DataFrame:
    """Pair each team-game with every other team of the same game id.

    Adds OPP_TEAM_ID, OPP_L{n}_MARGIN (the opponent's recent margin going into
    the game) and SCHEDULE_STRENGTH, a copy of it. A game id with k team rows
    gives k(k-1) rows and a single-row game gives none. Both sides of the join
    are the same exchange by game id, which Spark reuses.
    """
    margin = f"L{strength_window}_MARGIN"
    return with_opponent(form, [margin]).withColumn("SCHEDULE_STRENGTH", F.col(f"OPP_{margin}"))


def with_opponent(rows: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Pair each team-game with every other team of the same game id, adding OPP_TEAM_ID and the other side's ``columns``."""
    opp = rows.select("GAME_ID", *[F.col(c).alias(f"OPP_{c}") for c in (TEAM, *columns)])
    return rows.join(opp, "GAME_ID", "inner").where(F.col(TEAM) != F.col("OPP_TEAM_ID"))


def rest_features(paired: DataFrame, default_rest: int = config.DEFAULT_REST_DAYS,
                  max_rest: int = config.MAX_REST_DAYS,
                  fatigue_days: int = config.FATIGUE_DAYS, chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add PREV_GAME_DATE, REST_DAYS, BACK_TO_BACK and GAMES_LAST_7D over paired rows.

    Rows are ordered per team by (GAME_DATE, GAME_ID, OPP_TEAM_ID). ``paired`` should be a written table.

    * PREV_GAME_DATE: date of the team's previous row (the same date for a
      second game on one day).
    * REST_DAYS: days since then; ``default_rest`` for a team's first row ever,
      then capped at ``max_rest``.
    * BACK_TO_BACK: at most one day of rest.
    * GAMES_LAST_7D: the team's rows dated after d - 7 and on or before d that
      come at or before the previous row, d being the previous row's date.

    With P the previous row's position, GAMES_LAST_7D is P minus the number of
    the team's rows dated on or before d - 7.
    """
    small, large = seq.by_size(paired, TEAM, chunk_rows)
    out = _previous_by_row(small, fatigue_days)
    if large is not None:
        out = out.unionByName(_previous_by_day(large, fatigue_days))
    return (
        out.withColumn("REST_DAYS", rest_days(DAY, "PREV_GAME_DATE", default_rest, max_rest))
        .withColumn("BACK_TO_BACK", back_to_back("REST_DAYS"))
        .select(*paired.columns, "PREV_GAME_DATE", "REST_DAYS", "BACK_TO_BACK", "GAMES_LAST_7D")
    )


def _previous_by_row(paired: DataFrame, fatigue_days: int) -> DataFrame:
    """PREV_GAME_DATE and GAMES_LAST_7D from windows over all rows of a team."""
    in_order = Window.partitionBy(TEAM).orderBy(DAY, "GAME_ID", "OPP_TEAM_ID")
    rows = paired.withColumn("PREV_GAME_DATE", F.lag(DAY).over(in_order)).withColumn(seq.POS, F.row_number().over(in_order))
    # Each earlier row is some row's previous one, so those dated on or before d - 7 are counted by that date.
    upto_cut = Window.partitionBy(TEAM).orderBy(F.unix_date("PREV_GAME_DATE")).rangeBetween(Window.unboundedPreceding, -fatigue_days)
    since = F.col(seq.POS) - 1 - F.count("PREV_GAME_DATE").over(upto_cut)
    return rows.withColumn("GAMES_LAST_7D", F.when(F.col(seq.POS) == 1, F.lit(0)).otherwise(since).cast("int")).drop(seq.POS)


def _previous_by_day(paired: DataFrame, fatigue_days: int) -> DataFrame:
    """The same from per-day totals, so that the only window runs over at most one row of a team per calendar day."""
    numbered = seq.numbered(paired, [TEAM, DAY, "GAME_ID", "OPP_TEAM_ID"])
    daily = seq.day_totals(numbered, TEAM, DAY)
    by_day = Window.partitionBy(TEAM).orderBy(F.unix_date(F.col(DAY)))
    upto_cut = F.sum(seq.DAY_ROWS).over(by_day.rangeBetween(Window.unboundedPreceding, -fatigue_days))
    daily = (
        daily.withColumn("_upto_cut", F.coalesce(upto_cut, F.lit(0)).cast("long"))
        .withColumn("_prev_day", F.lag(DAY).over(by_day))
        .withColumn("_prev_upto_cut", F.lag("_upto_cut").over(by_day))
    )
    rows = numbered.join(daily, [TEAM, DAY])
    later_in_day = F.col(seq.POS) > F.col(seq.DAY_START)
    # Position of the team's row before, from 1.
    prev_pos = F.col(seq.ROWS_BEFORE_DAY) + F.col(seq.POS) - F.col(seq.DAY_START)
    out = rows.withColumn("PREV_GAME_DATE", F.when(later_in_day, F.col(DAY)).otherwise(F.col("_prev_day"))).withColumn(
        "GAMES_LAST_7D",
        F.when(prev_pos == 0, F.lit(0))
        .when(later_in_day, prev_pos - F.col("_upto_cut"))
        .otherwise(prev_pos - F.col("_prev_upto_cut"))
        .cast("int"),
    )
    return out.select(*paired.columns, "PREV_GAME_DATE", "GAMES_LAST_7D")


TEAM_FEATURE_COLUMNS = [
    "GAME_ID", "TEAM_ID", "OPP_TEAM_ID", "GAME_DATE", "TEAM_ABBREVIATION", "WIN", "HOME",
    "PREV_GAME_DATE",
]


def team_features(clean: DataFrame, windows: Sequence[int] = config.DEFAULT_WINDOWS,
                  chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """All pre-game features of each team-game that has an opponent, ready for pairing."""
    return features_from_form(team_form(clean, windows, chunk_rows), windows)


def features_from_form(form: DataFrame, windows: Sequence[int] = config.DEFAULT_WINDOWS) -> DataFrame:
    """Add opponent strength and rest to each team-game's form, which is written first as it is read several times.

    A team has one row in ``form`` for each game. Pairing and rest need few columns, so only these are sorted and
    dealt out again; the form joins them in the end. The rows then lie by game, ready for ``matchup_rows``.
    """
    side = config.side_features(windows)
    own = [c for c in side if c not in ("SCHEDULE_STRENGTH", *config.INT_FEATURES)]
    window = _strength_window(windows)
    form = stage(form.select("GAME_ID", TEAM, DAY, "TEAM_ABBREVIATION", "WIN", "HOME", *own), form.sparkSession, "form")
    games = opponent_strength(form.select("GAME_ID", TEAM, DAY, f"L{window}_MARGIN"), window)
    games = stage(games.select("GAME_ID", TEAM, DAY, "OPP_TEAM_ID", "SCHEDULE_STRENGTH"), form.sparkSession, "paired")
    rested = rest_features(games).drop(DAY).withColumnRenamed(TEAM, "_team")
    # With the team as a second key of the join, rows would be dealt out by both, and once more to pair the sides of a game.
    same_team = F.col(TEAM).between(F.col("_team"), F.col("_team"))
    return rested.join(form, "GAME_ID").where(same_team).select(*TEAM_FEATURE_COLUMNS, *side)


def _strength_window(windows: Sequence[int]) -> int:
    return 10 if 10 in windows else max(windows)
