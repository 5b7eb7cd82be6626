"""Data-quality checks on the clean log and its neighbours.

Each check returns the offending keys with the reason or the figures that
justify it, so problems can be quarantined and looked at instead of silently
shaping the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff import config
from tipoff.functions.columns import strict_date, win_flag, home_flag, nan_to_null


def inconsistent_games(clean: DataFrame) -> DataFrame:
    """Two-row games whose rows disagree on the result or the score.

    'same_result': both rows carry the same WIN. 'points': for at least one
    row, PLUS_MINUS is present and differs from its points minus the other
    row's points. Games with another number of rows are not checked. The
    window is per game id, which holds two rows in a normal game.
    """
    g = Window.partitionBy("GAME_ID")
    rows = (
        clean.withColumn("_n", F.count(F.lit(1)).over(g))
        .withColumn("_n_pts", F.count("PTS").over(g))
        .withColumn("_sum_pts", F.sum("PTS").over(g))
        .where(F.col("_n") == 2)
    )
    other = F.when(F.col("_n_pts") == 2, F.col("_sum_pts") - F.col("PTS"))
    expected = (F.col("PTS") - other).cast("double")
    off = F.col("PLUS_MINUS").isNotNull() & expected.isNotNull() & (F.col("PLUS_MINUS") != expected)
    per_game = rows.groupBy("GAME_ID").agg(
        F.sum("WIN").alias("_wins"), F.max(off.cast("int")).alias("_off")
    )
    reasons = F.array(
        F.when((F.col("_wins") == 0) | (F.col("_wins") == 2), F.lit("same_result")),
        F.when(F.col("_off") == 1, F.lit("points")),
    )
    return per_game.select("GAME_ID", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("REASON"))


def final_scores(boards: DataFrame) -> DataFrame:
    """(GAME_ID, TEAM_ID, BOARD_PTS, BOARD_WIN) from the boards' rows of finished main-league games.

    The score fetched last counts, as first ones may be corrected; of scores fetched together, the
    larger one. BOARD_WIN is null unless the game has exactly two teams, and 0 for both when they are level.
    """
    final = boards.where((F.col("LEAGUE_ID") == config.MAIN_LEAGUE) & (F.col("GAME_STATUS_TEXT") == "Final")).dropna(subset=["TEAM_ID", "PTS"])
    last = final.groupBy("GAME_ID", "TEAM_ID").agg(F.max(F.struct("FETCHED_AT", "PTS")).alias("last")).select("GAME_ID", "TEAM_ID", F.col("last.PTS").alias("BOARD_PTS"))
    game = Window.partitionBy("GAME_ID")
    best, worst = F.max("BOARD_PTS").over(game), F.min("BOARD_PTS").over(game)
    won = (F.col("BOARD_PTS") == best) & (best > worst)
    return last.withColumn("BOARD_WIN", F.when(F.count("*").over(game) == 2, won.cast("int")))


def reconcile(clean: DataFrame, boards: DataFrame) -> DataFrame:
    """Every team-game of the clean log or the day boards, with the first FINDING that applies.

    In this order: missing_in_log, missing_on_board, result_differs, points_differ, agree.
    """
    ours = clean.select("GAME_ID", "TEAM_ID", "WIN", F.col("PTS").alias("LOG_PTS"), F.lit(True).alias("_log"))
    both = ours.join(final_scores(boards).withColumn("_board", F.lit(True)), ["GAME_ID", "TEAM_ID"], "full")
    finding = (
        F.when(F.col("_log").isNull(), "missing_in_log")
        .when(F.col("_board").isNull(), "missing_on_board")
        .when(F.col("BOARD_WIN") != F.col("WIN"), "result_differs")
        .when(F.col("LOG_PTS").isNull() | (F.col("LOG_PTS") != F.col("BOARD_PTS")), "points_differ")
        .otherwise("agree")
    )
    return both.select("GAME_ID", "TEAM_ID", "WIN", "BOARD_WIN", "LOG_PTS", "BOARD_PTS", finding.alias("FINDING"))


def incomplete_copies(stacked: DataFrame, boards: DataFrame) -> DataFrame:
    """Extract rows without a result, with what the day board showed when they were fetched.

    BOARD_STATUS is that of the last board fetched by then, of several the text that sorts last;
    null if there was none. HAS_FINAL says whether any board, of any time, has a final score. A team-game is on a few boards only.
    """
    key = ["SEASON", "SRC_ROW", "GAME_ID", "TEAM_ID", "FETCHED_AT"]
    rows = stacked.where(F.col("WL").isNull()).select(*key).distinct()
    shown = boards.select("GAME_ID", "TEAM_ID", F.col("FETCHED_AT").alias("_at"), F.col("GAME_STATUS_TEXT").alias("_status"))
    seen = F.max(F.when(F.col("_at") <= F.col("FETCHED_AT"), F.struct("_at", "_status")))
    return rows.join(shown, ["GAME_ID", "TEAM_ID"], "left").groupBy(*key).agg(
        seen.getField("_status").alias("BOARD_STATUS"), (F.count_if(F.col("_status") == "Final") > 0).alias("HAS_FINAL")
    )


def unpaired_games(clean: DataFrame) -> DataFrame:
    """Games that cannot form one home-away pair: not exactly two rows, or not exactly one home row."""
    per_game = clean.groupBy("GAME_ID").agg(
        F.count(F.lit(1)).alias("N_ROWS"), F.sum(F.col("HOME").cast("long")).alias("N_HOME")
    )
    return per_game.where((F.col("N_ROWS") != 2) | (F.col("N_HOME") != 1))


def two_sided_games(clean: DataFrame) -> DataFrame:
    """Games with exactly one home row and one away row: id, date and result of the home side."""
    per_game = clean.groupBy("GAME_ID").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("HOME").cast("long")).alias("_home"),
        F.max(F.when(F.col("HOME") == 1, F.col("WIN"))).alias("Y"),
        F.max(F.when(F.col("HOME") == 1, F.col("GAME_DATE"))).alias("GAME_DATE"),
    )
    return per_game.where((F.col("_n") == 2) & (F.col("_home") == 1)).select("GAME_ID", "GAME_DATE", F.col("Y").cast("int"))


def clean_with_season(stacked_first: DataFrame) -> DataFrame:
    """Clean log rows that keep the SEASON of their surviving extract row."""
    done = stacked_first.where(F.col("WL").isNotNull())
    out = done.select(
        "GAME_ID", "TEAM_ID", "SEASON", strict_date("GAME_DATE", result="WL").alias("GAME_DATE"),
        win_flag("WL").alias("WIN"), home_flag("MATCHUP").alias("HOME"),
        "TEAM_ABBREVIATION", nan_to_null("PLUS_MINUS").alias("PLUS_MINUS"),
    )
    return out


def team_season_records(clean_seasons: DataFrame) -> DataFrame:
    g = clean_seasons.groupBy("TEAM_ID", "SEASON").agg(
        F.count(F.lit(1)).alias("GAMES"), F.sum(F.col("WIN").cast("long")).alias("WINS")
    )
    return g.select(
        "TEAM_ID", "SEASON", "GAMES", "WINS", (F.col("GAMES") - F.col("WINS")).alias("LOSSES"),
        (F.col("WINS") / F.col("GAMES")).cast("double").alias("WIN_PCT"),
    )


def home_win_rate_by_season(clean_seasons: DataFrame) -> DataFrame:
    return clean_seasons.where(F.col("HOME") == 1).groupBy("SEASON").agg(
        F.count(F.lit(1)).alias("HOME_ROWS"), F.avg(F.col("WIN").cast("double")).alias("HOME_WIN_RATE")
    )


def abbreviation_history(clean: DataFrame) -> DataFrame:
    """Each (team id, code) pair used in the clean log, with first and last date and rows."""
    return clean.groupBy("TEAM_ID", "TEAM_ABBREVIATION").agg(
        F.min("GAME_DATE").alias("FIRST_DATE"), F.max("GAME_DATE").alias("LAST_DATE"),
        F.count(F.lit(1)).alias("N_ROWS"),
    )


MARGIN_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def margin_quantiles(clean: DataFrame, qs=MARGIN_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the home side's final margin; each value is one present in the data.

    The sketch keeps a bounded summary per partition (rank error 1/accuracy of n).
    """
    home = clean.where((F.col("HOME") == 1) & F.col("PLUS_MINUS").isNotNull())
    q = home.agg(F.percentile_approx("PLUS_MINUS", list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("Q"), F.col("_v").alias("VALUE"))
    return q.select(F.explode(pairs).alias("_z")).select(
        F.col("_z.Q").cast("double").alias("Q"), F.col("_z.VALUE").cast("double").alias("VALUE")
    )


def main_league_board(board: DataFrame, league: str = config.MAIN_LEAGUE) -> DataFrame:
    return board.where(F.col("LEAGUE_ID") == F.lit(league))
