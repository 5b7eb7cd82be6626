"""Feature jobs: form, opponent strength, rest and the one-row-per-game matchup table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tipoff import config
from tipoff.operators import features as feat
from tipoff.operators import matchups as mu
from tipoff.operators.known import form_as_known
from tipoff.operators.ratings import game_margins, power_ratings
from tipoff.plans.collect import clean_frame, clean_with
from tipoff.session import job_dir, stage

log = logging.getLogger(__name__)

KEY3 = ["GAME_ID", "TEAM_ID", "OPP_TEAM_ID"]


def _form(spark, data_dir, windows=config.DEFAULT_WINDOWS):
    return feat.team_form(clean_frame(spark, data_dir), windows)


def opponent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points conceded per team-game, from the row's own points and plus-minus."""
    from tipoff.functions.columns import opponent_points as opp
    return clean_frame(spark, data_dir).select("GAME_ID", "TEAM_ID", opp().alias("OPP_PTS"))


def rolling_points(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = config.DEFAULT_WINDOWS
    return _form(spark, data_dir).select("GAME_ID", "TEAM_ID", *[f"L{w}_PTS" for w in ws])


def rolling_points_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = config.DEFAULT_WINDOWS
    return _form(spark, data_dir).select("GAME_ID", "TEAM_ID", *[f"L{w}_OPP_PTS" for w in ws])


def rolling_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = config.DEFAULT_WINDOWS
    return _form(spark, data_dir).select("GAME_ID", "TEAM_ID", *[f"L{w}_MARGIN" for w in ws])


def rolling_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = config.DEFAULT_WINDOWS
    return _form(spark, data_dir).select("GAME_ID", "TEAM_ID", *[f"L{w}_WIN_PCT" for w in ws])


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean team-game with the team's form over its last 3, 5, 10 and 20 games."""
    return _form(spark, data_dir)


# Windows used when form is asked for over other game counts than the defaults.
CUSTOM_WINDOWS = (7, 15)


def form_custom_windows(spark: SparkSession, data_dir: str,
                        windows: Sequence[int] = CUSTOM_WINDOWS) -> DataFrame:
    """Team form over caller-chosen windows; column names follow the windows."""
    form = _form(spark, data_dir, windows)
    return form.select("GAME_ID", "TEAM_ID", *feat.form_columns(windows))


def _paired(spark, data_dir):
    return feat.opponent_strength(stage(_form(spark, data_dir), spark, "form"))


def opponent_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return _paired(spark, data_dir).select(
        "GAME_ID", "TEAM_ID", "OPP_TEAM_ID", "GAME_DATE", "HOME", "L10_MARGIN",
        "OPP_L10_MARGIN", "SCHEDULE_STRENGTH",
    )


def _rested(spark, data_dir):
    """Rest of each team-game that has an opponent; needs no form."""
    games = stage(clean_frame(spark, data_dir).select("GAME_ID", "TEAM_ID", "GAME_DATE"), spark, "games")
    return feat.rest_features(stage(feat.with_opponent(games), spark, "paired"))


def previous_game_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rested(spark, data_dir).select(*KEY3, "PREV_GAME_DATE")


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rested(spark, data_dir).select(*KEY3, "REST_DAYS")


def back_to_back(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rested(spark, data_dir).select(*KEY3, "BACK_TO_BACK")


def games_last_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rested(spark, data_dir).select(*KEY3, "GAMES_LAST_7D")


def team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pre-game features of each team-game that has an opponent."""
    return feat.team_features(clean_frame(spark, data_dir))


def matchup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away feature rows paired per game, before incomplete pairs are dropped."""
    return mu.matchup_rows(team_features(spark, data_dir))


def matchups_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete matchups as a lazy DataFrame, for jobs that build on them."""
    return mu.complete_matchups(matchup_rows(spark, data_dir))


def save_matchups(clean: DataFrame, out_dir: str) -> dict[str, int]:
    """Build the matchups of a clean log, write the complete ones and return how many pairs were built and kept."""
    passed = Observation("matchups")
    pairs = mu.matchup_rows(feat.team_features(clean))
    counts = [F.count(F.lit(1)).alias("PAIRED"), F.count_if(mu.null_count(pairs.columns) == 0).alias("COMPLETE")]
    mu.complete_matchups(pairs.observe(passed, *counts)).write.mode("overwrite").parquet(out_dir)
    return passed.get


def build_matchups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, write and return the model-ready matchup table, reporting pairs built and kept."""
    out_dir = out_dir or job_dir(spark, "matchups")
    log.info("matchups at %s: %s", out_dir, save_matchups(clean_frame(spark, data_dir), out_dir))
    return spark.read.parquet(out_dir)


def matchups_as_known(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, write and return matchups whose form uses only results fetched before each game day.

    A result that arrives late is passed over until then, so it can't leak into training rows of
    games played before. Rest and game counts use all games, as their dates are known ahead.
    """
    out_dir = out_dir or job_dir(spark, "matchups_as_known")
    form = form_as_known(clean_with(spark, data_dir, "FETCHED_AT"))
    mu.complete_matchups(mu.matchup_rows(feat.features_from_form(form))).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating of each team in each season: its mean margin, adjusted for how strong its opponents were."""
    return power_ratings(game_margins(clean_with(spark, data_dir, "SEASON")))


def incomplete_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired rows the model cannot use, with the number of null columns in each."""
    return mu.incomplete_matchups(matchup_rows(spark, data_dir))


def latest_matchups(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last n complete matchups by (GAME_DATE, GAME_ID, HOME_TEAM, AWAY_TEAM), oldest first."""
    order = ["GAME_DATE", "GAME_ID", "HOME_TEAM", "AWAY_TEAM"]
    last = matchups_frame(spark, data_dir).orderBy(*[F.col(c).desc() for c in order]).limit(n)
    return last.select(
        "GAME_ID", "GAME_DATE", "HOME_TEAM", "AWAY_TEAM", "HOME_L10_MARGIN", "AWAY_L10_MARGIN", "HOME_WIN"
    ).orderBy(*order)


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model features found in the matchup columns, with their 1-based position.

    The columns come from building matchups of no games, as their names don't depend on the rows.
    """
    no_games = clean_frame(spark, data_dir).where("false")
    cols = mu.complete_matchups(mu.matchup_rows(feat.team_features(no_games))).columns
    names = [c for c in cols if c.startswith(("HOME_", "AWAY_")) and c not in ("HOME_TEAM", "AWAY_TEAM", "HOME_WIN")]
    rows = [(i + 1, n) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "POSITION int, FEATURE string")


def with_split(matchups: DataFrame, cut: str = config.DEFAULT_CUT) -> DataFrame:
    """Label each matchup 'train' (before the cut date) or 'test' (on or after it)."""
    return matchups.withColumn(
        "SPLIT", F.when(F.col("GAME_DATE") < F.to_date(F.lit(cut)), F.lit("train")).otherwise(F.lit("test"))
    )


def temporal_split(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT) -> DataFrame:
    return with_split(matchups_frame(spark, data_dir), cut).select("GAME_ID", "GAME_DATE", "SPLIT")


def holdout_rows(matchups: DataFrame, cut: str = config.DEFAULT_CUT) -> DataFrame:
    return matchups.where(F.col("GAME_DATE") >= F.to_date(F.lit(cut)))


def always_home_baseline(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT) -> DataFrame:
    """Hold-out accuracy of always predicting a home win."""
    test = holdout_rows(matchups_frame(spark, data_dir), cut)
    return test.agg(F.count(F.lit(1)).alias("N_TEST"), F.avg(F.col("HOME_WIN").cast("double")).alias("ACCURACY"))


def better_form_baseline(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT) -> DataFrame:
    """Hold-out accuracy of picking home exactly when its 10-game margin is strictly better."""
    test = holdout_rows(matchups_frame(spark, data_dir), cut)
    pick = (F.col("HOME_L10_MARGIN") > F.col("AWAY_L10_MARGIN")).cast("int")
    return test.agg(
        F.count(F.lit(1)).alias("N_TEST"),
        F.avg((pick == F.col("HOME_WIN")).cast("double")).alias("ACCURACY"),
    )


def rest_advantage_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win rate by the home side's rest days minus the away side's."""
    m = matchups_frame(spark, data_dir)
    return m.groupBy((F.col("HOME_REST_DAYS") - F.col("AWAY_REST_DAYS")).cast("int").alias("REST_DIFF")).agg(
        F.count(F.lit(1)).alias("GAMES"), F.avg(F.col("HOME_WIN").cast("double")).alias("HOME_WIN_RATE")
    )


def back_to_back_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win rate for each combination of the two sides' back-to-back flags."""
    m = matchups_frame(spark, data_dir)
    return m.groupBy("HOME_BACK_TO_BACK", "AWAY_BACK_TO_BACK").agg(
        F.count(F.lit(1)).alias("GAMES"), F.avg(F.col("HOME_WIN").cast("double")).alias("HOME_WIN_RATE")
    )


def stage_counts(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT) -> DataFrame:
    """Rows left after each stage of collection, feature building and splitting.

    Stages are written once, with the columns that later ones use, and counted from their
    tables, so the whole pipeline runs a single time; the counts are eight one-row aggregates.
    """
    from tipoff.operators import cleaning
    from tipoff.plans.collect import union_seasons

    stacked = union_seasons(spark, data_dir)
    used = ["GAME_ID", "TEAM_ID", "GAME_DATE", "TEAM_ABBREVIATION", "MATCHUP", "WL", "PTS", "PLUS_MINUS"]
    dedup = stage(cleaning.first_copies(stacked).select(*used), spark, "dedup")
    clean = stage(cleaning.project_available(cleaning.with_flags(cleaning.completed_games(dedup))), spark, "clean")
    paired = feat.with_opponent(clean.select("GAME_ID", "TEAM_ID"))
    pairs = stage(mu.matchup_rows(feat.team_features(clean)), spark, "pairs")
    complete = mu.complete_matchups(pairs)
    day = F.to_date(F.lit(cut))
    parts = [
        ("stacked", stacked), ("deduplicated", dedup), ("clean", clean), ("with_opponent", paired),
        ("paired", pairs), ("complete", complete),
        ("train", complete.where(F.col("GAME_DATE") < day)), ("test", complete.where(F.col("GAME_DATE") >= day)),
    ]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("ROWS")).select(F.lit(name).alias("STAGE"), "ROWS")
        out = row if out is None else out.unionByName(row)
    return out
