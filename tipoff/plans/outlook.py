"""What the win model expects of the games still on the schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff import config
from tipoff.operators import features as feat
from tipoff.operators import winmodel
from tipoff.operators.latest import latest_values
from tipoff.operators.winmodel import TreeSettings
from tipoff.operators.wintotals import win_totals
from tipoff.plans import modelling
from tipoff.plans.collect import clean_frame
from tipoff.session import stage
from tipoff.sources import tables

SIDES = {"HOME": "HOME_TEAM_ID", "AWAY": "VISITOR_TEAM_ID"}
REST = list(config.INT_FEATURES)
FORM = [c for c in config.side_features() if c not in (*REST, "SCHEDULE_STRENGTH")]


def coming_games(board: DataFrame, after, league: str = config.MAIN_LEAGUE) -> DataFrame:
    """Games of a league dated later than ``after`` whose latest snapshot shows them as neither played nor postponed.

    Games without two known, different teams are left out.
    """
    values = ["GAME_DATE", "GAME_STATUS_TEXT", "HOME_TEAM_ID", "VISITOR_TEAM_ID", "LEAGUE_ID"]
    latest = latest_values(board, ["GAME_ID"], ["FETCHED_AT"], values)
    open_status = ~F.coalesce("GAME_STATUS_TEXT", F.lit("")).isin("Final", "PPD")
    to_come = (F.col("LEAGUE_ID") == league) & (F.col("GAME_DATE") > F.lit(after)) & open_status
    return latest.where(to_come & (F.col("HOME_TEAM_ID") != F.col("VISITOR_TEAM_ID"))).select("GAME_ID", "GAME_DATE", *SIDES.values())


def coming_features(history: DataFrame, games: DataFrame, after) -> DataFrame:
    """``games`` with the model's 28 features.

    A team's form is that after its last game in ``history``, for all its coming games. Its rest is counted from the
    game before, as if all games on the schedule were played. A team without earlier games has null form.
    """
    spark = history.sparkSession
    sides = [games.select("GAME_ID", "GAME_DATE", F.col(own).alias("TEAM_ID"), F.col(other).alias("OPP_TEAM_ID"))
             for own, other in (SIDES.values(), reversed(SIDES.values()))]
    sides = sides[0].unionByName(sides[1])
    # One row without a result after each team's last game has the form that the team takes into its next one.
    ahead = sides.select("TEAM_ID").distinct().withColumn("GAME_DATE", F.date_add(F.lit(after), 1))
    form = feat.team_form(stage(history.unionByName(ahead, allowMissingColumns=True), spark, "outlook_log"))
    form = form.where(F.col("GAME_DATE") > F.lit(after)).select("TEAM_ID", *FORM)
    played = feat.with_opponent(history.select("GAME_ID", "GAME_DATE", "TEAM_ID"))
    rest = feat.rest_features(stage(played.unionByName(sides), spark, "outlook_games"))
    rest = rest.where(F.col("GAME_DATE") > F.lit(after)).select("GAME_ID", "TEAM_ID", *REST)
    ready = stage(rest.join(form, "TEAM_ID"), spark, "outlook_sides")
    for side, team in SIDES.items():
        named = ready.select("GAME_ID", F.col("TEAM_ID").alias(team), *[F.col(c).alias(f"{side}_{c}") for c in FORM + REST])
        games = games.join(named, ["GAME_ID", team])
    return games.withColumns({"HOME_SCHEDULE_STRENGTH": F.col("AWAY_L10_MARGIN"), "AWAY_SCHEDULE_STRENGTH": F.col("HOME_L10_MARGIN")})


def average_features(matchups: DataFrame) -> dict[str, float]:
    """Mean of each model feature over ``matchups``."""
    means = matchups.agg(*[F.avg(c).alias(c) for c in modelling.FEATURES]).first().asDict()
    return {name: mean for name, mean in means.items() if mean is not None}


def season_outlook(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """How many of its coming games each team will win: the expected number, and a range that holds it nine times in ten.

    Every game on the schedule after the clean log's last date counts, with the win model's chance for it. A side
    without earlier games is taken for an average one: its form is the mean over the model's training games.
    """
    history = stage(clean_frame(spark, data_dir).select(*feat.FORM_INPUT), spark, "outlook_history")
    after = history.agg(F.max("GAME_DATE")).first()[0]
    games = stage(coming_games(tables.scoreboard(spark, data_dir), after), spark, "coming_games")
    train, _ = modelling.split(modelling.matchup_table(spark, data_dir), cut)
    games = coming_features(history, games, after).na.fill(average_features(train))
    scored = winmodel.score(modelling.fitted(spark, data_dir, cut, settings=settings), games)
    chances = F.array(F.struct(F.col("HOME_TEAM_ID").alias("TEAM_ID"), F.col("P").alias("CHANCE")),
                      F.struct(F.col("VISITOR_TEAM_ID").alias("TEAM_ID"), (1 - F.col("P")).alias("CHANCE")))
    return win_totals(scored.select(F.inline(chances)))
