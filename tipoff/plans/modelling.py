"""Training and validation jobs for the home-win model.

Within one Spark application, the matchup table and the fitted models are
built once per input and reused by the jobs below (the reports of one
training run), keyed by the input folder, its files' sizes and times, and the
settings. A new application, or changed input files, builds them again.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff import config
from tipoff.operators import features as feat
from tipoff.operators import metrics, permutation, winmodel
from tipoff.operators.winmodel import TreeSettings, WinModel
from tipoff.plans import features as feature_jobs
from tipoff.plans.collect import clean_frame
from tipoff.plans.quality import schedule_frame
from tipoff.session import job_dir, stage
from tipoff.sources import tables
from tipoff.sources.tables import game_log

log = logging.getLogger(__name__)

FEATURES = config.model_features()
ROW_KEY = ["GAME_ID", "HOME_TEAM", "AWAY_TEAM"]

_tables: dict = {}
_models: dict = {}


def _stamp(spark: SparkSession, data_dir: str) -> tuple:
    """Number and digest of the log's files with their sizes and times, on any file system."""
    files = game_log(spark, data_dir).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    digest = F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))
    return tuple(files.agg(F.count("*"), digest).first())


def matchup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete matchup table, written once per application and input."""
    key = (spark.sparkContext.applicationId, data_dir, _stamp(spark, data_dir))
    path = _tables.get(key)
    if path is None:
        path = job_dir(spark, "matchups")
        feature_jobs.matchups_frame(spark, data_dir).write.mode("overwrite").parquet(path)
        _tables[key] = path
    return spark.read.parquet(path)


def split(matchups: DataFrame, cut: str = config.DEFAULT_CUT):
    day = F.to_date(F.lit(cut))
    return matchups.where(F.col("GAME_DATE") < day), matchups.where(F.col("GAME_DATE") >= day)


def fitted(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT,
           labels: str = "real", settings: TreeSettings = TreeSettings()) -> WinModel:
    """The model fitted on the training rows before ``cut`` (``labels`` 'real' or 'shuffled')."""
    return fit_concurrently(spark, data_dir, cut, (labels,), settings)[0]


def training_rows(matchups: DataFrame, cut: str = config.DEFAULT_CUT, labels: str = "real",
                  settings: TreeSettings = TreeSettings()) -> DataFrame:
    """The games before ``cut``, with their own labels or with these 'shuffled' among them."""
    train, _ = split(matchups, cut)
    if labels == "shuffled":
        train = permutation.permute_column(train.select(*ROW_KEY, *FEATURES, "HOME_WIN"), ROW_KEY, "HOME_WIN", "SHUFFLED_WIN", settings.seed)
        train = stage(train.drop("HOME_WIN").withColumnRenamed("SHUFFLED_WIN", "HOME_WIN"), matchups.sparkSession, "shuffled")
    return train


def fit_before(matchups: DataFrame, cut: str = config.DEFAULT_CUT, labels: str = "real",
               settings: TreeSettings = TreeSettings()) -> WinModel:
    """Fit on the games before ``cut``, with their own labels or with these 'shuffled' among them."""
    return winmodel.fit(training_rows(matchups, cut, labels, settings), FEATURES, "HOME_WIN", settings)


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put single-row results next to each other (an equi-join on a constant key)."""
    out = frames[0].withColumn("_one", F.lit(0))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(0)), "_one", "inner")
    return out.drop("_one")


def test_metrics(scored: DataFrame, y: str = "HOME_WIN", p: str = "P") -> DataFrame:
    """One row: N_TEST, ACCURACY, LOG_LOSS, AUC, HOME_BASELINE and LIFT_POINTS of scored rows."""
    acc = metrics.accuracy_lift(scored, y, p)
    ll = metrics.log_loss(scored, y, p)
    auc = metrics.exact_auc(scored, y, p)
    return (
        side_by_side(acc, ll.select("N", "LOG_LOSS"), auc.select("AUC"))
        .select(F.col("N").alias("N_TEST"), "ACCURACY", "LOG_LOSS", "AUC", "HOME_BASELINE", "LIFT_POINTS")
    )


def training_report(matchups: DataFrame, model: WinModel, cut: str = config.DEFAULT_CUT) -> DataFrame:
    """One row: how many games the model was fitted on, and its hold-out figures."""
    train, test = split(matchups, cut)
    n_train = train.agg(F.count(F.lit(1)).alias("N_TRAIN"))
    return side_by_side(n_train, test_metrics(winmodel.score(model, test))).select(
        "N_TRAIN", "N_TEST", "ACCURACY", "LOG_LOSS", "AUC", "HOME_BASELINE", "LIFT_POINTS"
    )


def train_win_model(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT,
                    model_dir: str | None = None, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Fit on games before the cut, save the model, log the top features and report hold-out figures."""
    model = fitted(spark, data_dir, cut, settings=settings)
    model_dir = model_dir or job_dir(spark, "win_model")
    winmodel.save(model, model_dir)
    ranked = winmodel.top(winmodel.importances(spark, model, FEATURES))
    log.info("model saved to %s; top features: %s", model_dir,
             [(r.FEATURE, round(r.IMPORTANCE, 4)) for r in ranked.collect()])
    return training_report(matchup_table(spark, data_dir), model, cut)


def fit_win_model(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT) -> DataFrame:
    """Hold-out games with the fitted model's probability and predicted class."""
    _, test = split(matchup_table(spark, data_dir), cut)
    scored = winmodel.score(fitted(spark, data_dir, cut), test)
    return scored.select("GAME_ID", "GAME_DATE", "HOME_WIN", "P", "PREDICTION")


def predict_class(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT) -> DataFrame:
    return fit_win_model(spark, data_dir, cut).select("GAME_ID", "PREDICTION")


def predict_probability(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT) -> DataFrame:
    """Home-win probability of every matchup, training and test, with its split label."""
    matchups = feature_jobs.with_split(matchup_table(spark, data_dir), cut)
    return winmodel.score(fitted(spark, data_dir, cut), matchups).select("GAME_ID", "SPLIT", "P")


def feature_importance(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT) -> DataFrame:
    return winmodel.importances(spark, fitted(spark, data_dir, cut), FEATURES)


def top_features(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT) -> DataFrame:
    return winmodel.top(feature_importance(spark, data_dir, cut))


def model_calibration(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT) -> DataFrame:
    """Calibration of the model on the hold-out games in ten equal-width bins."""
    scored = fit_win_model(spark, data_dir, cut)
    return metrics.calibration(scored, "HOME_WIN", "P").select("BIN", "N", "MEAN_PRED", "FRAC_POS")


def permute_labels(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT,
                   seed: int = config.MODEL_SEED) -> DataFrame:
    """Training labels after a seeded permutation that keeps the class counts."""
    train, _ = split(matchup_table(spark, data_dir), cut)
    permuted = permutation.permute_column(train, ROW_KEY, "HOME_WIN", "SHUFFLED_WIN", seed)
    return permuted.select("GAME_ID", "HOME_WIN", "SHUFFLED_WIN")


def fit_concurrently(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT,
                     labels=("real", "shuffled"), settings: TreeSettings = TreeSettings()) -> list[WinModel]:
    """The models for several label kinds; those not in the model cache are fitted in the same passes over the rows.

    Each is the model that it would be if fitted alone.
    """
    known = (spark.sparkContext.applicationId, data_dir, _stamp(spark, data_dir), cut)
    missing = [kind for kind in labels if (*known, kind, settings) not in _models]
    if missing:
        matchups = matchup_table(spark, data_dir)
        found = winmodel.fit_all([(training_rows(matchups, cut, kind, settings), settings) for kind in missing], FEATURES)
        _models.update({(*known, kind, settings): model for kind, model in zip(missing, found)})
    return [_models[*known, kind, settings] for kind in labels]


def _accuracy(model: WinModel, test: DataFrame, name: str, value: str) -> DataFrame:
    return metrics.accuracy(winmodel.score(model, test), "HOME_WIN", "P").select(F.lit(value).alias(name), "ACCURACY")


def shuffled_label_control(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT,
                           settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Hold-out accuracy of the model fitted on real labels and of one fitted on shuffled labels."""
    fit_concurrently(spark, data_dir, cut, settings=settings)
    _, test = split(matchup_table(spark, data_dir), cut)
    real, fake = (_accuracy(fitted(spark, data_dir, cut, kind, settings), test, "LABELS", kind) for kind in ("real", "shuffled"))
    return real.unionByName(fake)


def validation_checks(matchups: DataFrame, real: WinModel, fake: WinModel, cut: str = config.DEFAULT_CUT) -> DataFrame:
    """Hold-out accuracy of two models, fitted on real and on shuffled labels, and of two simple rules."""
    _, test = split(matchups, cut)
    better = F.col("HOME_L10_MARGIN") > F.col("AWAY_L10_MARGIN")
    rules = test.agg(
        F.avg(F.col("HOME_WIN").cast("double")).alias("always_home"),
        F.avg((better.cast("int") == F.col("HOME_WIN")).cast("double")).alias("better_l10"),
    )
    rule_rows = rules.unpivot([], ["always_home", "better_l10"], "CHECK", "ACCURACY")
    models = _accuracy(real, test, "CHECK", "real_labels").unionByName(_accuracy(fake, test, "CHECK", "shuffled_labels"))
    return models.unionByName(rule_rows)


def validate_win_model(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT,
                       settings: TreeSettings = TreeSettings()) -> DataFrame:
    """The model against a shuffled-label control and two simple rules on the hold-out games.

    The calibration table of the real-label model is logged alongside.
    """
    fit_concurrently(spark, data_dir, cut, settings=settings)
    real, fake = (fitted(spark, data_dir, cut, kind, settings) for kind in ("real", "shuffled"))
    matchups = matchup_table(spark, data_dir)
    table = metrics.calibration(winmodel.score(real, split(matchups, cut)[1]), "HOME_WIN", "P").orderBy("BIN").collect()
    log.info("calibration of the real-label model: %s", [tuple(r) for r in table])
    return validation_checks(matchups, real, fake, cut)


def save_and_reload_model(spark: SparkSession, data_dir: str, cut: str = config.DEFAULT_CUT,
                          model_dir: str | None = None) -> DataFrame:
    """Save the fitted model (replacing an earlier save), load it in a fresh session and score
    the hold-out games with both."""
    model = fitted(spark, data_dir, cut)
    model_dir = model_dir or job_dir(spark, "win_model")
    winmodel.save(model, model_dir)
    fresh = spark.newSession()
    reloaded = winmodel.load(fresh, model_dir)
    _, test = split(matchup_table(spark, data_dir), cut)
    first = winmodel.score(model, test, p="P_SAVED", prediction="_c1").drop("_c1")
    both = winmodel.score(reloaded, first, p="P_RELOADED", prediction="_c2").drop("_c2")
    return both.select("GAME_ID", "P_SAVED", "P_RELOADED")


BACKTEST_YEARS = (2020, 2021, 2022, 2023, 2024)

# Test seasons whose models are fitted in the same passes over the rows. A pass takes little
# longer for several models than for one.
BACKTEST_PARALLELISM = 5


def _season(year: int):
    """Conditions for the games before a season that starts in ``year`` and for those in it."""
    start, end = dt.date(year, 10, 1), dt.date(year + 1, 10, 1)
    return F.col("GAME_DATE") < F.lit(start), (F.col("GAME_DATE") >= F.lit(start)) & (F.col("GAME_DATE") < F.lit(end))


def season_backtest(spark: SparkSession, data_dir: str, years=BACKTEST_YEARS,
                    settings: TreeSettings = TreeSettings(),
                    parallelism: int = BACKTEST_PARALLELISM) -> DataFrame:
    """Walk-forward check: for each season start year Y, fit on games before Y-10-01 and
    score the games from then until (Y+1)-10-01 (figures null without data).

    The seasons' models are independent and are fitted up to ``parallelism`` at
    a time; each fit depends only on its rows and the seed, so the figures are
    the same as when the seasons run one after another.
    """
    matchups = matchup_table(spark, data_dir)
    years = list(years)
    counts = {}
    for year in years:
        before, within = _season(year)
        counts[year] = matchups.agg(
            F.count(F.when(before, 1)).alias("N_TRAIN"),
            F.count(F.when(within, 1)).alias("N_TEST"),
            F.avg(F.when(within, F.col("HOME_WIN").cast("double"))).alias("HOME_RATE"),
        )
    usable = [year for year in years if all(counts[year].select("N_TRAIN", "N_TEST").first())]
    known = (spark.sparkContext.applicationId, data_dir, _stamp(spark, data_dir))
    keys = {year: (*known, f"before {year}-10-01", "real", settings) for year in usable}
    missing = [year for year in usable if keys[year] not in _models]
    for i in range(0, len(missing), max(1, parallelism)):
        batch = missing[i:i + max(1, parallelism)]
        found = winmodel.fit_all([(matchups.where(_season(year)[0]), settings) for year in batch], FEATURES)
        _models.update({keys[year]: model for year, model in zip(batch, found)})
    out = None
    for year in years:
        if year in keys:
            scored = winmodel.score(_models[keys[year]], matchups.where(_season(year)[1]))
            row = side_by_side(counts[year], test_metrics(scored).select("ACCURACY", "LOG_LOSS", "AUC"))
        else:
            row = counts[year].select("*", *[F.lit(None).cast("double").alias(c) for c in ("ACCURACY", "LOG_LOSS", "AUC")])
        row = row.select(F.lit(year).cast("int").alias("TEST_YEAR"), "N_TRAIN", "N_TEST", "HOME_RATE", "ACCURACY", "LOG_LOSS", "AUC")
        out = row if out is None else out.unionByName(row)
    return out


def day_features(spark: SparkSession, history: DataFrame, schedule: DataFrame, teams: DataFrame, day) -> DataFrame:
    """The 28 model features of each scheduled game as of the start of the day.

    Every team gets one row without a result after its earlier games, so all its games that day
    have the same form and rest. A missing side, or one without earlier games, has null features.
    """
    start = F.to_date(F.lit(str(day)))
    codes = teams.groupBy("TEAM_ID").agg(F.max("TEAM_ABBREVIATION").alias("_code"))
    playing = schedule.select(F.explode(F.array("HOME_TEAM_ID", "VISITOR_TEAM_ID")).alias("TEAM_ID")).dropna().distinct()
    today = playing.join(codes, "TEAM_ID", "left").select(
        "TEAM_ID", start.alias("GAME_DATE"), F.coalesce("_code", F.col("TEAM_ID").cast("string")).alias("TEAM_ABBREVIATION")
    )
    form = stage(feat.team_form(stage(history.unionByName(today, allowMissingColumns=True), spark, "day_log")), spark, "day_form")
    earlier = feat.opponent_strength(form.where(F.col("GAME_DATE") < start))
    rows = stage(earlier.unionByName(form.where(F.col("GAME_DATE") == start), allowMissingColumns=True), spark, "day_rows")
    own = [c for c in config.side_features() if c != "SCHEDULE_STRENGTH"]
    sides = feat.rest_features(rows).where(F.col("GAME_DATE") == start).select("TEAM_ID", "TEAM_ABBREVIATION", *own)
    sides = stage(sides, spark, "day_features")
    games = schedule.withColumn("GAME_DATE", start)
    for side, key in (("HOME", "HOME_TEAM_ID"), ("AWAY", "VISITOR_TEAM_ID")):
        named = [F.col(c).alias(f"{side}_{c}") for c in own]
        games = games.join(sides.select(F.col("TEAM_ID").alias(key), F.col("TEAM_ABBREVIATION").alias(f"{side}_TEAM"), *named), key, "left")
    return games.withColumns({"HOME_SCHEDULE_STRENGTH": F.col("AWAY_L10_MARGIN"), "AWAY_SCHEDULE_STRENGTH": F.col("HOME_L10_MARGIN")})


def score_day_schedule(spark: SparkSession, data_dir: str, day: str = "2024-01-15",
                       settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Home-win probability for each game on one day's main-league schedule.

    Each side's features come from its games before that day only. The model is
    fitted on the complete matchups played before the day. A game with a missing side,
    or with one that lacks history (a debut), has a null probability.
    """
    start = F.to_date(F.lit(str(day)))
    schedule = stage(schedule_frame(tables.scoreboard(spark, data_dir), day), spark, "day_schedule")
    cols = ["GAME_ID", "GAME_DATE", "TEAM_ID", "TEAM_ABBREVIATION", "PTS", "PLUS_MINUS", "WIN", "HOME"]
    history = clean_frame(spark, data_dir).where(F.col("GAME_DATE") < start).select(*cols)
    games = stage(day_features(spark, history, schedule, tables.teams(spark, data_dir), day), spark, "day_games")
    key = (spark.sparkContext.applicationId, data_dir, _stamp(spark, data_dir), f"before {day}", "real", settings)
    model = _models.get(key)
    if model is None:
        train = matchup_table(spark, data_dir).where(F.col("GAME_DATE") < start)
        model = winmodel.fit(train, FEATURES, "HOME_WIN", settings)
        _models[key] = model
    scored = winmodel.score(model, games.na.drop(subset=FEATURES), p="P_HOME").select("GAME_ID", "P_HOME", "PREDICTION")
    return games.join(scored, "GAME_ID", "left").select(
        "GAME_ID", "GAME_DATE", "HOME_TEAM_ID", "VISITOR_TEAM_ID", "HOME_TEAM", "AWAY_TEAM", "P_HOME", "PREDICTION"
    )
