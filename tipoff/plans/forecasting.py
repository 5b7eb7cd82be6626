"""Outside forecasts scored against the games' actual results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import forecasts as fc
from tipoff.operators import metrics
from tipoff.operators.quality import two_sided_games
from tipoff.plans.collect import clean_frame
from tipoff.session import stage
from tipoff.sources import tables


def forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecaster's last valid pre-game home-win probability per game, with the result."""
    games = two_sided_games(clean_frame(spark, data_dir))
    return fc.scored_forecasts(tables.forecasts(spark, data_dir), games)


def _scores(spark, data_dir):
    # Scores feed grouped metrics that read them more than once.
    return stage(forecast_scores(spark, data_dir), spark, "forecast_scores")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(forecast_scores(spark, data_dir), "Y", "P", ["SOURCE"])


def forecast_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss(forecast_scores(spark, data_dir), "Y", "P", ["SOURCE"])


def forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exact_auc(_scores(spark, data_dir), "Y", "P", ["SOURCE"])


def approx_forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_auc(_scores(spark, data_dir), "Y", "P", ["SOURCE"])


def forecast_accuracy_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy_lift(forecast_scores(spark, data_dir), "Y", "P", ["SOURCE"])


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calibration(forecast_scores(spark, data_dir), "Y", "P", ["SOURCE"]).select(
        "SOURCE", "BIN", "N", "MEAN_PRED", "FRAC_POS"
    )
