"""The model jobs with a few trees: what they promise beside their figures."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tipoff.operators import cleaning, features, matchups
from tipoff.plans import collect, modelling
from tipoff.plans import features as feature_jobs


@pytest.fixture(scope="module")
def games(spark, sf0001):
    return modelling.matchup_table(spark, sf0001)


def values(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_stage_counts_are_plain_counts(spark, sf0001):
    stacked = collect.union_seasons(spark, sf0001)
    clean = cleaning.clean_log(stacked).cache()
    pairs = matchups.matchup_rows(features.team_features(clean)).cache()
    day = F.col("GAME_DATE") < "2022-10-01"
    right = {
        "stacked": stacked.count(), "deduplicated": stacked.select("GAME_ID", "TEAM_ID").distinct().count(), "clean": clean.count(),
        "with_opponent": features.with_opponent(clean).count(), "paired": pairs.count(), "complete": pairs.dropna().count(),
        "train": pairs.dropna().where(day).count(), "test": pairs.dropna().where(~day).count(),
    }
    assert {r.STAGE: r.ROWS for r in feature_jobs.stage_counts(spark, sf0001).collect()} == right
