"""Form from results known at the time, and power ratings. All games are invented."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from tipoff.operators import features as feat
from tipoff.operators.known import form_as_known
from tipoff.plans import features, features_sql
from tipoff.plans.collect import clean_with


def rows(df, columns):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*columns).fillna(-999.0).collect())


def test_late_results_are_passed_over(spark, sf0001):
    ok, why = oracle.compare(features.matchups_as_known(spark, sf0001), features_sql.MATCHUPS_AS_KNOWN_SQL, sf0001)
    assert ok, why


@pytest.mark.parametrize("chunk", [21, 250_000])
def test_results_known_from_the_start_give_plain_form(spark, sf0001, chunk):
    clean = clean_with(spark, sf0001, "FETCHED_AT").withColumn("FETCHED_AT", F.lit(dt.datetime(1999, 1, 1)))
    columns = ["GAME_ID", "TEAM_ID", *feat.form_columns((3, 20))]
    assert rows(form_as_known(clean, (3, 20), chunk), columns) == rows(feat.team_form(clean, (3, 20)), columns)


def test_stretches_of_a_team_share_what_is_known(spark, sf0001):
    """Also with some results fetched before their day and others long after it."""
    clean = clean_with(spark, sf0001, "FETCHED_AT").where("TEAM_ID % 5 < 4")
    moved = F.expr("GAME_DATE + make_dt_interval(pmod(hash(GAME_ID), 90) - 30)").cast("timestamp_ntz")
    clean = clean.withColumn("FETCHED_AT", moved).cache()
    columns = ["GAME_ID", "TEAM_ID", *feat.form_columns((3, 20))]
    assert rows(form_as_known(clean, (3, 20), 21), columns) == rows(form_as_known(clean, (3, 20)), columns)
