"""Skew-safe sequences and the edge cases of cleaning and features.

All rows are invented for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import SIX_GAMES, extract_frame, extract_rows
from tipoff.operators import cleaning, features, matchups, sequence
from tipoff.plans import collect


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_tiny_chunks_match_one_partition_per_team(spark, sf0001):
    """Cutting each team's history into chunks of 21 rows with look-back copies
    gives exactly the features of the unsplit history (the catch-all team
    holds many chunks here)."""
    clean = collect.clean_frame(spark, sf0001).cache()
    cols = ["GAME_ID", "TEAM_ID"] + features.form_columns((3, 5, 10, 20))
    whole = features.team_form(clean, chunk_rows=10_000_000)
    tiny = features.team_form(clean, chunk_rows=21)
    assert _rows(whole, cols) == _rows(tiny, cols)
    w = Window.partitionBy("TEAM_ID").orderBy("GAME_DATE", "GAME_ID")
    plain = clean.withColumn("OPP_PTS", F.col("PTS") - F.col("PLUS_MINUS")).select(
        "GAME_ID", "TEAM_ID",
        F.avg("PTS").over(w.rowsBetween(-20, -1)).alias("L20_PTS"),
        F.avg("OPP_PTS").over(w.rowsBetween(-3, -1)).alias("L3_OPP_PTS"),
    )
    assert _rows(plain, ["GAME_ID", "TEAM_ID", "L20_PTS", "L3_OPP_PTS"]) == _rows(
        tiny, ["GAME_ID", "TEAM_ID", "L20_PTS", "L3_OPP_PTS"])


def test_positions_are_dense_per_entity(spark, sf0001):
    clean = collect.clean_frame(spark, sf0001)
    pos = sequence.with_position(clean, "TEAM_ID", "GAME_DATE", ["GAME_ID"])
    check = pos.groupBy("TEAM_ID").agg(F.count(F.lit(1)).alias("n"), F.max(sequence.POS).alias("m"),
                                       F.count_distinct(sequence.POS).alias("d"))
    assert check.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_thousands_of_games_of_one_team_on_one_day(spark):
    """A catch-all team with most games on two days gets what one window over all its games gives."""
    games = spark.range(6000).select(
        F.lpad(F.col("id").cast("string"), 10, "0").alias("GAME_ID"), F.when(F.col("id") % 50 == 0, F.col("id") % 7).otherwise(9).alias("TEAM_ID"),
        F.date_add(F.lit(dt.date(2022, 10, 1)), F.when(F.col("id") % 40 == 0, (F.col("id") % 30).cast("int")).otherwise((F.col("id") % 2).cast("int") * 3)).alias("GAME_DATE"),
        F.lit("ABC").alias("TEAM_ABBREVIATION"), F.pmod(F.hash("id"), F.lit(60)).cast("long").alias("PTS"), F.lit(1.0).alias("PLUS_MINUS"),
        (F.col("id") % 3 == 0).cast("int").alias("WIN"), F.lit(1).alias("HOME"),
    ).repartition(5)
    form = features.team_form(games, chunk_rows=700)
    w = Window.partitionBy("TEAM_ID").orderBy("GAME_DATE", "GAME_ID")
    plain = games.select("GAME_ID", F.avg("PTS").over(w.rowsBetween(-20, -1)).alias("L20_PTS"), F.avg("WIN").over(w.rowsBetween(-3, -1)).alias("L3_WIN_PCT"))
    cols = ["GAME_ID", "L20_PTS", "L3_WIN_PCT"]
    key = lambda r: r[0]
    found = sorted((tuple(r) for r in form.select(*cols).collect()), key=key)
    assert found == sorted((tuple(r) for r in plain.collect()), key=key)


def test_numbers_follow_the_order(spark):
    rows = [(i * 7 % 101, "x" if i % 3 else None) for i in range(101)]
    found = sequence.numbered(spark.createDataFrame(rows, "k int, v string").repartition(4), ["k"]).collect()
    assert sorted((r["_pos"], r.k) for r in found) == [(i + 1, i) for i in range(101)]
    assert sequence.numbered(spark.createDataFrame([], "k int"), ["k"]).count() == 0


def test_chunk_must_exceed_frame(spark):
    df = spark.createDataFrame([(1, 1)], "e int, _pos long")
    with pytest.raises(ValueError):
        sequence.chunked(df, lookback=20, chunk_rows=20)


def _clean(spark, rows):
    return cleaning.clean_log(extract_frame(spark, rows))


def _row(g, day, team, tid, matchup, wl, pts, pm, src, season="2022-23"):
    return (str(g).zfill(10), day, tid, team, matchup, wl, pts, 0.4, 0.3, 0.7, 40, 20, 7, 5, 12, pm,
            season, "00", src, dt.datetime(2022, 12, 1))


def test_first_copy_without_result_loses_the_team_game(spark):
    rows = [
        _row(1, "2022-11-01", "AAA", 1, "AAA vs. BBB", None, 50, None, 0),
        _row(1, "2022-11-01", "AAA", 1, "AAA vs. BBB", "W", 100, 5.0, 1),
        _row(1, "2022-11-01", "BBB", 2, "BBB @ AAA", "L", 95, -5.0, 2),
    ]
    clean = _clean(spark, rows)
    assert _rows(clean, ["TEAM_ID"]) == [(2,)]


def test_result_text_and_matchup_variants(spark):
    rows = [
        _row(1, "2022-11-01", "AAA", 1, "AAA vs BBB", "w", 100, 5.0, 0),
        _row(2, "2022-11-02", "AAA", 1, "AAA VS. BBB", "T", 100, 5.0, 1),
        _row(3, "2022-11-03", "AAA", 1, "AAA @ BBB", "W", 100, 5.0, 2),
    ]
    got = {int(r.GAME_ID): (r.WIN, r.HOME) for r in _clean(spark, rows).collect()}
    assert got == {1: (0, 1), 2: (0, 0), 3: (1, 0)}


def test_null_matchup_on_a_kept_row_fails(spark):
    rows = [_row(1, "2022-11-01", "AAA", 1, None, "W", 100, 5.0, 0)]
    with pytest.raises(Exception, match="MATCHUP is null"):
        _clean(spark, rows).collect()


def test_invalid_date_text_fails(spark):
    rows = [_row(1, "2022-13-45", "AAA", 1, "AAA vs. BBB", "W", 100, 5.0, 0)]
    with pytest.raises(Exception, match="invalid date text"):
        _clean(spark, rows).collect()


def test_missing_optional_column_changes_nothing(spark):
    full = extract_frame(spark, extract_rows(SIX_GAMES))
    cols = matchups.matchup_columns()
    a = matchups.complete_matchups(matchups.matchup_rows(features.team_features(cleaning.clean_log(full))))
    b = matchups.complete_matchups(matchups.matchup_rows(
        features.team_features(cleaning.clean_log(full.drop("FT_PCT")))))
    assert _rows(a, cols) == _rows(b, cols)
    assert "FT_PCT" not in cleaning.clean_log(full.drop("FT_PCT")).columns


def test_null_plus_minus_counts_for_points_only(spark):
    rows = extract_rows(SIX_GAMES[:2])
    # AAA's first game loses its plus-minus.
    rows[0] = rows[0][:15] + (None,) + rows[0][16:]
    form = features.team_form(_clean(spark, rows))
    second = form.where((F.col("TEAM_ID") == 1) & (F.col("GAME_ID") == "0000000002")).first()
    assert second.L3_PTS == 100 and second.L3_OPP_PTS is None and second.L3_MARGIN is None


def test_single_row_game_counts_in_form_not_in_rest(spark):
    rows = extract_rows(SIX_GAMES[:1]) + [
        _row(7, "2022-09-22", "AAA", 1, "AAA vs. ZZZ", "W", 130, 30.0, 90),
        _row(8, "2022-09-23", "AAA", 1, "AAA vs. BBB", "W", 100, 1.0, 91),
        _row(8, "2022-09-23", "BBB", 2, "BBB @ AAA", "L", 99, -1.0, 92),
    ]
    clean = _clean(spark, rows)
    tf = features.team_features(clean).where((F.col("TEAM_ID") == 1) & (F.col("GAME_ID") == "0000000008")).first()
    # Form sees games 1 and 7; rest sees only game 1 (three days earlier).
    assert tf.L3_MARGIN == (100 + 130) / 2 - (90 + 100) / 2
    assert tf.REST_DAYS == 3 and tf.GAMES_LAST_7D == 1
    assert tf.PREV_GAME_DATE == dt.date(2022, 9, 20)


def test_three_team_game_gives_six_pairs(spark):
    rows = [
        _row(1, "2022-11-01", "AAA", 1, "AAA vs. BBB", "W", 100, 5.0, 0),
        _row(1, "2022-11-01", "BBB", 2, "BBB @ AAA", "L", 95, -5.0, 1),
        _row(1, "2022-11-01", "CCC", 3, "CCC @ DDD", "L", 90, -3.0, 2),
    ]
    paired = features.opponent_strength(features.team_form(_clean(spark, rows)))
    assert paired.count() == 6


def test_both_rows_away_make_no_matchup_but_count_in_history(spark):
    rows = [
        _row(1, "2022-11-01", "AAA", 1, "AAA @ BBB", "W", 100, 5.0, 0),
        _row(1, "2022-11-01", "BBB", 2, "BBB @ AAA", "L", 95, -5.0, 1),
        _row(2, "2022-11-03", "AAA", 1, "AAA vs. BBB", "W", 100, 5.0, 2),
        _row(2, "2022-11-03", "BBB", 2, "BBB @ AAA", "L", 95, -5.0, 3),
    ]
    pairs = matchups.matchup_rows(features.team_features(_clean(spark, rows))).collect()
    assert [p.GAME_ID for p in pairs] == ["0000000002"]
    assert pairs[0].HOME_L3_MARGIN == 5 and pairs[0].HOME_REST_DAYS == 2


def test_two_games_on_one_day(spark):
    rows = [
        _row(1, "2022-11-01", "AAA", 1, "AAA vs. BBB", "W", 100, 5.0, 0),
        _row(1, "2022-11-01", "BBB", 2, "BBB @ AAA", "L", 95, -5.0, 1),
        _row(2, "2022-11-01", "AAA", 1, "AAA vs. CCC", "W", 100, 5.0, 2),
        _row(2, "2022-11-01", "CCC", 3, "CCC @ AAA", "L", 95, -5.0, 3),
    ]
    tf = features.team_features(_clean(spark, rows)).where(
        (F.col("TEAM_ID") == 1) & (F.col("GAME_ID") == "0000000002")).first()
    assert (tf.REST_DAYS, tf.BACK_TO_BACK, tf.GAMES_LAST_7D) == (0, 1, 1)
    assert tf.PREV_GAME_DATE == dt.date(2022, 11, 1)


def test_twenty_second_game_drops_the_first(spark):
    rows = []
    src = 0
    for g in range(1, 23):
        day = (dt.date(2022, 10, 1) + dt.timedelta(days=2 * g)).isoformat()
        pts = 200 if g == 1 else 100
        rows.append(_row(g, day, "AAA", 1, "AAA vs. BBB", "W", pts, 1.0, src))
        rows.append(_row(g, day, "BBB", 2, "BBB @ AAA", "L", pts - 1, -1.0, src + 1))
        src += 2
    form = features.team_form(_clean(spark, rows)).where(F.col("TEAM_ID") == 1)
    by_game = {int(r.GAME_ID): r for r in form.collect()}
    assert by_game[21].L20_PTS == (200 + 19 * 100) / 20
    assert by_game[22].L20_PTS == 100


def test_rest_is_worked_out_without_the_form(spark, monkeypatch):
    """Rows are sorted and dealt out several times for rest, so they carry no column that it doesn't need."""
    seen = []
    rest = features.rest_features
    monkeypatch.setattr(features, "rest_features", lambda paired: seen.append(paired.columns) or rest(paired))
    clean = cleaning.clean_log(extract_frame(spark, extract_rows(SIX_GAMES)))
    assert features.team_features(clean).count() == 12
    assert seen == [["GAME_ID", "TEAM_ID", "GAME_DATE", "OPP_TEAM_ID", "SCHEDULE_STRENGTH"]]


def test_rest_of_large_teams_equals_that_of_small_ones(spark, sf0001):
    """A team's rest is the same from windows over its rows as from its games per day, used for teams with very many rows."""
    games = features.with_opponent(collect.clean_frame(spark, sf0001).select("GAME_ID", "TEAM_ID", "GAME_DATE")).cache()
    found = [_rows(features.rest_features(games, chunk_rows=n).na.fill({"GAMES_LAST_7D": -1}).withColumn("PREV_GAME_DATE", F.coalesce("PREV_GAME_DATE", F.lit(dt.date(1900, 1, 1)))),
                   ["TEAM_ID", "GAME_ID", "OPP_TEAM_ID", "PREV_GAME_DATE", "REST_DAYS", "BACK_TO_BACK", "GAMES_LAST_7D"]) for n in (30, 10_000_000)]
    assert found[0] == found[1] and len(found[0]) == games.count()


def test_features_are_dealt_out_by_game_once(spark):
    """The wide feature rows already lie by game when the two sides are paired, so that pairing moves nothing."""
    clean = cleaning.clean_log(extract_frame(spark, extract_rows(SIX_GAMES)))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = matchups.matchup_rows(features.team_features(clean))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    by_game = [line for line in plan.splitlines() if "Exchange hashpartitioning(GAME_ID" in line]
    # Form and rest of the home side and of the away side.
    assert plan.count("SortMergeJoin") == 3 and len(by_game) == 4
