"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

import oracle
from tipoff.plans import collect, collect_sql, features, features_sql, forecasting, forecasting_sql
from tipoff.plans import quality, quality_sql

CASES = [
    (collect.season_scan, collect_sql.SEASON_SCAN_SQL),
    (collect.union_seasons, collect_sql.UNION_SEASONS_SQL),
    (collect.dedup_team_games, collect_sql.DEDUP_TEAM_GAMES_SQL),
    (collect.completed_games, collect_sql.COMPLETED_GAMES_SQL),
    (collect.win_flag, collect_sql.WIN_FLAG_SQL),
    (collect.parse_game_date, collect_sql.PARSE_GAME_DATE_SQL),
    (collect.project_available, collect_sql.PROJECT_AVAILABLE_SQL),
    (collect.clean_game_log, collect_sql.CLEAN_GAME_LOG_SQL),
    (collect.lost_team_games, collect_sql.LOST_TEAM_GAMES_SQL),
    (collect.log_profile, collect_sql.LOG_PROFILE_SQL),
    (collect.chronological_log, collect_sql.CHRONOLOGICAL_LOG_SQL),
    (collect.earliest_games, collect_sql.EARLIEST_GAMES_SQL),
    (collect.season_coverage, collect_sql.SEASON_COVERAGE_SQL),
    (collect.late_fetches, collect_sql.LATE_FETCHES_SQL),
    (collect.write_clean_log_csv, collect_sql.WRITE_CLEAN_LOG_CSV_SQL),
    (features.opponent_points, features_sql.OPPONENT_POINTS_SQL),
    (features.team_form, features_sql.TEAM_FORM_SQL),
    (features.form_custom_windows, features_sql.FORM_CUSTOM_WINDOWS_SQL),
    (features.opponent_strength, features_sql.OPPONENT_STRENGTH_SQL),
    (features.team_features, features_sql.TEAM_FEATURES_SQL),
    (features.matchup_rows, features_sql.MATCHUP_ROWS_SQL),
    (features.build_matchups, features_sql.BUILD_MATCHUPS_SQL),
    (features.incomplete_matchups, features_sql.INCOMPLETE_MATCHUPS_SQL),
    (features.latest_matchups, features_sql.LATEST_MATCHUPS_SQL),
    (features.feature_columns, features_sql.FEATURE_COLUMNS_SQL),
    (features.temporal_split, features_sql.TEMPORAL_SPLIT_SQL),
    (features.always_home_baseline, features_sql.ALWAYS_HOME_BASELINE_SQL),
    (features.better_form_baseline, features_sql.BETTER_FORM_BASELINE_SQL),
    (features.rest_advantage_win_rate, features_sql.REST_ADVANTAGE_WIN_RATE_SQL),
    (features.back_to_back_win_rate, features_sql.BACK_TO_BACK_WIN_RATE_SQL),
    (quality.inconsistent_games, quality_sql.INCONSISTENT_GAMES_SQL),
    (quality.unpaired_games, quality_sql.UNPAIRED_GAMES_SQL),
    (quality.team_season_records, quality_sql.TEAM_SEASON_RECORDS_SQL),
    (quality.home_win_rate_by_season, quality_sql.HOME_WIN_RATE_BY_SEASON_SQL),
    (quality.abbreviation_history, quality_sql.ABBREVIATION_HISTORY_SQL),
    (quality.unplayed_scheduled_games, quality_sql.UNPLAYED_SCHEDULED_GAMES_SQL),
    (quality.unscheduled_results, quality_sql.UNSCHEDULED_RESULTS_SQL),
    (quality.reconcile_results, quality_sql.RECONCILE_RESULTS_SQL),
    (quality.incomplete_copy_status, quality_sql.INCOMPLETE_COPY_STATUS_SQL),
    (forecasting.forecast_scores, forecasting_sql.FORECAST_SCORES_SQL),
    (forecasting.forecast_accuracy, forecasting_sql.FORECAST_ACCURACY_SQL),
    (forecasting.forecast_log_loss, forecasting_sql.FORECAST_LOG_LOSS_SQL),
    (forecasting.forecast_auc, forecasting_sql.FORECAST_AUC_SQL),
    (forecasting.forecast_accuracy_lift, forecasting_sql.FORECAST_ACCURACY_LIFT_SQL),
    (forecasting.forecast_calibration, forecasting_sql.FORECAST_CALIBRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf0001, job, sql):
    ok, msg = oracle.compare(job(spark, sf0001), sql, sf0001)
    assert ok, msg


def test_schedule_of_a_day_matches_sql(spark, sf0001):
    ok, msg = oracle.compare(quality.schedule_for_date(spark, sf0001, day="2024-01-15"), quality_sql.SCHEDULE_FOR_DATE_SQL, sf0001)
    assert ok, msg


# The dirty copy has nulls, repeated rows and repeated keys. Jobs that do not
# need the home flag must agree with the plain SQL there.
DIRTY = [
    (collect.dedup_team_games, collect_sql.DEDUP_TEAM_GAMES_SQL),
    (collect.lost_team_games, collect_sql.LOST_TEAM_GAMES_SQL),
    (collect.log_profile, collect_sql.LOG_PROFILE_SQL),
    (quality.inconsistent_games, quality_sql.INCONSISTENT_GAMES_SQL),
    (quality.unplayed_scheduled_games, quality_sql.UNPLAYED_SCHEDULED_GAMES_SQL),
    (quality.incomplete_copy_status, quality_sql.INCOMPLETE_COPY_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", DIRTY, ids=[c[0].__name__ for c in DIRTY])
def test_job_matches_sql_on_dirty_copy(spark, data_root, job, sql):
    folder = os.path.join(data_root, "odd")
    ok, msg = oracle.compare(job(spark, folder), sql, folder)
    assert ok, msg


# The dirty copy also has kept rows without matchup text; the clean log must
# stop there instead of guessing the home side.
@pytest.mark.parametrize("job", [collect.clean_game_log, features.team_features],
                         ids=["clean_game_log", "team_features"])
def test_null_matchup_on_kept_row_fails(spark, data_root, job):
    with pytest.raises(Exception, match="MATCHUP is null"):
        job(spark, os.path.join(data_root, "odd")).collect()


@pytest.fixture(scope="module")
def dirty_with_matchups(data_root, tmp_path_factory):
    """The dirty copy without the rows that lack matchup text, built for the test."""
    src = os.path.join(data_root, "odd")
    out = tmp_path_factory.mktemp("dirty_with_matchups")
    con = duckdb.connect()
    for t in oracle.TABLES:
        path = os.path.join(src, f"{t}.parquet")
        where = " WHERE MATCHUP IS NOT NULL" if t == "game_log" else ""
        con.execute(f"COPY (SELECT * FROM read_parquet('{path}'){where}) "
                    f"TO '{out / (t + '.parquet')}' (FORMAT parquet)")
    return str(out)


DIRTY_FEATURES = [
    (collect.clean_game_log, collect_sql.CLEAN_GAME_LOG_SQL),
    (features.team_features, features_sql.TEAM_FEATURES_SQL),
    (features.matchup_rows, features_sql.MATCHUP_ROWS_SQL),
    (features.build_matchups, features_sql.BUILD_MATCHUPS_SQL),
    (forecasting.forecast_auc, forecasting_sql.FORECAST_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", DIRTY_FEATURES, ids=[c[0].__name__ for c in DIRTY_FEATURES])
def test_features_match_sql_on_dirty_rows(spark, dirty_with_matchups, job, sql):
    ok, msg = oracle.compare(job(spark, dirty_with_matchups), sql, dirty_with_matchups)
    assert ok, msg
