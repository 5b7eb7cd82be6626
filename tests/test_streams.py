"""Streamed tables against the batch result: late rows, restarts and folders given as URIs."""

from builders import SIX_GAMES, extract_frame, extract_rows
from tipoff.plans import modelling
from tipoff.sources.tables import read_table


def test_changed_input_gets_a_new_stamp(spark, tmp_path):
    folder = f"file://{tmp_path}"
    extract_frame(spark, extract_rows(SIX_GAMES)).write.parquet(f"{folder}/game_log")
    before = modelling._stamp(spark, folder)
    assert before == modelling._stamp(spark, folder)
    extract_frame(spark, extract_rows(SIX_GAMES[:1])).write.mode("append").parquet(f"{folder}/game_log")
    assert before != modelling._stamp(spark, folder)
    assert read_table(spark, folder, "game_log").count() == 14
