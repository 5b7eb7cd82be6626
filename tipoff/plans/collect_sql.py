"""Reference SQL (DuckDB dialect) for the collection jobs.

Each constant states, over views named after the stored tables, what the job
of the same name returns. Tests run it in DuckDB and compare with the Spark job.
"""

from tipoff import config

_SEASONS = ", ".join(f"'{s}'" for s in config.FETCH_SEASONS)

UNION_SEASONS_SQL = f"""
SELECT * FROM game_log
WHERE LEAGUE_ID = '{config.MAIN_LEAGUE}' AND SEASON IN ({_SEASONS})
"""

SEASON_SCAN_SQL = """
SELECT * FROM game_log WHERE SEASON = '2012-13' AND LEAGUE_ID = '00'
"""

DEDUP_TEAM_GAMES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY SEASON, SRC_ROW) AS rn
  FROM ({UNION_SEASONS_SQL})
) WHERE rn = 1
"""

COMPLETED_GAMES_SQL = f"""
SELECT * FROM ({DEDUP_TEAM_GAMES_SQL}) WHERE WL IS NOT NULL
"""

WIN_FLAG_SQL = f"""
SELECT GAME_ID, TEAM_ID, WL, CAST(WL = 'W' AS INTEGER) AS WIN FROM ({COMPLETED_GAMES_SQL})
"""

PARSE_GAME_DATE_SQL = f"""
SELECT GAME_ID, TEAM_ID, CAST(strptime(GAME_DATE, '%Y-%m-%d') AS DATE) AS GAME_DATE FROM ({COMPLETED_GAMES_SQL})
"""

HOME_FLAG_SQL = f"""
SELECT GAME_ID, TEAM_ID, MATCHUP, CAST(regexp_matches(MATCHUP, 'vs.') AS INTEGER) AS HOME
FROM ({COMPLETED_GAMES_SQL})
"""


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


CLEAN_GAME_LOG_SQL = f"""
SELECT GAME_ID, CAST(strptime(GAME_DATE, '%Y-%m-%d') AS DATE) AS GAME_DATE, TEAM_ID, TEAM_ABBREVIATION,
       MATCHUP, WL, PTS, {_no_nan('FG_PCT')}, {_no_nan('FG3_PCT')}, {_no_nan('FT_PCT')},
       REB, AST, STL, BLK, TOV, {_no_nan('PLUS_MINUS')},
       CAST(WL = 'W' AS INTEGER) AS WIN, CAST(regexp_matches(MATCHUP, 'vs.') AS INTEGER) AS HOME
FROM ({COMPLETED_GAMES_SQL})
"""

PROJECT_AVAILABLE_SQL = CLEAN_GAME_LOG_SQL
WRITE_CLEAN_LOG_CSV_SQL = CLEAN_GAME_LOG_SQL

LOST_TEAM_GAMES_SQL = f"""
WITH rows AS (SELECT DISTINCT GAME_ID, TEAM_ID, SEASON, SRC_ROW, WL FROM ({UNION_SEASONS_SQL})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY SEASON, SRC_ROW) AS rn FROM rows
),
firsts AS (SELECT GAME_ID, TEAM_ID FROM ranked WHERE rn = 1 AND WL IS NULL),
later AS (
  SELECT GAME_ID, TEAM_ID, arg_min(WL, rn) AS WL_LATER FROM ranked WHERE WL IS NOT NULL GROUP BY ALL
),
copies AS (SELECT GAME_ID, TEAM_ID, count(*) AS N_COPIES FROM rows GROUP BY ALL)
SELECT f.GAME_ID, f.TEAM_ID, c.N_COPIES, l.WL_LATER
FROM firsts f JOIN later l USING (GAME_ID, TEAM_ID) JOIN copies c USING (GAME_ID, TEAM_ID)
"""

LOG_PROFILE_SQL = f"""
SELECT (SELECT count(*) FROM ({DEDUP_TEAM_GAMES_SQL})) AS ROWS_BEFORE,
       count(*) AS ROWS_AFTER, min(GAME_DATE) AS FIRST_DATE, max(GAME_DATE) AS LAST_DATE,
       count(DISTINCT GAME_ID) AS GAMES
FROM ({CLEAN_GAME_LOG_SQL})
"""

CHRONOLOGICAL_LOG_SQL = f"""
SELECT row_number() OVER (ORDER BY GAME_DATE, GAME_ID, TEAM_ID) AS ROW_NUM, GAME_ID, TEAM_ID, GAME_DATE
FROM ({CLEAN_GAME_LOG_SQL})
"""

EARLIEST_GAMES_SQL = f"""
SELECT * FROM ({CLEAN_GAME_LOG_SQL}) ORDER BY GAME_DATE, GAME_ID, TEAM_ID LIMIT 5
"""

SEASON_COVERAGE_SQL = """
SELECT s.SEASON, s.LEAGUE_ID, count(g.SEASON) AS ROWS, count(g.SEASON) = 0 AS MISSING
FROM (SELECT DISTINCT SEASON, LEAGUE_ID FROM seasons WHERE IN_FETCH_LIST) s
LEFT JOIN game_log g ON g.SEASON = s.SEASON AND g.LEAGUE_ID = s.LEAGUE_ID
GROUP BY s.SEASON, s.LEAGUE_ID
"""

LATE_FETCHES_SQL = """
SELECT SEASON, count(*) AS ROWS,
       count(*) FILTER (WHERE d > 7) AS LATE_ROWS, max(d) AS MAX_DELAY_DAYS
FROM (
  SELECT SEASON, CAST(floor(epoch(FETCHED_AT - CAST(strptime(GAME_DATE, '%Y-%m-%d') AS TIMESTAMP)) / 86400) AS BIGINT) AS d
  FROM game_log
) GROUP BY SEASON
"""
