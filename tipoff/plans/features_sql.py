"""Reference SQL (DuckDB dialect) for the feature jobs.

These are deliberately plain: per-team windows over whole histories and a
brute-force self-join for the 7-day count, so they check the distributed
plans of ``tipoff.operators`` by another route.
"""

from tipoff import config
from tipoff.plans.collect_sql import CLEAN_GAME_LOG_SQL, DEDUP_TEAM_GAMES_SQL, UNION_SEASONS_SQL


def _form_sql(windows) -> str:
    cols = []
    for w in windows:
        frame = f"OVER (PARTITION BY TEAM_ID ORDER BY GAME_DATE, GAME_ID ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
        cols += [
            f"avg(PTS) {frame} AS L{w}_PTS",
            f"avg(OPP_PTS) {frame} AS L{w}_OPP_PTS",
            f"avg(PTS) {frame} - avg(OPP_PTS) {frame} AS L{w}_MARGIN",
            f"avg(WIN) {frame} AS L{w}_WIN_PCT",
        ]
    return f"""
SELECT GAME_ID, TEAM_ID, GAME_DATE, TEAM_ABBREVIATION, WIN, HOME, OPP_PTS, {', '.join(cols)}
FROM (SELECT *, PTS - PLUS_MINUS AS OPP_PTS FROM ({CLEAN_GAME_LOG_SQL}))
"""


TEAM_FORM_SQL = _form_sql(config.DEFAULT_WINDOWS)

OPPONENT_POINTS_SQL = f"SELECT GAME_ID, TEAM_ID, PTS - PLUS_MINUS AS OPP_PTS FROM ({CLEAN_GAME_LOG_SQL})"


def _pick(prefix: str, windows=config.DEFAULT_WINDOWS) -> str:
    return f"SELECT GAME_ID, TEAM_ID, {', '.join(f'L{w}_{prefix}' for w in windows)} FROM ({TEAM_FORM_SQL})"


ROLLING_POINTS_SQL = _pick("PTS")
ROLLING_POINTS_ALLOWED_SQL = _pick("OPP_PTS")
ROLLING_MARGIN_SQL = _pick("MARGIN")
ROLLING_WIN_RATE_SQL = _pick("WIN_PCT")

FORM_CUSTOM_WINDOWS_SQL = (
    "SELECT GAME_ID, TEAM_ID, "
    + ", ".join(f"L{w}_PTS, L{w}_OPP_PTS, L{w}_MARGIN, L{w}_WIN_PCT" for w in (7, 15))
    + f" FROM ({_form_sql((7, 15))})"
)

_PAIRED_SQL = f"""
SELECT f.*, o.TEAM_ID AS OPP_TEAM_ID, o.L10_MARGIN AS OPP_L10_MARGIN, o.L10_MARGIN AS SCHEDULE_STRENGTH
FROM ({TEAM_FORM_SQL}) f JOIN ({TEAM_FORM_SQL}) o ON f.GAME_ID = o.GAME_ID AND f.TEAM_ID <> o.TEAM_ID
"""

OPPONENT_STRENGTH_SQL = f"""
SELECT GAME_ID, TEAM_ID, OPP_TEAM_ID, GAME_DATE, HOME, L10_MARGIN, OPP_L10_MARGIN, SCHEDULE_STRENGTH
FROM ({_PAIRED_SQL})
"""

_RESTED_SQL = f"""
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY TEAM_ID ORDER BY GAME_DATE, GAME_ID, OPP_TEAM_ID) AS pos,
         lag(GAME_DATE) OVER (PARTITION BY TEAM_ID ORDER BY GAME_DATE, GAME_ID, OPP_TEAM_ID) AS PREV_GAME_DATE
  FROM ({_PAIRED_SQL})
),
fatigue AS (
  SELECT r.TEAM_ID, r.pos, count(q.pos) AS n
  FROM p r JOIN p q ON q.TEAM_ID = r.TEAM_ID AND q.pos <= r.pos - 1
       AND q.GAME_DATE > r.PREV_GAME_DATE - INTERVAL 7 DAY AND q.GAME_DATE <= r.PREV_GAME_DATE
  GROUP BY r.TEAM_ID, r.pos
)
SELECT p.*,
       CAST(least(coalesce(date_diff('day', PREV_GAME_DATE, GAME_DATE), 3), 7) AS INTEGER) AS REST_DAYS,
       CAST(least(coalesce(date_diff('day', PREV_GAME_DATE, GAME_DATE), 3), 7) <= 1 AS INTEGER) AS BACK_TO_BACK,
       CAST(coalesce(fatigue.n, 0) AS INTEGER) AS GAMES_LAST_7D
FROM p LEFT JOIN fatigue USING (TEAM_ID, pos)
"""

PREVIOUS_GAME_DATE_SQL = f"SELECT GAME_ID, TEAM_ID, OPP_TEAM_ID, PREV_GAME_DATE FROM ({_RESTED_SQL})"
REST_DAYS_SQL = f"SELECT GAME_ID, TEAM_ID, OPP_TEAM_ID, REST_DAYS FROM ({_RESTED_SQL})"
BACK_TO_BACK_SQL = f"SELECT GAME_ID, TEAM_ID, OPP_TEAM_ID, BACK_TO_BACK FROM ({_RESTED_SQL})"
GAMES_LAST_7D_SQL = f"SELECT GAME_ID, TEAM_ID, OPP_TEAM_ID, GAMES_LAST_7D FROM ({_RESTED_SQL})"

_SIDE = config.side_features()

TEAM_FEATURES_SQL = f"""
SELECT GAME_ID, TEAM_ID, OPP_TEAM_ID, GAME_DATE, TEAM_ABBREVIATION, WIN, HOME, PREV_GAME_DATE, {', '.join(_SIDE)}
FROM ({_RESTED_SQL})
"""

MATCHUP_ROWS_SQL = f"""
WITH tf AS ({TEAM_FEATURES_SQL})
SELECT h.GAME_ID, h.GAME_DATE, h.TEAM_ABBREVIATION AS HOME_TEAM, h.WIN AS HOME_WIN,
       {', '.join(f'h.{c} AS HOME_{c}' for c in _SIDE)},
       a.TEAM_ABBREVIATION AS AWAY_TEAM,
       {', '.join(f'a.{c} AS AWAY_{c}' for c in _SIDE)}
FROM tf h JOIN tf a ON h.GAME_ID = a.GAME_ID AND h.HOME = 1 AND a.HOME = 0
"""

_MATCHUP_COLUMNS = (["GAME_ID", "GAME_DATE", "HOME_TEAM", "HOME_WIN"] + [f"HOME_{c}" for c in _SIDE]
                    + ["AWAY_TEAM"] + [f"AWAY_{c}" for c in _SIDE])

BUILD_MATCHUPS_SQL = f"""
SELECT * FROM ({MATCHUP_ROWS_SQL}) WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _MATCHUP_COLUMNS)}
"""

# Form over the last games that were fetched before the day of the row, by comparing all games of a team.
_KNOWN_FORM_SQL = f"""
WITH c AS (
  SELECT l.*, PTS - PLUS_MINUS AS OPP_PTS, FETCHED_AT
  FROM ({CLEAN_GAME_LOG_SQL}) l JOIN (SELECT GAME_ID, TEAM_ID, FETCHED_AT FROM ({DEDUP_TEAM_GAMES_SQL})) USING (GAME_ID, TEAM_ID)
),
e AS (
  SELECT r.GAME_ID, r.TEAM_ID, e.PTS, e.OPP_PTS, e.WIN,
         row_number() OVER (PARTITION BY r.GAME_ID, r.TEAM_ID ORDER BY e.GAME_DATE DESC, e.GAME_ID DESC) AS back
  FROM c r JOIN c e ON e.TEAM_ID = r.TEAM_ID AND e.FETCHED_AT < r.GAME_DATE
       AND (e.GAME_DATE < r.GAME_DATE OR e.GAME_DATE = r.GAME_DATE AND e.GAME_ID < r.GAME_ID)
)
SELECT c.GAME_ID, c.TEAM_ID, c.GAME_DATE, c.TEAM_ABBREVIATION, c.WIN, c.HOME, c.OPP_PTS,
       {', '.join(f"avg(e.PTS) FILTER (back <= {w}) AS L{w}_PTS, avg(e.OPP_PTS) FILTER (back <= {w}) AS L{w}_OPP_PTS, avg(e.PTS) FILTER (back <= {w}) - avg(e.OPP_PTS) FILTER (back <= {w}) AS L{w}_MARGIN, avg(e.WIN) FILTER (back <= {w}) AS L{w}_WIN_PCT" for w in config.DEFAULT_WINDOWS)}
FROM c LEFT JOIN e ON e.GAME_ID = c.GAME_ID AND e.TEAM_ID = c.TEAM_ID
GROUP BY ALL
"""

MATCHUPS_AS_KNOWN_SQL = BUILD_MATCHUPS_SQL.replace(TEAM_FORM_SQL, _KNOWN_FORM_SQL)

INCOMPLETE_MATCHUPS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST({' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in _MATCHUP_COLUMNS)} AS INTEGER) AS N_NULL
  FROM ({MATCHUP_ROWS_SQL})
) WHERE N_NULL > 0
"""

LATEST_MATCHUPS_SQL = f"""
SELECT * FROM (
  SELECT GAME_ID, GAME_DATE, HOME_TEAM, AWAY_TEAM, HOME_L10_MARGIN, AWAY_L10_MARGIN, HOME_WIN
  FROM ({BUILD_MATCHUPS_SQL}) ORDER BY GAME_DATE DESC, GAME_ID DESC, HOME_TEAM DESC, AWAY_TEAM DESC LIMIT 5
) ORDER BY GAME_DATE, GAME_ID, HOME_TEAM, AWAY_TEAM
"""

FEATURE_COLUMNS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"(CAST({i + 1} AS INTEGER), '{f}')" for i, f in enumerate(config.model_features())
) + ") AS t(POSITION, FEATURE)"

TEMPORAL_SPLIT_SQL = f"""
SELECT GAME_ID, GAME_DATE, CASE WHEN GAME_DATE < DATE '{config.DEFAULT_CUT}' THEN 'train' ELSE 'test' END AS SPLIT
FROM ({BUILD_MATCHUPS_SQL})
"""

ALWAYS_HOME_BASELINE_SQL = f"""
SELECT count(*) AS N_TEST, avg(HOME_WIN) AS ACCURACY FROM ({BUILD_MATCHUPS_SQL})
WHERE GAME_DATE >= DATE '{config.DEFAULT_CUT}'
"""

BETTER_FORM_BASELINE_SQL = f"""
SELECT count(*) AS N_TEST, avg(CAST(CAST(HOME_L10_MARGIN > AWAY_L10_MARGIN AS INTEGER) = HOME_WIN AS DOUBLE)) AS ACCURACY
FROM ({BUILD_MATCHUPS_SQL}) WHERE GAME_DATE >= DATE '{config.DEFAULT_CUT}'
"""

REST_ADVANTAGE_WIN_RATE_SQL = f"""
SELECT CAST(HOME_REST_DAYS - AWAY_REST_DAYS AS INTEGER) AS REST_DIFF, count(*) AS GAMES, avg(HOME_WIN) AS HOME_WIN_RATE
FROM ({BUILD_MATCHUPS_SQL}) GROUP BY 1
"""

BACK_TO_BACK_WIN_RATE_SQL = f"""
SELECT HOME_BACK_TO_BACK, AWAY_BACK_TO_BACK, count(*) AS GAMES, avg(HOME_WIN) AS HOME_WIN_RATE
FROM ({BUILD_MATCHUPS_SQL}) GROUP BY 1, 2
"""

STAGE_COUNTS_SQL = f"""
SELECT 'stacked' AS STAGE, (SELECT count(*) FROM ({UNION_SEASONS_SQL})) AS ROWS
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM ({DEDUP_TEAM_GAMES_SQL}))
UNION ALL SELECT 'clean', (SELECT count(*) FROM ({CLEAN_GAME_LOG_SQL}))
UNION ALL SELECT 'with_opponent', (SELECT count(*) FROM ({_PAIRED_SQL}))
UNION ALL SELECT 'paired', (SELECT count(*) FROM ({MATCHUP_ROWS_SQL}))
UNION ALL SELECT 'complete', (SELECT count(*) FROM ({BUILD_MATCHUPS_SQL}))
UNION ALL SELECT 'train', (SELECT count(*) FROM ({BUILD_MATCHUPS_SQL}) WHERE GAME_DATE < DATE '{config.DEFAULT_CUT}')
UNION ALL SELECT 'test', (SELECT count(*) FROM ({BUILD_MATCHUPS_SQL}) WHERE GAME_DATE >= DATE '{config.DEFAULT_CUT}')
"""
