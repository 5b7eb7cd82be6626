"""Reference SQL (DuckDB dialect) for the quality and summary jobs."""

from tipoff.plans.collect_sql import CLEAN_GAME_LOG_SQL, DEDUP_TEAM_GAMES_SQL, UNION_SEASONS_SQL

INCONSISTENT_GAMES_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_GAME_LOG_SQL})),
two AS (SELECT GAME_ID FROM c GROUP BY GAME_ID HAVING count(*) = 2),
pairs AS (
  SELECT a.GAME_ID, a.WIN AS w1, b.WIN AS w2, a.PLUS_MINUS AS pm, a.PTS - b.PTS AS diff
  FROM c a JOIN c b ON a.GAME_ID = b.GAME_ID AND a.TEAM_ID <> b.TEAM_ID
  WHERE a.GAME_ID IN (SELECT GAME_ID FROM two)
)
SELECT DISTINCT GAME_ID, 'same_result' AS REASON FROM pairs WHERE w1 = w2
UNION ALL
SELECT DISTINCT GAME_ID, 'points' AS REASON FROM pairs WHERE pm IS NOT NULL AND diff IS NOT NULL AND pm <> diff
"""

UNPAIRED_GAMES_SQL = f"""
SELECT GAME_ID, count(*) AS N_ROWS, sum(HOME)::BIGINT AS N_HOME FROM ({CLEAN_GAME_LOG_SQL})
GROUP BY GAME_ID HAVING count(*) <> 2 OR sum(HOME) <> 1
"""

_CLEAN_SEASONS_SQL = f"""
SELECT GAME_ID, TEAM_ID, SEASON, CAST(WL = 'W' AS INTEGER) AS WIN,
       CAST(regexp_matches(MATCHUP, 'vs.') AS INTEGER) AS HOME
FROM ({DEDUP_TEAM_GAMES_SQL}) WHERE WL IS NOT NULL
"""

TEAM_SEASON_RECORDS_SQL = f"""
SELECT TEAM_ID, SEASON, count(*) AS GAMES, sum(WIN)::BIGINT AS WINS, count(*) - sum(WIN)::BIGINT AS LOSSES,
       sum(WIN) / count(*) AS WIN_PCT
FROM ({_CLEAN_SEASONS_SQL}) GROUP BY TEAM_ID, SEASON
"""

HOME_WIN_RATE_BY_SEASON_SQL = f"""
SELECT SEASON, count(*) AS HOME_ROWS, avg(WIN) AS HOME_WIN_RATE
FROM ({_CLEAN_SEASONS_SQL}) WHERE HOME = 1 GROUP BY SEASON
"""

ABBREVIATION_HISTORY_SQL = f"""
SELECT TEAM_ID, TEAM_ABBREVIATION, min(GAME_DATE) AS FIRST_DATE, max(GAME_DATE) AS LAST_DATE, count(*) AS N_ROWS
FROM ({CLEAN_GAME_LOG_SQL}) GROUP BY TEAM_ID, TEAM_ABBREVIATION
"""

UNPLAYED_SCHEDULED_GAMES_SQL = f"""
SELECT GAME_ID, arg_max(GAME_DATE, FETCHED_AT) AS GAME_DATE, arg_max(GAME_STATUS_TEXT, FETCHED_AT) AS LAST_STATUS
FROM scoreboard
WHERE LEAGUE_ID = '00' AND GAME_ID NOT IN (SELECT GAME_ID FROM ({CLEAN_GAME_LOG_SQL}))
GROUP BY GAME_ID
"""

UNSCHEDULED_RESULTS_SQL = f"""
SELECT GAME_ID, min(GAME_DATE) AS GAME_DATE, count(*) AS N_ROWS FROM ({CLEAN_GAME_LOG_SQL})
WHERE GAME_ID NOT IN (SELECT GAME_ID FROM scoreboard WHERE LEAGUE_ID = '00')
GROUP BY GAME_ID
"""

SCHEDULE_FOR_DATE_SQL = """
WITH d AS (SELECT * FROM scoreboard WHERE GAME_DATE = DATE '2024-01-15' AND LEAGUE_ID = '00'),
last AS (SELECT GAME_ID, max(FETCHED_AT) AS t FROM d GROUP BY GAME_ID)
SELECT d.GAME_ID, max(d.HOME_TEAM_ID) AS HOME_TEAM_ID, max(d.VISITOR_TEAM_ID) AS VISITOR_TEAM_ID
FROM d JOIN last ON d.GAME_ID = last.GAME_ID AND d.FETCHED_AT = last.t
GROUP BY d.GAME_ID
"""

RECONCILE_RESULTS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY FETCHED_AT DESC, PTS DESC) AS rn FROM line_scores
  WHERE LEAGUE_ID = '00' AND GAME_STATUS_TEXT = 'Final' AND TEAM_ID IS NOT NULL AND PTS IS NOT NULL
),
final AS (SELECT GAME_ID, TEAM_ID, PTS FROM ranked WHERE rn = 1),
board AS (
  SELECT f.*, CASE WHEN (SELECT count(*) FROM final o WHERE o.GAME_ID = f.GAME_ID) = 2
              THEN (SELECT CAST(f.PTS > o.PTS AS INTEGER) FROM final o WHERE o.GAME_ID = f.GAME_ID AND o.TEAM_ID <> f.TEAM_ID LIMIT 1) END AS BOARD_WIN
  FROM final f
)
SELECT GAME_ID, TEAM_ID, l.WIN, BOARD_WIN, l.PTS AS LOG_PTS, b.PTS AS BOARD_PTS,
       CASE WHEN l.WIN IS NULL THEN 'missing_in_log' WHEN b.PTS IS NULL THEN 'missing_on_board'
            WHEN BOARD_WIN <> l.WIN THEN 'result_differs' WHEN l.PTS IS NULL OR l.PTS <> b.PTS THEN 'points_differ' ELSE 'agree' END AS FINDING
FROM ({CLEAN_GAME_LOG_SQL}) l FULL JOIN board b USING (GAME_ID, TEAM_ID)
"""

INCOMPLETE_COPY_STATUS_SQL = f"""
WITH r AS (SELECT DISTINCT SEASON, SRC_ROW, GAME_ID, TEAM_ID, FETCHED_AT FROM ({UNION_SEASONS_SQL}) WHERE WL IS NULL)
SELECT r.*,
       (SELECT GAME_STATUS_TEXT FROM line_scores s WHERE s.GAME_ID = r.GAME_ID AND s.TEAM_ID = r.TEAM_ID AND s.FETCHED_AT <= r.FETCHED_AT
        ORDER BY s.FETCHED_AT DESC, GAME_STATUS_TEXT DESC LIMIT 1) AS BOARD_STATUS,
       EXISTS (SELECT 1 FROM line_scores s WHERE s.GAME_ID = r.GAME_ID AND s.TEAM_ID = r.TEAM_ID AND GAME_STATUS_TEXT = 'Final') AS HAS_FINAL
FROM r
"""
