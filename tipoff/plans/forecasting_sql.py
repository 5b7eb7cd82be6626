"""Reference SQL (DuckDB dialect) for the forecast jobs."""

from tipoff.plans.collect_sql import CLEAN_GAME_LOG_SQL

FORECAST_SCORES_SQL = f"""
WITH g AS (
  SELECT GAME_ID, max(CASE WHEN HOME = 1 THEN GAME_DATE END) AS GAME_DATE,
         max(CASE WHEN HOME = 1 THEN WIN END) AS Y
  FROM ({CLEAN_GAME_LOG_SQL}) GROUP BY GAME_ID HAVING count(*) = 2 AND sum(HOME) = 1
),
v AS (
  SELECT f.*, g.GAME_DATE, g.Y,
         row_number() OVER (PARTITION BY f.GAME_ID, f.SOURCE ORDER BY f.ISSUED_AT DESC, f.FORECAST_ID DESC) AS rn
  FROM forecasts f JOIN g ON f.GAME_ID = g.GAME_ID
  WHERE f.P_HOME IS NOT NULL AND f.P_HOME >= 0 AND f.P_HOME <= 1 AND f.ISSUED_AT < CAST(g.GAME_DATE AS TIMESTAMP)
)
SELECT GAME_ID, SOURCE, GAME_DATE, Y, P_HOME AS P FROM v WHERE rn = 1
"""

FORECAST_ACCURACY_SQL = f"""
SELECT SOURCE, count(*) AS N, avg(CAST(CAST(P > 0.5 AS INTEGER) = Y AS DOUBLE)) AS ACCURACY
FROM ({FORECAST_SCORES_SQL}) GROUP BY SOURCE
"""

FORECAST_LOG_LOSS_SQL = f"""
SELECT SOURCE, count(*) AS N,
       -avg(Y * ln(least(greatest(P, 1e-15), 1 - 1e-15)) + (1 - Y) * ln(1 - least(greatest(P, 1e-15), 1 - 1e-15))) AS LOG_LOSS
FROM ({FORECAST_SCORES_SQL}) GROUP BY SOURCE
"""

FORECAST_AUC_SQL = f"""
WITH s AS (SELECT * FROM ({FORECAST_SCORES_SQL})),
pairs AS (
  SELECT a.SOURCE, sum(CASE WHEN a.P > b.P THEN 1.0 WHEN a.P = b.P THEN 0.5 ELSE 0.0 END) AS u
  FROM s a JOIN s b ON a.SOURCE = b.SOURCE AND a.Y = 1 AND b.Y = 0 GROUP BY a.SOURCE
),
counts AS (SELECT SOURCE, count(*) AS N, sum(Y)::BIGINT AS POSITIVES FROM s GROUP BY SOURCE)
SELECT c.SOURCE, c.N, c.POSITIVES,
       CASE WHEN c.POSITIVES > 0 AND c.N > c.POSITIVES
            THEN CAST(p.u AS DOUBLE) / (c.POSITIVES * (c.N - c.POSITIVES)) END AS AUC
FROM counts c LEFT JOIN pairs p USING (SOURCE)
"""

FORECAST_ACCURACY_LIFT_SQL = f"""
SELECT SOURCE, avg(CAST(CAST(P > 0.5 AS INTEGER) = Y AS DOUBLE)) AS ACCURACY, avg(Y) AS HOME_BASELINE,
       (avg(CAST(CAST(P > 0.5 AS INTEGER) = Y AS DOUBLE)) - avg(Y)) * 100 AS LIFT_POINTS
FROM ({FORECAST_SCORES_SQL}) GROUP BY SOURCE
"""

_BIN = " + ".join(f"CAST(P > {i} * CAST(0.1 AS DOUBLE) AS INTEGER)" for i in range(1, 10))

FORECAST_CALIBRATION_SQL = f"""
SELECT SOURCE, CAST({_BIN} AS INTEGER) AS BIN, count(*) AS N, avg(P) AS MEAN_PRED, avg(Y) AS FRAC_POS
FROM ({FORECAST_SCORES_SQL}) GROUP BY 1, 2
"""
