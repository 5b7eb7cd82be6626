"""Column expressions used by the cleaning, feature and metric steps.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipoff import config


def win_flag(wl: str = "WL") -> Column:
    """1 when the result text is exactly 'W'; any other text, including 'w', gives 0."""
    return F.when(F.col(wl) == F.lit("W"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def home_flag(matchup: str = "MATCHUP", result: str | None = "WL") -> Column:
    """1 when the matchup text contains 'vs' followed by any one character.

    The match is a case-sensitive regular expression, so 'A vs. B' and 'A vs B'
    are home rows while 'A VS. B' and 'B @ A' are not. A null matchup on a row
    that has a result (``result`` not null) fails the job instead of guessing a
    side; rows without a result get null. The guard is part of the expression,
    so the check stays correct wherever the optimizer evaluates it, for
    instance inside a pushed-down filter that runs before the result filter.
    """
    m = F.col(matchup)
    kept = F.lit(True) if result is None else F.col(result).isNotNull()
    return (
        F.when(m.isNull() & kept, F.raise_error(F.lit("MATCHUP is null on a kept team-game row")))
        .otherwise(m.rlike("vs.").cast("int"))
        .cast("int")
    )


def strict_date(text: str = "GAME_DATE", fmt: str = "yyyy-MM-dd", result: str | None = None) -> Column:
    """Parse date text; text that is not a valid date fails the job rather than giving null.

    With ``result`` set, only rows where that column is not null can fail;
    others get null (the same guard as in ``home_flag``).
    """
    c = F.col(text)
    parsed = F.try_to_timestamp(c, F.lit(fmt)).cast("date")
    bad = c.isNotNull() & parsed.isNull()
    if result is not None:
        bad = bad & F.col(result).isNotNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("invalid date text: "), c)).cast("date")).otherwise(parsed)


def nan_to_null(name: str) -> Column:
    """NaN doubles become SQL nulls, so they neither spread through means nor sort above numbers."""
    c = F.col(name)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def opponent_points(pts: str = "PTS", plus_minus: str = "PLUS_MINUS") -> Column:
    """Points conceded from the row's own points and plus-minus; null when either is null."""
    return (F.col(pts).cast("double") - F.col(plus_minus)).cast("double")


def rest_days(date: str, prev_date: str, default: int = config.DEFAULT_REST_DAYS,
              cap: int = config.MAX_REST_DAYS) -> Column:
    """Days since the previous game, the default when there is none, capped afterwards."""
    return F.least(F.coalesce(F.datediff(F.col(date), F.col(prev_date)), F.lit(default)), F.lit(cap)).cast("int")


def back_to_back(rest: str = "REST_DAYS") -> Column:
    """1 when at most one day of rest separates a game from the team's previous one."""
    return (F.col(rest) <= 1).cast("int")


def clipped(p: str | Column, eps: float = config.LOG_LOSS_EPS) -> Column:
    """A probability clipped to [eps, 1 - eps] so its logs stay finite."""
    c = F.col(p) if isinstance(p, str) else p
    return F.least(F.greatest(c, F.lit(eps)), F.lit(1.0 - eps))


def log_loss_term(y: str | Column, p: str | Column, eps: float = config.LOG_LOSS_EPS) -> Column:
    """Binary cross-entropy of one row, natural log, with the probability clipped."""
    yc = F.col(y) if isinstance(y, str) else y
    q = clipped(p, eps)
    return -(yc * F.log(q) + (F.lit(1) - yc) * F.log(F.lit(1.0) - q))


def calibration_bin(p: str | Column, bins: int = config.CALIBRATION_BINS) -> Column:
    """Number of inner bin edges strictly below p.

    The inner edges are the doubles i / bins * 1.0 computed as ``i * (1 / bins)``
    for i = 1 .. bins - 1, so bins are closed on the right, 0 falls in the first
    bin and 1 in the last.
    """
    c = F.col(p) if isinstance(p, str) else p
    step = 1.0 / bins
    below = [F.when(c > F.lit(i * step), F.lit(1)).otherwise(F.lit(0)) for i in range(1, bins)]
    total = below[0]
    for b in below[1:]:
        total = total + b
    return total.cast("int")
