"""How many of several games a team wins, when each game has a chance of its own.

The number of wins is a sum of independent 0/1 results with unequal chances. Its distribution is found by
convolution: first of a team's games within each batch of rows, then of the batches' distributions. Entries at
either end that together weigh less than ``TAIL`` are left out, far below the rounding of the sums, so a
distribution of n games keeps a number of entries that grows with the square root of n.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Weight of the entries that may be left out at each end of a distribution.
TAIL = 1e-20
#: Probabilities this close to a level count as reaching it.
ROUNDING = 1e-12

_PARTS = "TEAM_ID long, GAMES long, EXPECTED_WINS double, FIRST long, WEIGHTS array<double>"
_TOTALS = "TEAM_ID long, GAMES long, EXPECTED_WINS double, LOW_WINS long, HIGH_WINS long"


def add_totals(parts: Sequence[tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
    """Distribution of the sum of independent totals, each given as its smallest value and the weights from there on."""
    parts = list(parts)
    while len(parts) > 1:
        pairs = [parts[i : i + 2] for i in range(0, len(parts), 2)]
        parts = [_trim(p[0][0] + p[1][0], np.convolve(p[0][1], p[1][1])) if len(p) == 2 else p[0] for p in pairs]
    return parts[0]


def _trim(first: int, weights: np.ndarray) -> tuple[int, np.ndarray]:
    kept = np.flatnonzero((np.cumsum(weights) > TAIL) & (np.cumsum(weights[::-1])[::-1] > TAIL))
    return first + int(kept[0]), weights[kept[0] : kept[-1] + 1]


def level(first: int, weights: np.ndarray, share: float) -> int:
    """The smallest total that is not exceeded with a probability of at least ``share``."""
    reached = np.cumsum(weights) >= share - ROUNDING
    return first + (int(reached.argmax()) if reached.any() else len(weights) - 1)


def win_totals(chances: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """One row per TEAM_ID of ``chances`` (TEAM_ID, CHANCE: one row per team and game).

    GAMES, EXPECTED_WINS, and LOW_WINS and HIGH_WINS: the smallest numbers of wins that the team stays at or
    below with a probability of at least ``low`` and ``high``. Chances must lie between 0 and 1.
    """

    def within_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for team, p in batch.groupby("TEAM_ID")["CHANCE"]:
                first, weights = add_totals([(0, np.array([1 - x, x])) for x in np.sort(p.to_numpy())])
                rows.append((team, len(p), p.sum(), first, weights))
            yield pd.DataFrame(rows, columns=["TEAM_ID", "GAMES", "EXPECTED_WINS", "FIRST", "WEIGHTS"])

    def of_team(parts: pd.DataFrame) -> pd.DataFrame:
        first, weights = add_totals(list(zip(parts["FIRST"], parts["WEIGHTS"])))
        row = (parts["TEAM_ID"].iloc[0], parts["GAMES"].sum(), parts["EXPECTED_WINS"].sum(), level(first, weights, low), level(first, weights, high))
        return pd.DataFrame([row], columns=["TEAM_ID", "GAMES", "EXPECTED_WINS", "LOW_WINS", "HIGH_WINS"])

    parts = chances.select("TEAM_ID", "CHANCE").mapInPandas(within_batches, _PARTS)
    return parts.groupBy("TEAM_ID").applyInPandas(of_team, _TOTALS)
