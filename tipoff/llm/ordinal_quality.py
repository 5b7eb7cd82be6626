"""Rate texts on an ordered scale with a cumulative-link regression on hashed words.

All grades share one weight for each feature; ordered thresholds turn a text's score
into P(grade > k). The features of a text are its distinct words, hashed, and its
shape: shares of symbols, capitals and digits, how often words repeat, its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.wordbytes import LETTERS, NOT_SPACE, Words, words_of

WORD_SLOTS = 1 << 18
_BINS = 16
SLOTS = WORD_SLOTS + 5 * _BINS
#: A feature must occur in so many texts of the sample to get a weight.
LEAST_TEXTS = 20

_CAPITAL = np.zeros(256, bool)
_CAPITAL[0x41:0x5B] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_SYMBOL = NOT_SPACE & ~LETTERS


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of all texts in a row, and the text of each."""
    texts = len(words.first) - 1
    keys = np.unique((words.text_of_word() << 18) | (words.hashes & np.uint64(WORD_SLOTS - 1)).astype(np.int64))
    row, slot = keys >> 18, keys & (WORD_SLOTS - 1)
    length = np.maximum(np.diff(words.offsets), 1)
    distinct, counts = np.bincount(row, minlength=texts), words.counts()
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind[words.data])])[words.offsets]) / length for kind in (_SYMBOL, _CAPITAL, _DIGIT)]
    shares.append(1 - distinct / np.maximum(counts, 1))
    bins = [np.minimum(np.sqrt(s) * _BINS, _BINS - 1).astype(np.int64) for s in shares]
    bins.append(np.minimum(np.log2(counts + 1), _BINS - 1).astype(np.int64))
    shape = np.concatenate([WORD_SLOTS + i * _BINS + b for i, b in enumerate(bins)])
    return np.concatenate([slot, shape]), np.concatenate([row, np.tile(np.arange(texts), len(bins))])


@dataclass
class OrdinalModel:
    """``weights`` by feature slot, and ``cuts`` between neighbouring grades in rising order."""

    weights: np.ndarray
    cuts: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and each k."""
        return 1 / (1 + np.exp(np.clip(self.cuts[None, :] - score[:, None], -60, 60)))


def fit(labelled: DataFrame, text: str = "text", grade: str = "grade", grades: int = 3, rounds: int = 250, penalty: float = 5e-4) -> OrdinalModel:
    """Fit on ``labelled``, a bounded sample: its packed features come to the driver.

    Grades run from 0 to ``grades - 1``. Rows with a null grade are ignored; null texts are empty.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for words in words_of(batch.column(0), LETTERS):
                slot, row = features(words)
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(1, len(words.first)))
                packed += [x.astype(np.int32).tobytes() for x in np.split(slot[order], ends[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], ["slots", "grade"])

    rows = labelled.where(F.col(grade).isNotNull()).select(text, F.col(grade).cast("int")).mapInArrow(pack, "slots binary, grade int").collect()
    if not rows:
        return OrdinalModel(np.zeros(SLOTS, np.float32), np.arange(grades - 1, dtype=float))
    slots = [np.frombuffer(r.slots, np.int32) for r in rows]
    row = np.repeat(np.arange(len(rows)), [len(s) for s in slots])
    slot, y = np.concatenate(slots), np.array([r.grade for r in rows])
    common = np.bincount(slot, minlength=SLOTS) >= min(LEAST_TEXTS, max(1, len(rows) // 50))
    row, slot = row[common[slot]], slot[common[slot]]
    return descend(row, slot, y, grades, rounds, penalty)


def descend(row: np.ndarray, slot: np.ndarray, y: np.ndarray, grades: int, rounds: int, penalty: float, pace: float = 3e-3) -> OrdinalModel:
    """Maximise the penalised likelihood by gradient steps with momentum.

    A weight's steps are scaled by how often its feature occurs, so rare features, which mostly tell of chance, stay small.
    """
    n, weights, speed = len(y), np.zeros(SLOTS), np.zeros(SLOTS)
    scale = pace / (np.bincount(slot, minlength=SLOTS) / n / 4 + penalty)
    above = np.array([(y > k).mean() for k in range(grades - 1)]).clip(1e-3, 1 - 1e-3)
    cuts, cut_speed = np.maximum.accumulate(-np.log(above / (1 - above))), np.zeros(grades - 1)
    for _ in range(rounds):
        score = np.bincount(row, weights[slot], minlength=n)
        tail = np.concatenate([np.ones((n, 1)), OrdinalModel(weights, cuts).tails(score), np.zeros((n, 1))], 1)
        low, high = tail[np.arange(n), y], tail[np.arange(n), y + 1]
        gradient = np.bincount(slot, ((1 - low - high) / n)[row], minlength=SLOTS) - penalty * weights
        speed = 0.9 * speed + scale * gradient
        weights = weights + speed
        chance = np.maximum(low - high, 1e-9) * n
        cut_gradient = np.array(
            [(high * (1 - high) / chance)[y == k].sum() - (low * (1 - low) / chance)[y == k + 1].sum() for k in range(grades - 1)]
        )
        cut_speed = 0.9 * cut_speed + 4 * pace * cut_gradient
        cuts = np.maximum.accumulate(cuts + cut_speed)
    return OrdinalModel(weights.astype(np.float32), cuts)


def rate(text: Column | str, model: OrdinalModel) -> Column:
    """(expected_grade, top_probability) of each text; a null text is rated as an empty one."""

    @F.arrow_udf("struct<expected_grade:double,top_probability:double>")
    def rated(texts: pa.Array) -> pa.Array:
        tails = []
        for words in words_of(texts, LETTERS):
            slot, row = features(words)
            tails.append(model.tails(np.bincount(row, model.weights[slot], minlength=len(words.first) - 1)))
        tails = np.concatenate(tails) if tails else np.zeros((0, len(model.cuts)))
        return pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(tails[:, -1])], ["expected_grade", "top_probability"])

    return rated(text)
