"""Find secrets in texts: fixed patterns, and random strings told from ordinary identifiers.

Character Markov models of secrets and of ordinary identifiers are trained from
labelled samples. As samples of secrets show only some of the alphabets that keys are drawn from, each common
alphabet has a model of its own too, that of strings whose characters are all equally likely. An identifier whose
log-likelihood ratio favours one of the random models over the ordinary one by a margin is reported as a secret of kind ``random``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{3,}")
#: Identifiers long enough to be judged; shorter ones hold too little evidence.
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{12,}")

_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Alphabets of random keys.
ALPHABETS = (
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _DIGITS + _LOWER + _UPPER,
    _DIGITS + _LOWER + _UPPER + "+/_=-",
)
#: Nats by which a random model must win.
MARGIN = 8.0
#: Share of an ordinary identifier's characters that follow no habit seen in the samples.
UNFAMILIAR = 0.3
#: Log-probability of a character outside a key's alphabet.
OUTSIDE = -20.0
#: Weight of a class's single-character frequencies in its transition probabilities.
SMOOTHING = 20.0
_CHARS = 128


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the fixed patterns, in code points, end exclusive."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign", m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex", m[0]) for m in _HEX.finditer(text)]
    return found


def joined(words: list[str]) -> list[str]:
    """Identifiers as code and addresses make them: neighbouring words joined in the usual ways, some with numbers."""
    made = []
    for n, (a, b, c) in enumerate(zip(words, words[1:], words[2:])):
        styles = f"{a}_{b}_{c}", f"{a}{b.title()}{c.title()}", f"{a.title()}{b.title()}{n}", f"{a}_{b}".upper(), f"{a}-{b}-{n}", f"{a}/{b}/{c.title()}", f"{a}{n % 10}_{b}"
        made.append(styles[n % len(styles)])
    return made


def labelled_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples (value, is_secret): what the fixed patterns find is secret, other identifiers are ordinary, and so are some ``joined`` ones.

    A null or empty text gives none.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secret: list[str] = []
            found: set[str] = set()
            for value in batch.column(0).to_pylist():
                if value:
                    spans = pattern_spans(value)
                    secret += [s[3] for s in spans]
                    for start, end, *_ in sorted(spans, reverse=True):
                        value = f"{value[:start]} {value[end:]}"
                    found.update(_IDENTIFIER.findall(value))
            ordinary = sorted(found)
            ordinary += joined(ordinary)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*secret, *ordinary], pa.string()), pa.array([True] * len(secret) + [False] * len(ordinary))],
                ["value", "is_secret"],
            )

    return docs.select(text).mapInArrow(label, "value string, is_secret boolean")


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character transition, random over ordinary, by random model: that of the samples, then one per alphabet.

    Transitions are counted where the samples lie; at most 2 x 128 x 128 sums come back.
    Samples with a null value or label are ignored. A class without samples is uniform.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * _CHARS * _CHARS, np.int64)
        for batch in batches:
            for value, secret in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes = np.frombuffer(value.encode("ascii", "ignore"), np.uint8).astype(np.int64)
                np.add.at(totals, (int(secret) * _CHARS + codes[:-1]) * _CHARS + codes[1:], 1)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["transition", "n"])

    pairs = samples.select("value", "is_secret").dropna().mapInArrow(count, "transition long, n long")
    counts = np.zeros(2 * _CHARS * _CHARS)
    for row in pairs.groupBy("transition").agg(F.sum("n").alias("n")).collect():
        counts[row.transition] = row.n
    counts = counts.reshape(2, _CHARS, _CHARS)
    single = counts.sum(1) + 0.5
    single /= single.sum(1, keepdims=True)
    chance = (counts + SMOOTHING * single[:, None, :]) / (counts.sum(2, keepdims=True) + SMOOTHING)
    chance[0] = (1 - UNFAMILIAR) * chance[0] + UNFAMILIAR / len(ALPHABETS[-1])
    even = np.full((len(ALPHABETS), 1, _CHARS), OUTSIDE)
    for row, alphabet in zip(even, ALPHABETS if counts[0].any() else ()):
        row[0, [ord(c) for c in alphabet]] = -np.log(len(alphabet))
    return np.concatenate([np.log(chance[1:]), np.broadcast_to(even, (len(ALPHABETS), _CHARS, _CHARS))]) - np.log(chance[0])


def log_ratios(values: list[str], model: np.ndarray) -> np.ndarray:
    """The ratio of each value by the random model that fits it best. Values have two characters or more."""
    codes = np.frombuffer("".join(values).encode("ascii"), np.uint8)
    starts = np.cumsum([0, *map(len, values[:-1])])
    steps = model[:, codes[:-1], codes[1:]]
    steps[:, starts[1:] - 1] = 0  # from one value to the next
    return np.add.reduceat(steps, starts, axis=1).max(0)


def all_spans(text: str, model: np.ndarray) -> list[dict]:
    """Pattern spans, and long identifiers not wholly inside one that look random, in order of start and kind."""
    found = [s[:3] for s in pattern_spans(text)]
    judged = [m for m in _LONG.finditer(text) if not m[0].isdigit()]
    if judged:
        ratios = log_ratios([m[0] for m in judged], model)
        random = [m.span() for m, ratio in zip(judged, ratios) if ratio >= MARGIN]
        found += [(*own, "random") for own in random if not any(start <= own[0] and own[1] <= end for start, end, _ in found)]
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return [{"kind": kind, "start": start, "end": end} for start, end, kind in found]


def secret_spans(text: Column | str, model: np.ndarray) -> Column:
    """The secrets of each text as an array of (kind, start, end); a null or empty text has none."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [all_spans(t, model) if t else [] for t in texts.to_pylist()],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
        )

    return spans(text)


def redact(docs: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; null texts stay null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            for span in reversed(merged(all_spans(value, model))) if value else ():
                value = f"{value[: span[0]]}[SECRET]{value[span[1] :]}"
            out.append(value)
        return pa.array(out, pa.string())

    return docs.withColumn(text, clean(F.col(text)))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans joined where they overlap."""
    out: list[tuple[int, int]] = []
    for s in spans:
        if out and s["start"] < out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s["end"]))
        else:
            out.append((s["start"], s["end"]))
    return out
