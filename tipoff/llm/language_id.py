"""Name the language of texts by fusing several kinds of evidence with Bayes' rule.

The text gives a likelihood for each language from its runs of three bytes. A declared
language and an address suffix are weighed by how often they go with texts of each
language. The prior is that of the host, smoothed towards its domain, and that towards
all hosts. These rates are grouped counts over the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.wordbytes import LETTERS, LOWER, slices, utf8
from tipoff.session import stage

#: What a text without letters, or one that fits no known language, gets.
UNKNOWN = "und"
_GRAMS = 1 << 16
#: A long text counts as so many independent runs, as neighbouring runs say much the same.
MOST_RUNS = 60
#: Nats by which a text must be likelier under no known language to be taken as of none.
MARGIN = 10.0
#: Texts whose weight the domain's rate has in the host's, and all hosts' in the domain's.
SMOOTHING = 10.0

_MARKUP = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*>", re.S | re.I)


def visible_text(html: Column | str) -> Column:
    """HTML without tags, comments, scripts and styles; null stays null."""

    @F.arrow_udf("string")
    def visible(pages: pa.Array) -> pa.Array:
        return pa.array([p and _MARKUP.sub(" ", p) for p in pages.to_pylist()], pa.string())

    return visible(html)


def _runs(data: np.ndarray) -> np.ndarray:
    """Slots of the runs of three bytes; non-letters count as one space."""
    data = np.where(LETTERS[data] & ~((data >= 0x30) & (data < 0x3A)), LOWER[data], 0x20).astype(np.uint32)
    data = np.concatenate([data, np.full(2, 0x20, np.uint32)])
    return ((data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class TextModel:
    """Log-probability of each run of bytes under each language; the last column stands for none of them."""

    languages: list[str]
    table: np.ndarray


def train(samples: DataFrame, text: str = "text", language: str = "lang") -> TextModel:
    """Count runs of bytes by language in ``samples``, a bounded sample of labelled texts.

    Rows with a null text or language are ignored. Counts are summed where the texts lie.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for i, name in enumerate(batch.column(1).to_pylist()):
                own = np.bincount(_runs(data[offsets[i] : offsets[i + 1]]), minlength=_GRAMS)
                totals[name] = totals.get(name, 0) + own
        for name, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])], ["lang", "run", "n"])

    counted = samples.select(text, language).dropna().mapInArrow(count, "lang string, run long, n long")
    rows = counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((_GRAMS, len(languages) + 1), 0.02)
    for i, name in enumerate(languages):
        own = rows[rows["lang"] == name]
        counts[own["run"], i] += own["n"]
    counts[:, -1] = 1
    table = np.log(counts / counts.sum(0))
    table[_runs(np.full(1, 0x20, np.uint8))[0]] = 0
    return TextModel([*languages, UNKNOWN], table.astype(np.float32))


def text_evidence(text: Column | str, model: TextModel) -> Column:
    """Log-likelihood of each text under each language, the best at 0; null for a text without letters."""

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        out, some = [], []
        for rows in slices(offsets):
            own = offsets[rows.start : rows.stop + 1]
            part, own = data[own[0] : own[-1]], own - own[0]
            runs = _runs(part)
            counted = np.concatenate([[0], np.cumsum(LETTERS[part])])[own]
            n = np.diff(counted)
            sums = np.stack([np.diff(np.concatenate([[0.0], np.cumsum(c[runs[: len(part)]], dtype=np.float64)])[own]) for c in model.table.T], 1)
            sums *= (np.minimum(n, MOST_RUNS) / np.maximum(n, 1))[:, None]
            sums[:, -1] -= MARGIN
            out.append(sums - sums.max(1, keepdims=True))
            some.append(n > 0)
        if not out:
            return pa.array([], pa.list_(pa.float64()))
        values, some, width = np.concatenate(out), np.concatenate(some), len(model.languages)
        offsets = pa.array(np.arange(len(some) + 1) * width, pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
        return pa.compute.if_else(pa.array(some), lists, pa.scalar(None, lists.type))

    return evidence(text)


def _rates(counts: DataFrame, key: str, width: int, name: str) -> DataFrame:
    """For each value of ``key``, its log-probability given each language, smoothed towards its overall share."""
    own = counts.groupBy(key).agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(width)))
    totals = own.agg(*(F.sum(f"n{i}").alias(f"t{i}") for i in range(width))).select("*", sum(F.col(f"t{i}") for i in range(width)).alias("all"))
    share = sum(F.col(f"n{i}") for i in range(width)) / F.col("all")
    logs = F.array(*(F.log((F.col(f"n{i}") + SMOOTHING * share) / (F.col(f"t{i}") + SMOOTHING)) for i in range(width)))
    return own.crossJoin(F.broadcast(totals)).select(F.col(key).alias(f"_{name}"), logs.alias(name))


def _host_priors(counts: DataFrame, width: int) -> DataFrame:
    """Log-prior of each language on each host: host towards domain towards all."""
    sums = lambda by, mark: counts.groupBy(*by).agg(*(F.sum(f"n{i}").alias(f"{mark}{i}") for i in range(width)))
    total = lambda mark: sum(F.col(f"{mark}{i}") for i in range(width))
    everything = (lambda i: (F.col(f"a{i}") + 1) / (total("a") + width))
    domain = (lambda i: (F.col(f"d{i}") + SMOOTHING * everything(i)) / (total("d") + SMOOTHING))
    host = (lambda i: (F.col(f"h{i}") + SMOOTHING * domain(i)) / (total("h") + SMOOTHING))
    joined = sums(["lid_host", "lid_domain"], "h").join(sums(["lid_domain"], "d"), "lid_domain").crossJoin(F.broadcast(sums([], "a")))
    return joined.select(F.col("lid_host").alias("_prior"), F.array(*(F.log(host(i)) for i in range(width))).alias("prior"))


def identify(
    spark: SparkSession,
    df: DataFrame,
    model: TextModel,
    text: Column,
    declared: Column | None = None,
    host: Column | None = None,
) -> DataFrame:
    """``df`` with ``lid_language`` and ``lid_probability``.

    A text without letters is ``und``, as no evidence beside it names its language. A null
    declaration or host counts as a value of its own. Columns of ``df`` whose
    names begin with ``lid_`` are replaced.
    """
    width = len(model.languages)
    empty = F.lit("")
    host = F.lower(F.coalesce(host if host is not None else empty, empty))
    declared = F.regexp_extract(F.lower(F.coalesce(declared if declared is not None else empty, empty)), "^[a-z]+", 0)
    df = df.drop(*[c for c in df.columns if c.lower().startswith("lid_")]).withColumns(
        {
            "lid_text": text_evidence(text, model),
            "lid_declared": declared,
            "lid_host": host,
            "lid_domain": F.regexp_extract(host, r"[^.]+(\.[^.]+)?$", 0),
            "lid_suffix": F.regexp_extract(host, r"\.([^.]+)$", 1),
        }
    )
    keys = ["lid_declared", "lid_host", "lid_domain", "lid_suffix"]
    found = df.where("lid_text is not null").select(*keys, F.array_position("lid_text", F.lit(0.0)).alias("best"))
    counts = found.groupBy(*keys).agg(*(F.count_if(F.col("best") == i + 1).alias(f"n{i}") for i in range(width)))
    counts = stage(counts, spark, "language-counts")
    joined = df
    for table, key, name in (
        (_rates(counts, "lid_declared", width, "declared_rate"), "lid_declared", "declared_rate"),
        (_rates(counts, "lid_suffix", width, "suffix_rate"), "lid_suffix", "suffix_rate"),
        (_host_priors(counts, width), "lid_host", "prior"),
    ):
        table = table.toDF(f"lid__{name}", f"lid_{name}")
        joined = joined.join(table, F.col(key) == F.col(f"lid__{name}"), "left")
    parts = [F.col(f"lid_{n}") for n in ("text", "declared_rate", "suffix_rate", "prior")]
    posterior = F.array(*(sum((F.coalesce(p[i], F.lit(0.0)) for p in parts[1:]), parts[0][i]) for i in range(width)))
    joined = joined.withColumn("lid_posterior", posterior)
    best = F.array_max("lid_posterior")
    names = F.array(*(F.lit(n) for n in model.languages))
    chance = 1 / F.aggregate("lid_posterior", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    known = F.col("lid_text").isNotNull()
    return joined.select(
        *(c for c in df.columns if not c.startswith("lid_")),
        F.when(known, F.element_at(names, F.array_position("lid_posterior", best).cast("int"))).otherwise(UNKNOWN).alias("lid_language"),
        F.when(known, chance).otherwise(1.0).alias("lid_probability"),
    )
