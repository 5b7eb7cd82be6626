"""Whiten embeddings: project them on the directions of greatest variance, scaled to variance 1.

The directions come from the centred rows themselves, never from a covariance matrix, which
would square away half of the digits. Every task reduces its rows to one triangle by blockwise
QR; triangles are stacked and reduced again until one is left. That small matrix has the
singular values and directions of all rows; see ``bidiagonal`` for how they are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.bidiagonal import EPS, principal
from tipoff.session import stage

#: Steps into which one unit of an embedding is divided.
SCALE = 256
COMPONENTS = 4
#: Triangles that one task stacks.
STACKED = 16

LARGEST = 2**63 - 1


def steps(vectors: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """(key, x): every entry c as the whole number floor(scale * c), at most what a long holds.

    Rows whose vector is null, or holds null, infinite or undefined entries, are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            entries = pc.fill_null(lists.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
            whole = np.ones(len(lists), bool)
            whole[pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)[~np.isfinite(entries)]] = False
            keep = pa.array(whole & lists.is_valid().to_numpy(zero_copy_only=False))
            lists = lists.filter(keep)
            with np.errstate(over="ignore"):
                found = np.floor(lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale)
            inside = np.abs(found) < 2.0**63
            found = np.where(inside, np.where(inside, found, 0).astype(np.int64), np.where(found > 0, LARGEST, -LARGEST - 1))
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
            x = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), x], ["key", "x"])

    return vectors.select(F.col(key).cast("long"), vector).mapInArrow(convert, "key long, x array<long>")


def rows_of(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The lists of a column, which are equally long, as the rows of a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


@dataclass(frozen=True)
class Centre:
    """Number and exact sums of the vectors that a fit is made on."""

    n: int
    sums: tuple[int, ...]

    def apart(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums for each row, exact; as Python integers where a long can't hold it."""
        largest = self.n * float(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if largest < 2.0**62 else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def deviations(self, apart: np.ndarray) -> pa.Array:
        """Sum of squares of each row; null where a long can't hold it."""
        if float(np.abs(apart).max(initial=0)) ** 2 * len(self.sums) < 2.0**62:
            return pa.array((apart**2).sum(1), pa.int64())
        totals = (apart.astype(object) ** 2).sum(1)
        return pa.array([t if t <= LARGEST else None for t in totals], pa.int64())


def centre_of(distinct: DataFrame) -> Centre | None:
    """Count and sums over the vectors ``x`` of the length that most have, of equally frequent ones the longest."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = pc.list_value_length(batch.column("x"))
            for length in pc.unique(lengths).to_pylist():
                x = rows_of(batch.filter(pc.equal(lengths, length)), "x") if length else np.zeros((0, 0), np.int64)
                # Halves of 32 bits, so that no sum overflows.
                part = np.stack([np.full(length, len(x)), (x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)])
                totals[length] = totals.get(length, 0) + part
        for length, (n, high, low) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(length, length)), pa.array(np.arange(length)), pa.array(n), pa.array(high), pa.array(low)], ["length", "place", "n", "high", "low"]
            )

    parts = distinct.mapInArrow(add, "length long, place long, n long, high long, low long")
    whole = parts.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low"))
    # One row for each length, with as many sums as the vectors have entries.
    lengths = whole.groupBy("length").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "high", "low"))).alias("sums"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return most and Centre(most.n, tuple((s.high << 32) + s.low for s in most.sums))


def triangle(spark: SparkSession, distinct: DataFrame, centre: Centre) -> np.ndarray:
    """A triangle r such that r.T @ r is the sum of outer products of all centred vectors."""
    size = len(centre.sums)

    def shrink(blocks: Iterator[np.ndarray]) -> np.ndarray:
        r = np.zeros((0, size))
        for block in blocks:
            r = np.linalg.qr(np.concatenate([r, block]), mode="r")
        return r

    def packed(part: int, r: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([r.tobytes()], pa.binary())], ["part", "r"])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks = 0, []
        for batch in batches:
            part = batch.column("part")[0].as_py()
            blocks = [shrink([*blocks, (centre.apart(rows_of(batch, "x")) / centre.n).astype(float)])]
        yield from (packed(part, r) for r in blocks)

    def unpacked(table: pa.Table) -> Iterator[np.ndarray]:
        return (np.frombuffer(r.as_buffer()).reshape(-1, size) for r in table.column("r"))

    def stack(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([packed(group.column("part")[0].as_py() // STACKED, shrink(unpacked(group)))])

    numbered = distinct.select(F.spark_partition_id().cast("long").alias("part"), "x")
    found = stage(numbered.mapInArrow(reduce_rows, "part long, r binary"), spark, "whitening-triangles")
    while found.count() > STACKED:
        found = stage(found.groupBy(F.floor(F.col("part") / STACKED)).applyInArrow(stack, "part long, r binary"), spark, "whitening-triangles")
    r = shrink(unpacked(found.orderBy("part").toArrow()))
    return np.concatenate([r, np.zeros((size - len(r), size))])


def largest_error(distinct: DataFrame, project, count: int, n: int) -> float | None:
    """Largest absolute entry of the whitened vectors' covariance less the identity."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            z = project(rows_of(batch, "x"))[1]
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count**2)), pa.array(total.ravel())], ["place", "total"])

    if not count:
        return None
    rows = distinct.select("x").mapInArrow(multiply, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    return float(np.abs(np.array([r.total for r in rows]).reshape(count, count) / n - np.eye(count)).max())


def whiten(spark: SparkSession, vectors: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) of each usable row and component, numbered from 1.

    The fit takes each distinct vector of whole steps once: ``n`` of them. ``deviation`` is n^2 times
    the squared distance from their mean, null if beyond a long. ``explained`` is the component's share of the variance.
    ``identity_error`` says how far the whitened fit is from uncorrelated values of variance 1.

    Repeated rows and keys are each returned. A component without variance, as with fewer
    distinct vectors than components, has null as ``whitened``; if nothing varies, ``explained`` is null too. Vectors of another length
    than most have are left out, and so are those that ``steps`` can't use.
    """
    schema = f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    used = steps(vectors, key, vector)
    distinct = stage(used.select("x").distinct(), spark, "whitening-fit")
    centre = centre_of(distinct)
    if centre is None:
        return spark.createDataFrame([], schema)
    size = len(centre.sums)
    distinct, used = (d.where(F.size("x") == size) for d in (distinct, used))
    r = triangle(spark, distinct, centre)
    count = min(components, size)
    values, directions = principal(r, count)
    total = float((r**2).sum())
    varied = int((values > (EPS * size) ** 2 * max(total, EPS)).sum())
    scaled = directions[:, :varied] / np.sqrt(values[:varied] / centre.n)
    explained = [float(v) / total if total else None for v in values]

    def project(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = centre.apart(x)
        return apart, (apart / centre.n).astype(float) @ scaled

    error = largest_error(distinct, project, varied, centre.n)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, z = project(rows_of(batch, "x"))
            rows = len(z)
            each = np.repeat(np.arange(rows), count)
            missing = np.tile(np.arange(count) >= varied, rows)
            whitened = np.concatenate([z, np.zeros((rows, count - varied))], axis=1).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1), rows), pa.int32()),
                    pa.array(np.full(rows * count, centre.n)),
                    centre.deviations(apart).take(pa.array(each)),
                    pa.array(whitened, mask=missing),
                    pa.array(explained * rows, pa.float64()),
                    pa.array([error] * rows * count, pa.float64()),
                ],
                [part.split()[0] for part in schema.split(", ")],
            )

    return used.mapInArrow(describe, schema)
