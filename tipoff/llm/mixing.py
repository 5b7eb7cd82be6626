"""Mix sources to target weights, with exact quotas per source.

Each source's documents fall into blocks by hash. A source's quota says how many of
its blocks the mix takes: whole passes over the source, then the first blocks of a
permutation of the rest, down to the document at which the target is reached. A tree
of multivariate-hypergeometric draws splits the quotas among output shards. Every
shard thus holds a random share of each source, in disjoint blocks, and is shuffled
by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.session import stage

#: Words of an average block, and of an output shard.
BLOCK_WORDS = 50_000
SHARD_WORDS = 1_000_000
#: Blocks whose sizes are added up in one task.
CHUNK = 4096


def word_count(text: str) -> Column:
    """Words that ASCII white space separates; a null text has 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2.0) -> np.ndarray:
    """Share ``total`` by weight; none gets over ``most`` times its size, and the excess is shared again."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, full = np.zeros(len(sizes)), sizes <= 0
    while not full.all():
        left = total - targets[full].sum()
        share = left * weights / weights[~full].sum()
        over = ~full & (share > most * sizes)
        if not over.any():
            targets[~full] = share[~full]
            break
        targets[over], full = most * sizes[over], full | over
    return targets


def permuted(block: np.ndarray, blocks: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Position of each block in a keyed permutation of ``range(blocks)``: a small Feistel network, walked until in range."""
    half = np.ceil(np.log2(np.maximum(blocks, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    at, key, open_ = block.astype(np.uint64), seed.astype(np.uint64), np.ones(len(block), bool)
    while open_.any():
        low, high = at & mask, at >> half
        for turn in range(4):
            salted = (low + key + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            salted = (salted ^ (salted >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            low, high = high ^ ((salted >> np.uint64(32)) & mask), low
        at = np.where(open_, (high << half) | low, at)
        open_ = at >= blocks.astype(np.uint64)
    return at.astype(np.int64)


def split_quotas(source: np.ndarray, position: np.ndarray, quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Output shard of each draw ``position`` of ``source``, by descent through the splitting tree.

    At each node the blocks for the left half of its shards are drawn by source without
    replacement. A node's draw depends only on ``seed`` and the node, so every task
    finds the same tree and visits only the nodes that its draws reach.
    """
    out = np.zeros(len(source), np.int64)
    nodes = [(0, shards, np.asarray(quotas, np.int64), np.arange(len(source)), np.asarray(position, np.int64))]
    while nodes:
        low, high, quota, rows, at = nodes.pop()
        if high - low == 1 or not len(rows):
            out[rows] = low
            continue
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        size = int(quota.sum()) * (middle - low) // (high - low)
        left = rng.multivariate_hypergeometric(quota, size, method="marginals")
        goes = at < left[source[rows]]
        nodes.append((low, middle, left, rows[goes], at[goes]))
        nodes.append((middle, high, quota - left, rows[~goes], at[~goes] - left[source[rows[~goes]]]))
    return out


def boundary_blocks(blocks: DataFrame) -> DataFrame:
    """For each source the block in which its last, partial pass ends, and the words still to take there.

    ``blocks`` has (number, place, words, rest). Sizes are added up in chunks of places,
    so no task sees all blocks of a large source.
    """
    blocks = blocks.withColumn("chunk", F.floor(F.col("place") / CHUNK))
    earlier = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = blocks.groupBy("number", "chunk").agg(F.sum("words").alias("chunk_words"))
    chunks = chunks.select("number", "chunk", F.coalesce(F.sum("chunk_words").over(earlier), F.lit(0)).alias("chunk_start"))
    earlier = Window.partitionBy("number", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("chunk_start") - F.coalesce(F.sum("words").over(earlier), F.lit(0))
    return blocks.join(chunks, ["number", "chunk"]).withColumn("left", left).where("left > 0 and left <= words")


def fill(docs: pd.DataFrame) -> pd.DataFrame:
    """Documents of one block that come closest to the words still to take, in hash order."""
    left, picked, over = docs["left"].iloc[0], [], []
    for order, size in docs.sort_values("mix_order")[["mix_order", "size"]].itertuples(index=False):
        if 0 < size <= left:
            picked.append(order)
            left -= size
        elif size:
            over.append((abs(size - left), order))
    if over and min(over)[0] < left:
        picked.append(min(over)[1])
    return pd.DataFrame({"mix_order": picked}, dtype="int64")


def mix(
    spark: SparkSession,
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_shards``.

    ``mix_shards`` lists the output shard of each copy that the mix takes: none, one or
    more. Sources in code-point order, null last, have the ``weights`` in turn and
    share ``share`` times all words. A source without words has the target 0. Columns of
    ``docs`` with these names are replaced. Rows with the same key and text are taken
    together. One row a source comes to the driver, and the documents taken from
    the one block in which the source's quota ends.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower().startswith("mix_")]).withColumns(
        {"mix_size": word_count(text), "mix_order": F.xxhash64(F.lit(seed), F.col(key), F.col(text))}
    )
    sized = stage(docs.select(F.col(source).alias("source"), "mix_size", "mix_order"), spark, "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("mix_size").alias("words")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = np.array([r.words for r in totals], np.int64)
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * int(sizes.sum()), most)
    passes = np.floor(targets / np.maximum(sizes, 1)).astype(np.int64)
    blocks = np.maximum(1, -(-sizes // BLOCK_WORDS))
    schema = "mix_name string, mix_number long, mix_source_size long, mix_target double, passes long, rest double, blocks long"
    rest = targets - passes * sizes
    plan = spark.createDataFrame(
        [(r.source, i, *(x[i].item() for x in (sizes, targets, passes, rest, blocks))) for i, r in enumerate(totals)], schema
    )

    @F.arrow_udf("long")
    def place(order: pa.Array, number: pa.Array, in_pass: pa.Array) -> pa.Array:
        number = number.to_numpy()
        return pa.array(permuted(order.to_numpy() % blocks[number], blocks[number], seed + number + 1_000_003 * in_pass.to_numpy()))

    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("mix_name"))).select(
        F.col("mix_number").alias("number"), "mix_order", F.pmod("mix_order", "blocks").alias("block"), "rest", "passes", "mix_size"
    )
    by_block = planned.where("rest > 0").groupBy("number", "block", "rest", "passes").agg(F.sum("mix_size").alias("words"))
    ends = stage(boundary_blocks(by_block.withColumn("place", place("block", "number", "passes"))), spark, "mix-ends")
    last = planned.join(ends.select("number", "block", "left"), ["number", "block"])
    last = last.groupBy("number", "mix_order", "left").agg(F.sum("mix_size").alias("size"))
    picked = last.groupBy("number").applyInPandas(fill, "mix_order long")
    picked = np.sort(np.array([r.mix_order for r in picked.collect()], np.int64))
    whole = np.where(rest > 0, blocks, 0)
    for r in ends.select("number", "place").collect():
        whole[r.number] = r.place
    quotas = passes * blocks + np.minimum(whole + (rest > 0), blocks)
    shards = max(1, round(float(targets.sum()) / SHARD_WORDS))

    @F.arrow_udf("array<int>")
    def draw(order: pa.Array, number: pa.Array) -> pa.Array:
        order, number = order.to_numpy(), number.to_numpy()
        rows, found = [], []
        for turn in range(int(passes.max(initial=0)) + 1):
            at = permuted(order % blocks[number], blocks[number], seed + number + 1_000_003 * turn)
            partial = (turn == passes[number]) & ((at < whole[number]) | (at == whole[number]) & np.isin(order, picked))
            taken = np.flatnonzero((turn < passes[number]) | partial)
            rows.append(taken)
            found.append(split_quotas(number[taken], turn * blocks[number[taken]] + at[taken], quotas, shards, seed))
        rows, found = np.concatenate(rows), np.concatenate(found)
        by_row = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[by_row], np.arange(len(order) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found[by_row], pa.int32()))

    mixed = docs.join(plan.drop("passes", "rest", "blocks"), F.col(source).eqNullSafe(F.col("mix_name")))
    return mixed.withColumn("mix_shards", draw("mix_order", "mix_number")).drop("mix_name", "mix_number")


def shuffled_copies(mixed: DataFrame, seed: int = 7) -> DataFrame:
    """One row for each copy that the mix takes, with its ``mix_shard``; each shard is in an order of its own."""
    copies = mixed.select("*", F.posexplode("mix_shards").alias("mix_copy", "mix_shard")).drop("mix_shards")
    order = F.xxhash64(F.lit(seed), F.col("mix_copy"), F.col("mix_order"))
    return copies.repartition("mix_shard").sortWithinPartitions("mix_shard", order)
