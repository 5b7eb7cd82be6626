"""Find near duplicates by chosen paths, and name their groups.

Documents are sets of word shingles. The least of a set's shingles under a random order is
the same for two sets as often as they are similar; each set has MINIMA of these. A tree deals the sets out by
some of them: every node picks a few orders and makes a child for each least shingle under
them, and nodes that are still large do the same again. Similar sets stay together in some
small node of each tree almost surely, and there all sets are compared. Several trees leave no
pair behind but for about one in a million.

A node whose sets mostly stay together, whatever it picks, is full of near copies. It isn't
dealt out further but compared in blocks. Only groups are asked for, not all links, so each set is first checked with the
likeliest of its node. After that only sets of different groups are still compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.components import components
from tipoff.llm.ngram_join import common
from tipoff.llm.wordbytes import mix, shingles, words_of
from tipoff.session import stage

WORDS = 3
#: Two sets are linked if 100 * intersection >= PERCENT * union.
PERCENT = 85
#: Random orders of shingles, whose least ones describe a set.
MINIMA = 64
#: Trees, and the orders that each node picks.
TREES, PICKED = 4, 2
#: Sets that are compared in one go.
NODE = 1000
#: Sets that all blocks of a large node are compared with, on average.
SHARED = 16
#: Similar sets, of a million, whose minima may agree too rarely for a look at the sets themselves.
MISSED = 1


def least_agreeing() -> int:
    """Number of minima that two sets just similar enough have in common, but for MISSED pairs in a million."""
    p, total = PERCENT / 100, 0.0
    for k in range(MINIMA + 1):
        total += comb(MINIMA, k) * p**k * (1 - p) ** (MINIMA - k)
        if total > MISSED / 1e6:
            return k
    return MINIMA


def set_name(own: np.ndarray) -> int:
    """An id that depends on the shingles alone."""
    return int(mix(np.array([mix(own).sum(dtype=np.uint64)]))[0].astype(np.int64))


def describe(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, set_id, n, minima) of each document; ``minima`` is null for a set without shingles."""
    rng = np.random.default_rng(12)
    odd = rng.integers(1 << 31, size=MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    turn = rng.integers(1 << 32, size=MINIMA, dtype=np.uint32)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, found = [], [], []
            for words in words_of(batch.column(1)):
                hashes, first = shingles(words, WORDS)
                filled = np.flatnonzero(np.diff(first))
                minima = np.zeros((len(first) - 1, MINIMA), np.uint32)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for k in range(MINIMA if len(filled) else 0):
                    minima[filled, k] = np.minimum.reduceat((short ^ turn[k]) * odd[k], first[filled])
                for i in range(len(first) - 1):
                    own = np.unique(hashes[first[i] : first[i + 1]])
                    names.append(set_name(own))
                    sizes.append(len(own))
                    found.append(minima[i].tobytes() if len(own) else None)
            columns = [batch.column(0), pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "set_id", "n", "minima"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(find, "key long, set_id long, n long, minima binary")


def matrix(minima: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(m.as_buffer() for m in minima), np.uint32).reshape(-1, MINIMA)


def children(nodes: DataFrame) -> DataFrame:
    """(parent, node, set_id): where each node deals its sets (node, set_id, minima)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent = batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)
            minima = matrix(batch.column("minima"))
            for pick in range(PICKED):
                # The second order differs from the first.
                order = (mix(parent) % np.uint64(MINIMA) + np.uint64(pick) * (np.uint64(1) + mix(~parent) % np.uint64(MINIMA - 1))) % np.uint64(MINIMA)
                least = minima[np.arange(len(minima)), order.astype(int)]
                node = mix(mix(parent + order) + least)
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(node.view(np.int64)), batch.column("set_id")], ["parent", "node", "set_id"])

    return nodes.select("node", "set_id", "minima").mapInArrow(deal, "parent long, node long, set_id long")


def leaves(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """(node, set_id, size) of nodes of two sets or more that are small, or that dealing doesn't split.

    A child with over half of its parent's sets isn't dealt out again, so there are no more levels than halvings.
    """
    total = sets.count()
    dealt = children(sets.select(F.explode(F.array(*(F.lit(t).cast("long") for t in range(TREES)))).alias("node"), "set_id", "minima"))
    parents, done = None, None
    while True:
        dealt = stage(dealt, spark, "path-nodes")
        sizes = dealt.groupBy("parent", "node").agg(F.count("*").alias("size")).where("size > 1")
        sizes = sizes.withColumn("above", F.lit(total)) if parents is None else sizes.join(parents.toDF("parent", "above"), "parent")
        sizes = stage(sizes.withColumn("leaf", (F.col("size") <= NODE) | (F.col("size") * 2 > F.col("above"))), spark, "path-sizes")
        members = dealt.join(sizes.where("leaf").select("node", "size"), "node").select("node", "set_id", "size")
        done = members if done is None else done.union(members)
        parents = sizes.where("not leaf").select("node", "size")
        if parents.isEmpty():
            return done
        dealt = children(dealt.join(parents, "node").join(sets, "set_id"))


def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each value of ``task`` in batches that are sorted by it."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        task = table.column("task").to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(task[1:] != task[:-1]) + 1])
        for start, end in zip(starts[:-1], starts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(starts[-1])
    if rest is not None:
        yield rest


def alike(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For rows of ``one_side`` in turn: which they are, and whether each row of the task looks similar and is in another component.

    The number of minima that agree is given, or 0 if it is too low.
    """
    # Equal bytes are a bit more frequent than equal minima, so no pair is lost.
    minima, least = matrix(table.column("minima")).astype(np.uint8), least_agreeing()
    n, component, side = (table.column(c).to_numpy() for c in ("n", "component", "one_side"))
    one = np.flatnonzero(side) if (component != component[0]).any() else []
    for at in range(0, len(one), 64):
        rows = one[at : at + 64]
        agree = np.zeros((len(rows), len(n)), np.uint8)
        for k in range(MINIMA):
            agree += minima[rows, k, None] == minima[None, :, k]
        apart = component[rows, None] != component
        sizes = np.minimum(n[rows, None], n) * 100 >= PERCENT * np.maximum(n[rows, None], n)
        yield rows, agree * (apart & sizes & (agree >= least))


def by_task(rows: DataFrame) -> DataFrame:
    return rows.repartition("task").sortWithinPartitions("task")


def likeliest(tasks: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set with the one before it in its task that looks most similar, if any does."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_groups(batches):
            name = table.column("set_id").to_numpy()
            for rows, agree in alike(table):
                agree[name[rows, None] <= name] = 0
                best = agree.argmax(1)
                found = np.flatnonzero(agree[np.arange(len(rows)), best])
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(name[best[found]]), pa.array(name[rows[found]])], ["a", "b"])

    return by_task(tasks.join(sets, "set_id")).mapInArrow(find, "a long, b long").distinct()


def suspects(tasks: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of ``tasks`` that look similar to another one in their task."""
    columns = tasks.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_groups(batches):
            met = np.zeros(len(table), bool)
            for rows, agree in alike(table):
                met[rows] |= agree.any(1)
                met |= agree.any(0)
            if met.any():
                yield from table.select(columns).filter(pa.array(met)).to_batches()

    return by_task(tasks.join(sets, "set_id")).mapInArrow(find, tasks.schema)


def whole_sets(docs: DataFrame, key: str, text: str, heads: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, n, whole) of the sets ``wanted`` (set_id): all their shingles. Only one text of each is read again."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0)):
                hashes, first = shingles(words, WORDS)
                sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
                columns = [pa.array([set_name(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "whole"])

    named = wanted.distinct().join(heads, "set_id").select(F.col("head").alias("_head"))
    texts = docs.join(named, F.col(key) == F.col("_head"), "left_semi").select(text)
    return texts.mapInArrow(find, "set_id long, n long, whole binary").dropDuplicates(["set_id"])


def verify(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """Those ``pairs`` whose whole sets are similar."""
    left, right = (whole.toDF(x, f"n_{x}", f"whole_{x}") for x in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("both", F.arrow_udf(common, "long")("whole_a", "whole_b"))
    return both.where(F.col("both") * 100 >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def verify_tasks(tasks: DataFrame, whole: DataFrame) -> DataFrame:
    """Pairs (a, b) of similar sets of one task, one of them of ``one_side``, in different components.

    Sets are compared with all others of their task at once, so what isn't similar never becomes a row.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_groups(batches):
            name, n, component, side = (table.column(c).to_numpy() for c in ("set_id", "n", "component", "one_side"))
            _, tokens = np.unique(np.frombuffer(b"".join(w.as_buffer() for w in table.column("whole")), np.uint64), return_inverse=True)
            ends = np.cumsum(n)
            own = np.zeros(tokens.max() + 1, bool)
            for row in np.flatnonzero(side):
                mine = tokens[ends[row] - n[row] : ends[row]]
                own[mine] = True
                both = np.add.reduceat(own[tokens], ends - n, dtype=np.int64)
                own[mine] = False
                found = np.flatnonzero((both * 100 >= PERCENT * (n + n[row] - both)) & (component != component[row]))
                if len(found):
                    a, b = np.minimum(name[found], name[row]), np.maximum(name[found], name[row])
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return by_task(tasks.join(whole, "set_id")).mapInArrow(find, "a long, b long").distinct()


def first_tasks(found: DataFrame) -> DataFrame:
    """Blocks of each node's sets. Some sets are in all blocks of their node, so that blocks get linked."""
    blocks = F.ceil(F.col("size") / NODE)
    place = F.pmod(F.xxhash64("set_id"), F.col("size"))
    block = F.when(place < SHARED, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(place % blocks))
    return found.select("node", "set_id", F.explode(F.when(blocks == 1, F.array(F.lit(0).cast("long"))).otherwise(block)).alias("block")).select(
        F.xxhash64("node", "block").alias("task"), "set_id", F.col("set_id").alias("component"), F.lit(True).alias("one_side")
    )


def last_tasks(found: DataFrame, placed: DataFrame) -> DataFrame:
    """Sets outside a node's main component, in blocks, each with all blocks of the node's sets."""
    rows = found.join(placed, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    sizes = rows.groupBy("node", "component").agg(F.count("*").alias("part"))
    main = sizes.groupBy("node").agg(F.max_by("component", F.struct("part", "component")).alias("main"), F.max("part").alias("largest"), F.count("*").alias("parts"))
    rows = rows.join(main.where("parts > 1").drop("parts"), "node")
    outside, blocks = F.ceil((F.col("size") - F.col("largest")) / NODE), F.ceil(F.col("size") / NODE)
    place = F.xxhash64("set_id")
    every = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    columns = ("node", "set_id", "component")
    one = rows.where("component != main").select(*columns, F.pmod(place, outside).alias("i"), F.explode(every(blocks)).alias("j"), F.lit(True).alias("one_side"))
    other = rows.select(*columns, F.explode(every(outside)).alias("i"), F.pmod(place, blocks).alias("j"), F.lit(False).alias("one_side"))
    return one.union(other).select(F.xxhash64("node", "i", "j").alias("task"), "set_id", "component", "one_side")


def link(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) of each document; the component is the smallest key that links reach.

    A document with fewer than three words has its whole sequence as its only shingle. One
    without words, or with a null text, has none and is linked with nothing. Rows with the
    same text are linked. The document whose key names the component is kept, and so are its repeated rows. A row
    without a key takes no part and has neither component nor decision.
    """
    described = stage(describe(docs, key, text), spark, "path-sets")
    heads = described.where("n > 0 and key is not null").groupBy("set_id").agg(F.min("key").alias("head"), F.first("n").alias("n"), F.first("minima").alias("minima"))
    heads = stage(heads, spark, "path-heads")
    sets = heads.select("set_id", "n", "minima")
    found = stage(leaves(spark, sets), spark, "path-leaves")

    whole = lambda wanted: whole_sets(docs, key, text, heads.select("set_id", "head"), wanted)
    pairs = stage(likeliest(first_tasks(found), sets), spark, "path-pairs")
    links = stage(verify(pairs, whole(pairs.select(F.explode(F.array("a", "b")).alias("set_id")))), spark, "path-links")
    placed = stage(components(spark, links).toDF("set_id", "component"), spark, "path-components")
    left = stage(suspects(last_tasks(found, placed), sets), spark, "path-suspects")
    more = stage(verify_tasks(left, whole(left.select("set_id"))), spark, "path-links")
    if not more.isEmpty():
        placed = components(spark, links.union(more)).toDF("set_id", "component")
    joined = heads.select("set_id", "head").join(placed, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = joined.groupBy("component").agg(F.min("head").alias("component_id"))
    named = joined.join(smallest, "component").select("set_id", "component_id")
    component = F.when(F.col("n") == 0, F.col("key")).otherwise(F.when(F.col("key").isNotNull(), F.col("component_id")))
    out = described.drop("minima").join(named, "set_id", "left").withColumn("component_id", component)
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id", (F.col("key") == F.col("component_id")).alias("kept"))
