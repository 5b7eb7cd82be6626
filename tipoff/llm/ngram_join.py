"""Link documents whose sets of word shingles overlap, and name their groups.

The search for pairs goes by prefixes of each set in one order of all shingles: those
of one set alone come first, then rare ones, then frequent ones. Two similar sets share two shingles of prefixes that are long enough.
A rare shingle is indexed by itself, and frequent ones in combinations of two, so a passage
that many documents share doesn't bring them all together. Candidates are then
verified on whole sets.

Only groups are asked for, not all links. So the sets under one shingle are first
compared with one of them, and then with others as long as that joins many. Where it joins
them all, the shingle is done; only pairs that are still apart are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.components import components
from tipoff.llm.wordbytes import mix, shingles, words_of
from tipoff.session import stage

WORDS = 5
#: Two sets are linked if 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Shingles that similar sets must share in their prefixes.
SHARED = 2
#: Sets from which on a shingle is frequent.
FREQUENT = 64
#: Links to be found in each pair looked at for another turn of comparing the sets under a shingle with one of them.
WORTH = 0.05
#: Bits in the table of shingles that occur in two sets or more, and in that of frequent ones. A chance
#: hit costs a needless look, never a link.
SHARED_BITS, FREQUENT_BITS = 27, 24
#: Shingles that one task counts, and those that a task holds before it sends them there.
COUNTED, SENT = 4_000_000, 250_000


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(set id, sorted distinct shingle hashes) of each text; the id depends on the set alone."""
    for words in words_of(texts):
        hashes, first = shingles(words, WORDS)
        for i in range(len(first) - 1):
            own = np.unique(hashes[first[i] : first[i + 1]])
            yield int(mix(np.array([mix(own).sum(dtype=np.uint64)]))[0].astype(np.int64)), own


def describe_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, set_id, n) of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(name, len(own)) for name, own in shingle_sets(batch.column(1))]
            names, sizes = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.int64()), pa.array(sizes, pa.int64())], ["key", "set_id", "n"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(describe, "key long, set_id long, n long")


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Sets of a task's texts, each once."""
    seen = set()
    for batch in batches:
        for name, own in shingle_sets(batch.column(0)):
            if len(own) and name not in seen:
                seen.add(name)
                yield name, own


def count_shingles(docs: DataFrame, text: str, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables, by leading bits of the hash, of shingles in at least two and in FREQUENT sets.

    Hashes are dealt by their leading bits into ranges of about COUNTED and sent as packed
    arrays; each range returns its own part of the tables, whose size is fixed.
    """
    bits = min(max(4, int(total // COUNTED).bit_length()), FREQUENT_BITS - 3)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            hashes = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
            ends = np.searchsorted(hashes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
            parts = np.split((hashes >> np.uint64(32 - bits)).astype(np.uint32), ends)
            return pa.RecordBatch.from_arrays([pa.array(range(1 << bits), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "hashes"])

        for _, own in _new_sets(batches):
            held.append(own)
            size += len(own)
            if size >= SENT:
                yield packed()
                held, size = [], 0
        yield packed()

    def count(group: pa.Table) -> pa.Table:
        hashes = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group.column("hashes")]))
        begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
        sizes = np.diff(np.append(begins, len(hashes)))
        tables = []
        for least, width in ((2, SHARED_BITS - bits), (FREQUENT, FREQUENT_BITS - bits)):
            table = np.zeros(1 << width, bool)
            table[hashes[begins[sizes >= least]] >> np.uint32(32 - width)] = True
            tables.append(np.packbits(table, bitorder="little").tobytes())
        return pa.table({"part": group.column("part")[:1], "shared": [tables[0]], "frequent": [tables[1]]})

    dealt = docs.select(text).mapInArrow(deal, "part int, hashes binary")
    rows = dealt.groupBy("part").applyInArrow(count, "part int, shared binary, frequent binary").collect()
    rows.sort(key=lambda r: r.part)
    if not rows:
        return np.zeros(1 << (SHARED_BITS - 3), np.uint8), np.zeros(1 << (FREQUENT_BITS - 3), np.uint8)
    return tuple(np.frombuffer(b"".join(r[name] for r in rows), np.uint8) for name in ("shared", "frequent"))


def _in(table: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - bits)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def index_sets(docs: DataFrame, text: str, tables: Broadcast) -> DataFrame:
    """(set_id, n, rare, frequent, whole) of each set with shingles in its prefix that others have too."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, frequent = tables.value
        rows = []

        def packed() -> pa.RecordBatch:
            names, sizes, singles, others, whole = zip(*rows) if rows else ((),) * 5
            lists = pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(sizes, pa.int32()), pa.array(singles, lists), pa.array(others, lists), pa.array(whole, pa.binary())],
                ["set_id", "n", "rare", "frequent", "whole"],
            )

        for name, own in _new_sets(batches):
            prefix = len(own) - -(-PERCENT * len(own) // 100) + SHARED
            known = _in(shared, SHARED_BITS, own)
            often = known & _in(frequent, FREQUENT_BITS, own)
            left = max(0, prefix - int((~known).sum()))
            singles = own[known & ~often][:left]
            others = own[often][: left - len(singles)]
            if len(singles) or len(others) >= SHARED:
                rows.append((name, len(own), singles.view(np.int64), others.view(np.int64), own.tobytes()))
                if len(rows) >= 1000:
                    yield packed()
                    rows = []
        yield packed()

    return docs.select(text).mapInArrow(index, "set_id long, n int, rare array<long>, frequent array<long>, whole binary")


def common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Shingles that two packed sets share."""
    return pa.array(
        [
            len(np.intersect1d(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), assume_unique=True))
            for a, b in zip(left, right)
        ],
        pa.int64(),
    )


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) of sets that are similar."""
    left, right = (sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("whole").alias(f"whole_{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("both", F.arrow_udf(common, "long")("whole_a", "whole_b"))
    return both.where(F.col("both") * 100 >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def similar_sizes(a: str, b: str) -> Column:
    return (F.col(a) * 100 >= F.col(b) * PERCENT) & (F.col(b) * 100 >= F.col(a) * PERCENT)


def link(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) of each document; the component is the smallest key that links reach.

    A document with fewer than five words has its whole sequence as its only shingle. One
    without words, or with a null text, has none and is linked with nothing. A row
    without a key takes no part and has no component.
    """
    described = stage(describe_sets(docs, key, text), spark, "shingle-sets")
    heads = described.where("n > 0").groupBy("set_id").agg(F.min("key").alias("head"), F.first("n").alias("n"))
    total = heads.agg(F.sum("n")).first()[0] or 0
    tables = spark.sparkContext.broadcast(count_shingles(docs, text, total))
    indexed = stage(index_sets(docs, text, tables), spark, "shingle-index")
    sets = indexed.select("set_id", "n", "whole").dropDuplicates(["set_id"])

    single = indexed.select("set_id", "n", F.explode("rare").alias("shingle"), F.lit(False).alias("often"))
    often = indexed.select("set_id", "n", F.explode("frequent").alias("shingle"), F.lit(True).alias("often"))
    postings = single.union(often).distinct().withColumn("component", F.col("set_id"))
    links, turn = spark.createDataFrame([], "a long, b long"), 0
    found = links.toDF("set_id", "component")
    while True:
        opened = stage(still_open(postings, found), spark, "shingle-open")
        tried = stage(with_one_each(opened, turn), spark, "shingle-pairs")
        new = stage(verify(tried, sets), spark, "shingle-links")
        gained, looked = new.count(), tried.count()
        if gained:
            links = links.union(new)
            found = components(spark, links).toDF("set_id", "component")
            postings = opened.select("set_id", "n", "shingle", "often", "component")
        turn += 1
        if gained <= WORTH * looked:
            break
    opened = stage(still_open(postings, found), spark, "shingle-open")
    new = stage(verify(still_apart(opened, indexed.select("set_id", F.concat("rare", "frequent").alias("prefix"))), sets), spark, "shingle-links")
    if not new.isEmpty():
        found = components(spark, links.union(new))
    joined = heads.join(found.toDF("set_id", "component"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = joined.groupBy("component").agg(F.min("head").alias("component_id"))
    named = joined.join(smallest, "component").select("set_id", "component_id")
    out = described.join(named, "set_id", "left")
    component = F.when(F.col("key").isNull() | (F.col("n") == 0), F.col("key")).otherwise(F.col("component_id"))
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))


def still_open(postings: DataFrame, found: DataFrame) -> DataFrame:
    """Postings of shingles whose sets are in several components, with their component and the shingle's ``main`` one."""
    placed = postings.drop("component", "main").join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    sizes = placed.groupBy("shingle", "component").count()
    main = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    return placed.join(main.where("parts > 1").drop("parts"), "shingle")


def with_one_each(opened: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of every set under a shingle with one of them, another one each ``turn``."""
    order = F.struct(F.xxhash64(F.lit(turn), "set_id"), "set_id", "n", "component")
    one = opened.groupBy("shingle").agg(F.min(order).alias("one"))
    pairs = opened.join(one, "shingle").where("component != one.component").where(similar_sizes("n", "one.n"))
    return pairs.select(F.col("set_id").alias("a"), F.col("one.set_id").alias("b")).distinct()


def still_apart(opened: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different components that share a rare shingle or a combination of frequent ones.

    Combinations are indexed by their first shingle and hold the others with them. How many
    there must be follows from the sets' sizes: what two similar sets share can't all lie behind
    their prefixes. One of each pair is outside the shingle's main component, so a large
    group isn't compared with itself.
    """
    whole = opened.where("often").groupBy("set_id").agg(F.collect_set("shingle").alias("own"))
    often = opened.where("often").join(whole.join(prefixes.dropDuplicates(["set_id"]), "set_id"), "set_id")
    none = F.array().cast("array<long>")
    keyed = opened.where("not often").withColumns({"own": none, "prefix": none}).unionByName(often)
    columns = ("set_id", "n", "component", "own", "prefix")
    left, right = (keyed.select("shingle", "often", "main", *(F.col(c).alias(f"{c}_{x}") for c in columns)) for x in "ab")
    behind = F.ceil(F.greatest("n_a", "n_b") * PERCENT / 100) - SHARED
    least = F.greatest(F.lit(SHARED), PERCENT * (F.col("n_a") + F.col("n_b")) / (100 + PERCENT) - behind)
    first = F.array_min(F.array_intersect("own_a", "own_b")) == F.col("shingle")
    combined = ~F.col("often") | first & (F.size(F.array_intersect("prefix_a", "prefix_b")) >= least)
    pairs = left.where("component_a != main").join(right.drop("often", "main"), "shingle")
    pairs = pairs.where("component_a != component_b").where(similar_sizes("n_a", "n_b")).where(combined)
    return pairs.select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()
