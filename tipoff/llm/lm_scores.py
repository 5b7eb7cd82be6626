"""Score whole texts with a language model that mixes attention with word frequencies.

The attention model gives each word's probability from its context. Its counts are those
of all training texts. It takes its first steps on a sample; then it goes on through all training texts,
dealt into parts of a fixed size, and the parts' results are averaged. The other part is
how often the word occurs in the training texts, all of which are counted, times how much
likelier the context makes its kind. As in the model of single words, every word has half
a count more than seen, and all words never seen count as one. Words that a
sample shows to be frequent are counted first, and their counts sent to all tasks. The rest are dealt by
hash, so no task gets more than its share, and are counted and mixed there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.attention_lm import CLASSES, LEARNED, AttentionModel, Steps, Tables, go_through, places, sort_classes, subwords, tables, train, word_chances
from tipoff.llm.sampling import bounded_sample
from tipoff.llm.wordbytes import Words, words_of
from tipoff.session import stage

#: Weight of the attention model in the mix.
ATTENTION = 0.3
#: Frequent words that all tasks know.
FREQUENT = 8192
#: Words that a task sends on together, and that one task counts.
SENT, COUNTED = 2_000_000, 8_000_000
#: Subwords in a part of the training texts, each of which is learned from by itself, and those worked on together.
PART, SLICE = 4_000_000, 500_000
#: Stands for the end of a text among word hashes.
END = np.uint64(0)
#: Registers for the number of distinct words, which they give within about 2 %.
REGISTERS = 4096


def with_ends(words: Words, values: np.ndarray, end: int) -> np.ndarray:
    """Values of words with one for the end after each text's."""
    return np.insert(values, words.first[1:], end)


def encode_texts(texts: DataFrame, rank_file: Broadcast) -> DataFrame:
    """``key`` and subword ids of each text, the second column of ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = subwords(rank_file.value)
        kind = np.min_scalar_type(coder.end)
        for batch in batches:
            for words in words_of(batch.column(1)):
                ids, offsets, _ = coder.encode(words)
                cuts = pa.py_buffer((offsets * kind.itemsize).astype(np.int32))
                own = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, cuts, pa.py_buffer(ids.astype(kind))])
                yield pa.RecordBatch.from_arrays([batch.column(0)[words.rows], own], ["key", "ids"])

    return texts.mapInArrow(run, "key long, ids binary")


def slices(texts: Iterable[bytes], end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some texts after one another, and where each text's begin. Where slices end depends on the texts and their order only."""
    kind = np.min_scalar_type(end)

    def joined() -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(held), kind).astype(np.int64), np.cumsum([0, *map(len, held)]) // kind.itemsize

    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= SLICE * kind.itemsize:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def tally(encoded: DataFrame, end: int, size: int, place: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each place below ``size`` occurs in all texts; ``place`` gives those of a slice of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for ids, offsets in slices((text for batch in batches for text in batch.column(0).to_pylist()), end):
            np.add.at(totals, place(ids, offsets), 1)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["place", "n"])

    rows = encoded.select("ids").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(size, np.int64)
    found[rows.column("place").to_numpy()] = rows.column("n").to_numpy()
    return found


def count_subwords(encoded: DataFrame, begins: np.ndarray) -> Tables:
    """The attention model's counts over all texts."""
    end = len(begins) - 1
    counts = tally(encoded, end, len(begins), lambda ids, offsets: ids)
    classes, _ = sort_classes(counts, begins)
    return tables(counts, tally(encoded, end, CLASSES * len(begins) + CLASSES**3, lambda ids, offsets: places(ids, offsets, classes)))


def learn_from_all(encoded: DataFrame, model: AttentionModel, parts: int) -> AttentionModel:
    """``model`` after learning from all texts: the mean of what ``parts`` parts of them make of it, by their subwords.

    Texts are dealt and ordered by hash, so the result doesn't depend on how they are stored.
    """
    shared, end = encoded.sparkSession.sparkContext.broadcast(model), len(model.classes) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, part in groupby(rows, itemgetter(0)):
            steps = Steps(replace(shared.value, **{n: getattr(shared.value, n).copy() for n in LEARNED}))
            rng, seen = np.random.default_rng(5), 0
            for ids, offsets in slices(map(itemgetter(1), part), end):
                seen += go_through(steps, ids, offsets, rng)
            values = np.concatenate([[1.0], *(getattr(steps.model, n).ravel() for n in LEARNED)]) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "total"])

    place = F.xxhash64("key", "ids")
    dealt = encoded.select(F.pmod(place, F.lit(parts)).alias("part"), place.alias("place"), "ids").repartition(parts, "part")
    learned = dealt.sortWithinPartitions("part", "place").select("part", "ids").mapInArrow(run, "place long, total double")
    rows = learned.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow()
    totals = rows.column("total").to_numpy()
    if not len(totals) or not totals[0]:
        return model
    arrays = [getattr(model, n) for n in LEARNED]
    parts = np.split((totals[1:] / totals[0]).astype(np.float32), np.cumsum([a.size for a in arrays])[:-1])
    return replace(model, **{n: part.reshape(a.shape) for n, a, part in zip(LEARNED, arrays, parts)})


def fit(sample: pa.Array, rank_file: bytes, known: Tables | None = None) -> tuple[AttentionModel, np.ndarray]:
    """The attention model after its first steps, and the sorted hashes of the sample's most frequent words and the end.

    ``known`` has the counts of all texts; without it, the sample is all.
    """
    coder = subwords(rank_file)
    ids, sizes, hashes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
    for words in words_of(sample):
        own, offsets, _ = coder.encode(words)
        ids.append(own)
        sizes.append(np.diff(offsets))
        hashes.append(words.hashes)
    seen, counts = np.unique(np.concatenate(hashes), return_counts=True)
    frequent = np.unique(np.append(seen[np.argsort(-counts, kind="stable")[: FREQUENT - 1]], END))
    return train(np.concatenate(ids), np.cumsum(np.concatenate(sizes)), coder.begins, known), frequent


def _find(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in ``frequent``, or -1."""
    at = np.searchsorted(frequent, hashes)
    return np.where(frequent[np.minimum(at, len(frequent) - 1)] == hashes, at, -1)


def count_frequent(docs: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, int, int, float]:
    """Counts of frequent words in training texts, all words there, all words of any text, and about how many distinct ones there are."""
    size = len(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, registers = np.zeros(size + 2, np.int64), np.zeros(REGISTERS, np.int64)
        for batch in batches:
            held = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for words in words_of(batch.column(0)):
                learned = np.repeat(~held[words.rows], words.counts() + 1)
                hashes = with_ends(words, words.hashes, END)
                at = _find(frequent, hashes)
                totals[:size] += np.bincount(at[learned & (at >= 0)], minlength=size)
                totals[size:] += learned.sum(), len(learned)
                registers = np.maximum(registers, levels(hashes[learned]))
        found = np.concatenate([totals, registers])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["place", "n"])

    rows = docs.select("text", "held_out").mapInArrow(count, "place long, n long")
    found = np.zeros(size + 2 + REGISTERS, np.int64)
    for r in rows.groupBy("place").agg(F.sum("n").alias("all"), F.max("n").alias("most")).collect():
        found[r.place] = r["all"] if r.place < size + 2 else r.most
    return found[:size], int(found[size]), int(found[size + 1]), estimate(found[size + 2 :])


def mixed(chance: np.ndarray, kind: np.ndarray, count: np.ndarray, total: float) -> np.ndarray:
    """log10 of the mix of a word's chance in context and its share of all words, given its kind if it was ever seen."""
    share = np.log((count + 0.5) / total) + np.where(count > 0, kind, 0)
    return np.logaddexp(np.log(ATTENTION) + chance, np.log(1 - ATTENTION) + share) / np.log(10)


def levels(hashes: np.ndarray) -> np.ndarray:
    """HyperLogLog registers of some hashes: the longest run of zero bits in each group."""
    zeros = 52 - np.log2((hashes & np.uint64((1 << 52) - 1)).astype(float) + 1).astype(np.int64)
    seen = np.bincount((hashes >> np.uint64(52)).astype(np.int64) * 64 + zeros, minlength=REGISTERS * 64).reshape(REGISTERS, 64) > 0
    return np.where(seen.any(1), 64 - seen[:, ::-1].argmax(1), 0)


def estimate(registers: np.ndarray) -> float:
    """How many distinct hashes went into HyperLogLog registers."""
    empty = int((registers == 0).sum())
    raw = 0.7213 / (1 + 1.079 / REGISTERS) * REGISTERS**2 / (2.0**-registers).sum()
    return REGISTERS * np.log(REGISTERS / empty) if empty and raw < 2.5 * REGISTERS else raw


_DEALT = "part long, chunk long, keys binary, held binary, base binary, score binary, known binary, n binary, texts binary, sizes binary, hashes binary, chances binary, kinds binary"
_SUMS = "part long, chunk long, distinct long, keys binary, held binary, base binary, score binary, known binary, n binary, texts binary"


def deal(docs: DataFrame, shared: Broadcast, counts: np.ndarray, total: float, bits: int) -> DataFrame:
    """Each chunk of texts with its sums over frequent words, as a part below 0, and its other words by leading bits of the hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent, rank_file = shared.value
        coder = subwords(rank_file)
        number, size = TaskContext.get().partitionId() << 24, 0
        held: list[tuple] = []

        def packed() -> pa.RecordBatch:
            keys, out, base, score, known, n, hashes, chances, kinds, owners = (np.concatenate(x) for x in zip(*held))
            row = lambda part, **given: {"part": part, "chunk": number} | {k: v.tobytes() for k, v in given.items()}
            rows = [row(-1 - number, keys=keys, held=out, base=base, score=score, known=known, n=n)]
            part = (hashes >> np.uint64(64 - bits)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(1 << bits), "right")
            for i, own in enumerate(np.split(order, ends[:-1])):
                if len(own):
                    texts, sizes = np.unique(owners[own], return_counts=True)
                    values = {"chances": chances[own].astype(np.float16), "kinds": kinds[own].astype(np.float16)}
                    rows.append(row(i, texts=texts.astype(np.int32), held=out[texts], sizes=sizes.astype(np.int32), hashes=hashes[own], **values))
            return pa.RecordBatch.from_pylist(rows, schema=arrow_schema(_DEALT))

        texts = 0
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            out = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for words in words_of(batch.column(1)):
                chance, kind = word_chances(model, coder, words)
                hashes = with_ends(words, words.hashes, END)
                owner = np.repeat(np.arange(len(words.first) - 1), words.counts() + 1)
                at = _find(frequent, hashes)
                own, rest = at >= 0, at < 0
                count = counts[at[own]]
                sums = lambda values: np.bincount(owner[own], values, minlength=len(words.first) - 1)
                held.append((
                    keys[words.rows], out[words.rows], sums(np.log10(count + 0.5)), sums(mixed(chance[own], kind[own], count, total)),
                    sums(count > 0).astype(np.int64), words.counts() + 1, hashes[rest], chance[rest], kind[rest], owner[rest] + texts,
                ))
                texts += len(words.first) - 1
                size += int(rest.sum())
                if size >= SENT:
                    yield packed()
                    held, size, texts, number = [], 0, 0, number + 1
        if held:
            yield packed()

    return docs.select("key", "text", "held_out").mapInArrow(run, _DEALT)


def count_part(total: float) -> Callable[[pa.Table], pa.Table]:
    """Count the words of one part in training texts, and add up what each text gets from them."""

    def run(group: pa.Table) -> pa.Table:
        if group.column("part")[0].as_py() < 0:
            return group.append_column("distinct", pa.array([0] * len(group), pa.int64())).select(arrow_schema(_SUMS).names)
        rows = group.to_pylist()
        read = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
        hashes, sizes = read("hashes", np.uint64), read("sizes", np.int32)
        learned = np.repeat(~read("held", bool), sizes)
        seen, inverse = np.unique(hashes, return_inverse=True)
        by_word = np.bincount(inverse[learned], minlength=len(seen))
        count = by_word[inverse]
        first = np.cumsum(sizes) - sizes
        score = mixed(read("chances", np.float16).astype(float), read("kinds", np.float16).astype(float), count, total)
        sums = {"base": np.log10(count + 0.5), "score": score, "known": (count > 0).astype(np.int64)}
        cuts = np.cumsum([len(r["texts"]) // 4 for r in rows])[:-1]
        split = {name: np.split(np.add.reduceat(x, first), cuts) for name, x in sums.items()}
        out = [
            {"part": r["part"], "chunk": r["chunk"], "texts": r["texts"], "distinct": 0} | {name: x[i].tobytes() for name, x in split.items()}
            for i, r in enumerate(rows)
        ]
        out[0]["distinct"] = int((by_word > 0).sum())
        return pa.Table.from_pylist(out, schema=arrow_schema(_SUMS))

    return run


def arrow_schema(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def add_up(group: pa.Table) -> pa.Table:
    """The texts of one chunk, each with its sums from all parts."""
    rows = group.to_pylist()
    head = next(r for r in rows if r["part"] < 0)
    read = {"keys": np.int64, "held": bool, "base": float, "score": float, "known": np.int64, "n": np.int64}
    out = {name: np.frombuffer(head[name], kind).copy() for name, kind in read.items()}
    for r in rows:
        if r["part"] >= 0:
            texts = np.frombuffer(r["texts"], np.int32)
            for name in ("base", "score", "known"):
                out[name][texts] += np.frombuffer(r[name], read[name])
    return pa.table(out)


def score(
    spark: SparkSession, docs: DataFrame, held_out: Column, rank_file: str, key: str = "doc_id", text: str = "text", sample_size: int = 4000
) -> DataFrame:
    """Each text's number of words and score, and that of a model of single words, learned from rows that aren't ``held_out``.

    Every text has an end after its words, which counts as one of them. A null text is
    empty, a null ``held_out`` false, and a null key -1. The attention model takes its first steps on at most
    ``sample_size`` texts, and then learns from all.
    """
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    with open(rank_file, "rb") as file:
        ranks = file.read()
    sample = bounded_sample(docs.where("not held_out"), "key", sample_size).orderBy("key", "text").select("text").toArrow().column("text")
    encoded = stage(encode_texts(docs.where("not held_out").select("key", "text"), spark.sparkContext.broadcast(ranks)), spark, "lm-subwords")
    known = count_subwords(encoded, subwords(ranks).begins)
    model, frequent = fit(sample, ranks, known)
    model = learn_from_all(encoded, model, 1 + int(known.counts.sum()) // PART)
    counts, total, words, about = count_frequent(docs, frequent)
    smoothed = total + 0.5 * (about + 1)
    bits = min(15, max(1, int(words // COUNTED).bit_length()))
    shared = spark.sparkContext.broadcast((model, frequent, ranks))  # of a fixed size
    dealt = deal(docs, shared, counts, smoothed, bits)
    sums = stage(dealt.groupBy("part").applyInArrow(count_part(smoothed), _SUMS), spark, "lm-sums")
    distinct = int((counts > 0).sum()) + (sums.agg(F.sum("distinct")).first()[0] or 0)
    found = sums.groupBy("chunk").applyInArrow(add_up, "keys long, held boolean, base double, score double, known long, n long")
    every = F.log10(F.lit(total + 0.5 * (distinct + 1)))
    return found.select(
        F.col("keys").alias(key),
        F.col("held").alias("held_out"),
        F.col("n").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n") * every).alias("base_score"),
        "score",
    )
