"""Fingerprint texts by what follows their common words.

Each common word, an anchor, starts a chain of the next content words. The hashes of
all chains are a text's signatures. Boilerplate holds few common words, so mostly the
running prose counts. Two fingerprints are as alike as their sets' Jaccard similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.wordbytes import LETTERS, Words, mix, words_of

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he in is it not of on or she that the they this to was were which with you "
    "au avec ce dans de des du elle en est et il la le les mais ne on ou par pas pour que qui se son sur un une vous "
    "aber als auch auf aus bei das dem den der des die ein eine er es für ich im in ist mit nicht sich sie sind und von war wie zu "
    "al como con de del el en es esta este fue la las lo los más no para pero por que se sin su un una y"
).split()
#: Content words in a chain.
CHAIN = 2
#: Least similarity of near duplicates.
THRESHOLD = 0.8

_HASHES = np.unique(np.concatenate([w.hashes for w in words_of(pa.array(ANCHORS), LETTERS)]))
_MAYBE = np.zeros(1 << 16, bool)
_MAYBE[_HASHES & np.uint64(0xFFFF)] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(words: Words) -> list[np.ndarray]:
    """Distinct signatures of each text in rising order.

    A text in which no chain is complete has its single words as signatures; a text without words has none.
    """
    hashes, first = words.hashes, words.first
    common = _MAYBE[hashes & np.uint64(0xFFFF)]
    common[common] = np.isin(hashes[common], _HASHES)
    content = np.flatnonzero(~common)
    anchors = np.flatnonzero(common)
    text = words.text_of_word()
    at = np.searchsorted(content, anchors)
    whole = at + CHAIN <= len(content)
    anchors, at = anchors[whole], at[whole]
    whole = text[content[at + CHAIN - 1]] == text[anchors]
    anchors, at = anchors[whole], at[whole]
    chains = hashes[anchors]
    for k in range(CHAIN):
        chains = chains * _STEP + hashes[content[at + k]]
    chains = (mix(chains) >> np.uint64(32)).astype(np.uint32)
    ends = np.searchsorted(anchors, first)
    out = []
    for i in range(len(first) - 1):
        own = np.unique(chains[ends[i] : ends[i + 1]])
        if not len(own):
            own = np.unique((hashes[first[i] : first[i + 1]] >> np.uint64(32)).astype(np.uint32))
        out.append(own)
    return out


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    return [s for words in words_of(texts, LETTERS) for s in signatures(words)]


def written(signatures: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits a signature, in rising order."""
    return signatures.astype(">u4").tobytes().hex()


def likeness(left: np.ndarray, right: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints, or 0 if their lengths alone keep it under ``least``. Empty ones are equal."""
    short, long = sorted((len(left), len(right)))
    if not long:
        return 1.0
    if short < least * long or not short:
        return 0.0
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both / (short + long - both)


def in_order(docs: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """``docs`` as (key, text, guest), sorted by falling key in each partition, each bucket followed by a guest.

    The guest is the first row of the next bucket, and of the first one after the last; so each row finds
    its successor next to it. Rows with equal keys go by the hash of their text; null keys are last.
    """
    order = F.coalesce(F.col(key), F.lit(-(2**63)))
    cuts = np.unique(docs.select(order.cast("double").alias("k")).approxQuantile("k", [i / buckets for i in range(1, buckets)], 1 / (4 * buckets)))

    @F.arrow_udf("int")
    def bucket(keys: pa.Array) -> pa.Array:
        return pa.array(len(cuts) - np.searchsorted(cuts, keys.to_numpy().astype(float)), pa.int32())

    heads = {r.bucket: r.head for r in docs.select(order.alias("k")).groupBy(bucket("k").alias("bucket")).agg(F.max("k").alias("head")).collect()}
    used = sorted(heads)
    before = {heads[b]: used[i - 1] for i, b in enumerate(used)}

    @F.arrow_udf("array<struct<bucket:int,guest:boolean>>")
    def places(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy()
        own = len(cuts) - np.searchsorted(cuts, keys.astype(float))
        return pa.array(
            [[(b, False), (before[k], True)] if k in before else [(b, False)] for k, b in zip(keys.tolist(), own.tolist())],
            pa.list_(pa.struct([("bucket", pa.int32()), ("guest", pa.bool_())])),
        )

    placed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), order.alias("order"), F.explode(places(order)).alias("place"))
    placed = placed.select("key", "text", "order", "place.*").repartition(max(1, len(used)), "bucket")
    return placed.sortWithinPartitions("bucket", "guest", F.desc("order"), F.xxhash64("text")).select("key", "text", "guest")


def with_successors(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text, of the text with its last third replaced by the next one's beginning, and how alike they are.

    The next text is that of the next smaller ``key``, and after the last the first. A null text is empty.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            keys, guests = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            texts = [t or "" for t in batch.column(1).to_pylist()]
            prints = fingerprints(batch.column(1))
            if held:
                keys, texts, guests, prints = [held[0], *keys], [held[1], *texts], [held[2], *guests], [held[3], *prints]
            held = keys[-1], texts[-1], guests[-1], prints[-1]
            rows = [i for i in range(len(keys) - 1) if not guests[i]]
            edited = []
            for i in rows:
                third = len(texts[i]) // 3
                edited.append(texts[i][: len(texts[i]) - third] + texts[i + 1][:third])
            after = fingerprints(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([keys[i] for i in rows], pa.int64()),
                    pa.array([len(texts[i]) for i in rows], pa.int64()),
                    pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                    pa.array([written(prints[i]) for i in rows], pa.string()),
                    pa.array([written(a) for a in after], pa.string()),
                    pa.array([likeness(prints[i], a) for i, a in zip(rows, after)], pa.float64()),
                    pa.array([likeness(prints[i], prints[i + 1]) for i in rows], pa.float64()),
                ],
                ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order(docs, key, text, buckets).mapInArrow(compare, schema).withColumnRenamed("key", key)
