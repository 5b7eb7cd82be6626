"""Group spelling variants: words of a corpus that are one edit apart.

Words meet through rare bigrams. All bigrams are put in one order, rarest first. The first
three of a word are its prefix, and two of them that don't overlap are its pivots. One edit
leaves one pivot whole, and of two near words, one has that pivot in its prefix as well. So
each word's pivots are looked up among the other words' prefixes.

What stands on the untouched side of the pivot is then equal, at the same distance from that
end of the word, and so is one half of what stands on the other side. Both are part of the key,
so words that merely share a frequent beginning don't meet. Whoever meets is compared exactly.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.session import stage

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Shortest words that are compared, in code points, and how often they must occur.
LENGTH, OCCURRENCES = 7, 2
#: One of this many runs of letters in a text loses a letter, picked by checksum.
LOSES = 31
#: How much more frequent a near word must be for it to be the right form.
FACTOR = 10
#: Bigrams of which one edit leaves at least one in place.
PREFIX = 3
#: Distinct words that a task holds before it passes its counts on.
HELD = 200_000


def lower(text: str) -> str:
    """The text with A-Z as a-z and all else as it was."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, n): the runs of letters in all texts, with A-Z as a-z, that have at least LENGTH letters.

    One run in LOSES is misspelt: it lacks the letter that a checksum of ``key`` and the run
    points to. The same run in the same text always fares alike. A null text has no words. A
    row without a key counts as one with an empty key.
    """
    runs = re.compile(f"{LETTERS.pattern[:-1]}{{{LENGTH},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def packed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for name, whole in zip(batch.column(0), batch.column(1)):
                start = zlib.crc32(f"{name.as_py() or ''}:".encode())
                for run, n in Counter(runs.findall(lower(whole.as_py() or ""))).items():
                    check = zlib.crc32(run.encode(), start)
                    if check % LOSES == 0:
                        at = check % len(run)
                        run = run[:at] + run[at + 1 :]
                        if len(run) < LENGTH:
                            continue
                    held[run] += n
                if len(held) > HELD:
                    yield packed()
        yield packed()

    counted = docs.select(F.col(key).cast("string"), text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def prefix_and_pivots(word: str, frequency: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Where the rarest bigrams of a word stand, and the two disjoint ones that are rarest together.

    Bigrams that equal the last one of the prefix belong to it too, wherever they stand.
    """
    order = [(frequency[word[i : i + 2]], word[i : i + 2]) for i in range(len(word) - 1)]
    last = sorted(order)[PREFIX - 1]
    prefix = [i for i, gram in enumerate(order) if gram <= last]
    # For each bigram from the left: the rarest one that ends before it.
    best, before, waiting = None, None, 0
    for i in prefix:
        while prefix[waiting] + 2 <= i:
            single = (order[prefix[waiting]][0], prefix[waiting])
            before = single if before is None else min(before, single)
            waiting += 1
        if before is not None:
            both = (before[0] + order[i][0], before[1], i)
            best = both if best is None else min(best, both)
    return prefix, best[1:]


def keys(word: str, at: int, other: int) -> Iterator[str]:
    """Keys under which a word meets those of ``other`` letters that have its bigram ``at``.

    The edit comes after the bigram or before it. On that side, the longer half or the
    shorter one is untouched, so it is in the key with all that is on the bigram's other side.
    """
    for side, known, rest in (("<", word[: at + 2], word[at + 2 :]), (">", word[at:], word[:at])):
        length = len(rest) + other - len(word)
        half = length // 2
        if length >= 0 and len(rest) >= half:
            yield f"{side}{known} {other} {rest[:half]}-"
        if length >= 0 and len(rest) >= length - half:
            yield f"{side}{known} {other} -{rest[len(rest) - length + half:]}"


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """(word, near, near_n) of all pairs of ``words`` (word, n) that one inserted, deleted or replaced letter sets apart, both ways round.

    The words are distinct and have at least four letters.
    """
    bigrams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    # Pairs of the letters that words are made of: some thousands at most.
    frequency = {r.gram: r["count"] for r in bigrams.groupBy("gram").count().collect()}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivoted, prefixed = [], []
            for word in batch.column(0).to_pylist():
                prefix, pivots = prefix_and_pivots(word, frequency)
                size = len(word)
                pivoted.append([k for at in pivots for other in (size - 1, size, size + 1) for k in keys(word, at, other)])
                prefixed.append([k for at in prefix for k in keys(word, at, size)])
            lists = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivoted, lists), pa.array(prefixed, lists)], ["word", "n", "pivots", "prefix"])

    indexed = stage(words.select("word", "n").mapInArrow(index, "word string, n long, pivots array<string>, prefix array<string>"), spark, "spelling-index")
    one, two = (
        indexed.select(F.explode(column).alias("key"), F.struct("word", "n").alias(side)).select(F.xxhash64("key").alias("key"), side)
        for column, side in (("pivots", "a"), ("prefix", "b"))
    )
    met = one.join(two, "key").where("a.word != b.word and levenshtein(a.word, b.word, 1) = 1")
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    ways = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way"))
    return ways.select("way.a.word", F.col("way.b.word").alias("near"), F.col("way.b.n").alias("near_n"))


def follow(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms`` (word, form) ends up. The steps must not lead in a circle.

    Each turn doubles the steps taken.
    """
    reached = forms.toDF("word", "root")
    while True:
        further = reached.toDF("root", "further")
        moved = reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = stage(moved, spark, "spelling-roots")
        reached = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return reached


def variants(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word of the texts; see ``count_words`` for what counts as one.

    ``form`` is the most frequent near word (of equally frequent ones, the first in code-point
    order) if it is at least FACTOR times as frequent as the word, else null. ``root`` is where
    forms of forms lead to, or the word itself. Without texts there are no rows.
    """
    words = stage(count_words(docs, key, text).where(F.col("n") >= OCCURRENCES), spark, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(spark, words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    right = (-F.col("best.less")) >= FACTOR * F.col("n")
    described = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(right, F.col("best.form")).alias("form"),
        F.when(right, -F.col("best.less")).alias("form_n"),
    )
    described = stage(described, spark, "spelling-forms")
    roots = follow(spark, described.where("form is not null").select("word", "form"))
    return described.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
