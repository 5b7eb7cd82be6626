"""Near duplicates by chosen paths against a comparison of all pairs."""

import re
from itertools import combinations

import numpy as np
import pytest

from tipoff.llm import path_join


def groups(texts):
    """Shingle counts, smallest linked ids and whether that is the document's own, by comparing all pairs."""
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            one, two = sorted((find(a), find(b)))
            root[two] = one
    return {k: (len(sets[k]), find(k), find(k) == k) for k in sets}


def edited(rng, words, most):
    """The words with up to ``most`` of them changed; made up for the test."""
    own = list(words)
    for i in rng.choice(len(own), min(len(own), rng.integers(0, most + 1)), replace=False):
        own[i] = f"x{rng.integers(1_000_000)}"
    return " ".join(own)


@pytest.mark.parametrize("node", [1000, 20])
def test_groups_equal_those_of_all_pairs(spark, odd, monkeypatch, node):
    monkeypatch.setattr(path_join, "NODE", node)
    monkeypatch.setattr(path_join, "SHARED", 4)
    rng = np.random.default_rng(6)
    draw = lambda n: [f"w{i}" for i in rng.integers(4000, size=n)]
    base, passage = draw(150), draw(60)
    texts = [edited(rng, base, 6) for _ in range(150)]
    texts += [edited(rng, own, 4) for n in (3, 7, 40, 90) for own in [draw(n)] for _ in range(15)]
    texts += [" ".join([*passage, *draw(n)]) for n in (1, 4, 9, 40) for _ in range(20)]
    rows = {100 + i: t for i, t in enumerate(texts)} | {r.doc_id: r.text for r in odd.collect() if r.doc_id}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(5)
    right = groups(rows)
    assert 20 < len({c for _, c, _ in right.values()}) < len(right) - 100
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in path_join.link(spark, docs).collect()} == right


def test_rows_without_id_or_rows(spark, odd, nothing):
    found = path_join.link(spark, odd.union(odd)).where("doc_id is null").collect()
    assert len(found) == 2 and all(r.component_id is r.kept is None for r in found)
    assert path_join.link(spark, nothing).count() == 0


def test_similar_sets_share_a_node(spark):
    """Sets just similar enough meet in a child of a root, but for about one pair in a million."""
    picked = set()
    for tree in range(path_join.TREES):
        one = np.arange(path_join.MINIMA, dtype=np.uint32)
        rows = [(tree, 1, one.tobytes())] + [(tree, 2 + k, np.where(one == k, one, one + 100).astype(np.uint32).tobytes()) for k in one.tolist()]
        dealt = path_join.children(spark.createDataFrame(rows, "node long, set_id long, minima binary")).toPandas()
        own = set(dealt[dealt["set_id"] == 1]["node"])
        picked |= {r.set_id - 2 for r in dealt.itertuples() if r.set_id > 1 and r.node in own}
    assert len(picked) == path_join.TREES * path_join.PICKED
    assert (1 - path_join.PERCENT / 100) ** len(picked) < 1e-6
