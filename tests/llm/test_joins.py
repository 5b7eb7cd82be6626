"""Near duplicates, components, vector search, mixing and the pipeline."""

import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tipoff.llm import jobs, mixing, mtree_search, ngram_join
from tipoff.llm.components import components


def groups(texts):
    """Shingle counts and smallest linked ids, by comparing all pairs."""
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            one, two = sorted((find(a), find(b)))
            root[two] = one
    return {k: (len(sets[k]), find(k)) for k in sets}


def edited_copies(rng, words, copies):
    """Copies of one text, each with some words changed."""
    for _ in range(copies):
        own = list(words)
        for i in rng.choice(len(own), rng.integers(0, 5), replace=False):
            own[i] = f"x{rng.integers(1_000_000)}"
        yield " ".join(own)


def test_groups_equal_those_of_all_pairs(spark, odd):
    rng = np.random.default_rng(2)
    draw = lambda n: [f"w{i}" for i in rng.integers(5000, size=n)]
    passage = draw(50)
    texts = [*edited_copies(rng, draw(200), 150), *(t for n in (5, 7, 30, 90) for t in edited_copies(rng, draw(n), 12))]
    texts += [" ".join([*passage, *draw(n)]) for n in (2, 5, 9, 14, 60) for _ in range(30)]
    rows = {100 + i: t for i, t in enumerate(texts)} | {r.doc_id: r.text for r in odd.collect() if r.doc_id}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(5)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link(spark, docs).collect()} == groups(rows)


def test_rows_without_id_or_rows(spark, odd, nothing):
    assert ngram_join.link(spark, odd).where("doc_id is null").first().component_id is None
    assert ngram_join.link(spark, nothing).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mtree_search, "TREE_SIZE", 400)
    monkeypatch.setattr(mtree_search, "PAGE_SIZE", 16)
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(0, 0.3, (900, 8)), np.tile(rng.normal(0, 0.3, 8), (100, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [float("nan")] * 8), (2040, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([*rows, *odd], "id long, v array<double>").select("id", mtree_search.scaled("v", 64).alias("vector"))
    found = {}
    for r in mtree_search.top_k(table, table.where("id % 20 = 0"), 20).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    whole = np.floor(vectors * 64).astype(int)
    ids = np.arange(len(whole))
    assert sorted(found) == list(range(0, 1000, 20))
    for query, own in found.items():
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:20]
        assert own == [(i, scores[i]) for i in best]
    assert mtree_search.top_k(table.where("false"), table.where("false"), 20).count() == 0


def test_targets_are_shared_again_over_full_sources():
    assert np.allclose(mixing.capped_targets([100, 10, 0], [3, 1, 2], 165), [145, 20, 0])
    assert np.allclose(mixing.capped_targets([100, 100], [1, 1], 400), [200, 200])


def test_permutation_and_quota_tree():
    places = mixing.permuted(np.arange(37), np.full(37, 37), np.full(37, 9))
    assert sorted(places) == list(range(37)) != list(places)
    source, position = np.repeat([0, 1], [60, 20]), np.concatenate([np.arange(60), np.arange(20)])
    shards = mixing.split_quotas(source, position, np.array([60, 20]), 8, 1)
    assert np.bincount(shards).tolist() == [10] * 8
    part = mixing.split_quotas(source[5:9], position[5:9], np.array([60, 20]), 8, 1)
    assert part.tolist() == shards[5:9].tolist()


def test_mix_meets_targets_and_repeats(spark, sf001, odd, nothing):
    found = jobs.mix_sources(spark, sf001).toPandas()
    assert (found["taken"] <= 2 * found["size"]).all()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source").toPandas()
    by_source = found.merge(docs, on="doc_id").groupby("source").agg({"taken": "sum", "target": "first"})
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.02).all()
    again = jobs.mix_sources(spark, sf001).toPandas()
    assert found.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert mixing.mix(spark, odd).count() == odd.count()
    assert mixing.mix(spark, nothing).count() == 0


def test_pipeline_keeps_clean_documents(spark, odd, nothing):
    known = corpus_pipeline.known_language(spark, odd.drop("n"), "")
    assert {1, 5, 7, 8} <= {r.doc_id for r in known.collect()}
    for docs in (odd, nothing):
        for _, apply in corpus_pipeline.STAGES:
            result = apply(spark, docs, "")
            assert apply is corpus_pipeline.token_ids or result.columns == docs.columns
            docs = result
        docs.count()


def test_pipeline_keeps_rare_languages(spark, monkeypatch):
    monkeypatch.setattr(jobs, "LANGUAGE_SAMPLE", 20)
    greek = "η γάτα κάθεται στο χαλί και ο σκύλος τρέχει προς το σπίτι"
    rows = [(i, f"the cat sat on the mat and dog {i} ran to the house", "en", "s") for i in range(400)] + [(i, greek, "el", "s") for i in (400, 401, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()} == {"en": 400, "el": 3}


def test_one_document_of_each_group_stays(spark, odd):
    kept = corpus_pipeline.distinct_documents(spark, odd, "")
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 2, 3, 4, 6, 7, 8]


def test_stages_keep_further_columns_and_one_of_equal_rows(spark, odd):
    names = ["mix_note", "lid_note", "_size", "_chosen", "size", "row", "others", "group"]
    docs = odd.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    docs = docs.union(docs)
    for _, apply in corpus_pipeline.STAGES[:-1]:
        result = apply(spark, docs, "")
        assert result.columns == docs.columns
        if apply is corpus_pipeline.distinct_documents:
            assert result.count() == result.select("doc_id").distinct().count()
        assert all(r[name] == (None if r.doc_id is None else f"{name}{r.doc_id}") for r in result.collect() for name in names)
        docs = result


def test_rows_of_one_id_are_judged_alone(spark):
    long = [" ".join(f"{w}{i}" for i in range(30)) for w in "abc"]
    rows = [(1, long[0]), (2, long[0]), (2, long[1]), (None, long[1]), (None, long[2]), (None, long[2])]
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, long[2]), (1, long[0]), (2, long[1])]
