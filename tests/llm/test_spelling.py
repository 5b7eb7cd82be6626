"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from tipoff.llm import spelling


def near(a, b):
    """Whether one edit sets two words apart."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(rows):
    counts = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            check = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            if check % 31 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    by_word = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, others in by_word.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    found = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, words[w], len(by_word[w]), words.get(form[w]))
    return found


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(spark, docs).collect()}


def test_variants_equal_those_of_all_pairs(spark, odd):
    # Words made up for the test, with random edits.
    random.seed(3)
    parts = ["tion", "an", "re", "th", "Ér", "st", "aa", "a", "e", "ÿ", "qu"]
    bases = ["".join(random.choices(parts, k=random.randint(3, 6))) for _ in range(60)] + ["aaaaaaa", "abababab", "Aaaaaaaaaa"]
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    for i in range(400):
        words = []
        for w in random.choices(bases, weights=[200 if j % 7 == 0 else 3 for j in range(len(bases))], k=60):
            for _ in range(random.choice([0, 0, 0, 0, 1, 2])):
                at = random.randrange(len(w))
                w = random.choice([w[:at] + w[at + 1 :], w[:at] + random.choice("aeqÿ") + w[at:], w[:at] + random.choice("aet") + w[at + 1 :]])
            words.append(w)
        rows.append((i, random.choice([" ", "-", "1", "\n"]).join(words)))
    right = expected(rows)
    assert len(right) > 300 and sum(f is not None for f, *_ in right.values()) > 50
    assert found(spark, rows) == right


def test_forms_lead_to_their_root(spark):
    text = {"variants": 500, "variante": 40, "varianti": 3, "varante": 2}
    rows = [(0, " ".join(w for w, n in text.items() for _ in range(n)))]
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows)["varante"][:2] == ("variante", "variants")


def test_no_texts(spark, nothing):
    assert spelling.variants(spark, nothing).count() == 0
