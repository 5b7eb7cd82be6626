"""Pieces, edit-aware counts and language-model scores."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tipoff.llm import attention_lm, edit_counts, jobs, lm_scores, piece_codec
from tipoff.llm.wordbytes import words_of


def test_pieces_equal_the_vocabulary_owner_and_decode(spark, documents, odd, nothing, tokenizers):
    path = os.path.join(tokenizers, jobs.PIECE_MODEL)
    model, owner = piece_codec.load(spark, path), sentencepiece.SentencePieceProcessor(model_file=path)
    for docs in (documents, odd):
        coded = docs.withColumn("ids", piece_codec.encode("text", model)).withColumn("again", piece_codec.decode("ids", model)).collect()
        assert all(list(r.ids) == owner.encode(r.text or "") and r.again == (r.text or "") for r in coded)
    assert nothing.select(piece_codec.encode("text", model)).count() == 0


@pytest.mark.parametrize("texts", [[], [None], ["", None], ["a b", None, ""], ["  x\n\ny "], ["x" * 5000]])
def test_pieces_of_batches_with_little_in_them(tokenizers, texts):
    with open(os.path.join(tokenizers, jobs.PIECE_MODEL), "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    assert codec.decode(codec.encode(pa.array(texts, pa.string()))).to_pylist() == [t or "" for t in texts]


def test_edited_counts_equal_counts_of_the_edited_text(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), "rb") as file:
        counter = edit_counts.TokenCounter(file.read())
    rng = random.Random(3)
    parts = ["", " ", "  ", "\n", "'", "re", "abc", " the", "12", "!!", "日本", "\t\n "]
    draw = lambda most: "".join(rng.choice(parts) for _ in range(rng.randint(0, most)))
    for _ in range(400):
        text = draw(rng.choice((3, 40, 900)))
        tree = edit_counts.TokenTree(text, counter)
        for _ in range(4):
            start = rng.randint(0, len(text))
            end, new = start + rng.choice((0, 1, 7, 300)), draw(9)
            tree.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.total == len(counter.encoding.encode_ordinary(text))


def test_edits_encode_little_and_take_odd_rows(spark, odd, nothing, tokenizers):
    ranks = edit_counts.load(spark, os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    edits = F.expr("array(null, named_struct('start', 5, 'end', 2, 'text', 'x'), named_struct('start', null, 'end', null, 'text', null))")
    rows = odd.select("doc_id", edit_counts.count_edited("text", edits, ranks).alias("c")).collect()
    assert len(rows) == odd.count()
    assert next(r.c.encoded for r in rows if r.doc_id == 7) < 100
    assert nothing.select(edit_counts.count_edited("text", edits, ranks)).count() == 0


def test_word_chances_add_up_to_one(tokenizers, documents):
    """The chances of a first word or the end, by class of its first subword, are a distribution."""
    with open(os.path.join(tokenizers, jobs.SUBWORDS), "rb") as file:
        ranks = file.read()
    texts = pa.array([r.text for r in documents.limit(50).collect()])
    model, _ = lm_scores.fit(texts, ranks)
    coder = attention_lm.subwords(ranks)
    own = np.exp(model.share)
    sums = np.zeros((attention_lm.CLASSES, attention_lm.CLASSES))
    np.add.at(sums.T, model.classes, own.T)
    assert np.allclose(sums, 1, atol=1e-3)
    alone = [attention_lm.word_chances(model, coder, w)[0] for w in words_of(texts[3:4])][0]
    among = [attention_lm.word_chances(model, coder, w)[0] for w in words_of(texts)]
    assert any(np.allclose(own[i : i + len(alone)], alone, atol=1e-3) for own in among for i in range(len(own) - len(alone) + 1))


@pytest.mark.parametrize("which", ["documents", "odd"])
def test_base_scores_and_held_out_gain(spark, which, tokenizers, request):
    docs = request.getfixturevalue(which)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = lm_scores.score(spark, docs, held_out, os.path.join(tokenizers, jobs.SUBWORDS)).where("doc_id >= 0").collect()
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), " "]
    words = {r.doc_id: split(r.text) for r in docs.collect()}
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i in words}
    counts = Counter(w for i, own in words.items() if not held[i] for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        own = words[r.doc_id]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in counts for w in own), total)
        assert abs(r.base_score - base) < 1e-6 * abs(base)
    if which == "documents":
        assert sum(r.score - r.base_score for r in found if r.held_out) > 0


def test_attention_model_learns_from_all_training_texts(spark, documents, tokenizers, monkeypatch):
    used = []
    deal = lm_scores.deal
    monkeypatch.setattr(lm_scores, "deal", lambda docs, shared, *rest: used.append(shared.value[0]) or deal(docs, shared, *rest))
    path = os.path.join(tokenizers, jobs.SUBWORDS)
    lm_scores.score(spark, documents, F.lit(False), path, sample_size=3)
    with open(path, "rb") as file:
        whole, _ = lm_scores.fit(pa.array([r.text for r in documents.collect()]), file.read())
    for name in ("classes", "share", "state", "after", "kinds"):
        assert np.allclose(getattr(used[0], name), getattr(whole, name), atol=1e-5), name


def test_scores_do_not_depend_on_how_rows_are_stored(spark, documents, tokenizers, monkeypatch):
    monkeypatch.setattr(lm_scores, "PART", 50_000)
    path = os.path.join(tokenizers, jobs.SUBWORDS)
    held_out = F.col("doc_id") % 5 == 1
    one, other = ({r.doc_id: r.score for r in lm_scores.score(spark, docs, held_out, path).collect()} for docs in (documents.coalesce(1), documents.repartition(6)))
    assert one.keys() == other.keys() and max(abs(one[i] - other[i]) for i in one) < 0.05


def test_scores_of_no_rows(spark, nothing, tokenizers):
    assert lm_scores.score(spark, nothing, F.lit(False), os.path.join(tokenizers, jobs.SUBWORDS)).count() == 0
