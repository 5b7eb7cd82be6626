"""Jobs that apply the operators to the whole tables of a data folder.

Each job takes the session and the folder, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm import language_id, lm_scores, mixing, mtree_search, ngram_join, ordinal_quality, path_join, piece_codec, secret_scan
from tipoff.llm import spelling, spot_signatures, whitening
from tipoff.llm.sampling import bounded_sample, sample_by_group
from tipoff.sources.tables import read_table

#: Documents from which the secret models take their labelled samples.
SECRET_SAMPLE = 20_000
#: Rated documents on which the quality model is fitted.
QUALITY_SAMPLE = 20_000
#: Documents of each known language on which the language model is trained.
LANGUAGE_SAMPLE = 10_000
#: SentencePiece model in the folder of tokenizer files.
PIECE_MODEL = "piece_bpe_32k.model"
#: Rank file of the language model's subwords, there too.
SUBWORDS = "byte_bpe_multi_50k.tiktoken"


def score_texts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language-model score of every document, learned from four fifths of them.

    A checksum of the id picks the fifth that is held out. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], SUBWORDS)
    return lm_scores.score(spark, read_table(spark, data_dir, "documents"), held_out, ranks)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern spans, and all spans.

    A null or empty text has no spans.
    """
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train(secret_scan.labelled_identifiers(bounded_sample(docs, "doc_id", SECRET_SAMPLE)))
    found = docs.select("doc_id", secret_scan.secret_spans("text", model).alias("found"))
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in secret_scan.KINDS),
        F.sha2(F.expr(written.format("filter(found, s -> s.kind != 'random')")), 256).alias("base_sha256"),
        F.expr(written.format("found")).alias("spans"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted."""
    mixed = mixing.mix(spark, read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.size("mix_shards")).alias("taken"),
        F.col("mix_shards").alias("shards"),
    )


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and its chance of the top grade; ``selected`` if that is likely.

    The ratings make three grades: 0 toxic, 1 poor, 2 good.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = bounded_sample(labels.select("doc_id", grade.alias("grade")).dropna(), "doc_id", QUALITY_SAMPLE)
    model = ordinal_quality.fit(docs.join(F.broadcast(rated), "doc_id"))
    return docs.select("doc_id", ordinal_quality.rate("text", model).alias("rated")).select(
        "doc_id", "rated.*", (F.col("rated.top_probability") >= 0.5).alias("selected")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its text, declared language, address and host.

    Documents of known language train the text model, those of rare languages as well.
    """
    samples = sample_by_group(read_table(spark, data_dir, "documents"), "lang", ["doc_id", "text"], LANGUAGE_SAMPLE)
    found = language_id.identify(
        spark,
        read_table(spark, data_dir, "pages"),
        language_id.train(samples),
        text=language_id.visible_text("html"),
        declared=F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([A-Za-z-]+)""", 1),
        host=F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1),
    )
    return found.select("page_id", "url", F.col("lid_language").alias("language"), F.col("lid_probability").alias("probability"))


def encode_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text again.

    A null or empty text has no pieces. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    model = piece_codec.load(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    docs = read_table(spark, data_dir, "documents").withColumn("pieces", piece_codec.encode("text", model))
    same = piece_codec.decode("pieces", model) == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", same.alias("round_trip"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product of 64ths, of every vector whose id is divisible by 20."""
    table = read_table(spark, data_dir, "embeddings")
    vectors = table.select(F.col("vec_id").alias("id"), mtree_search.scaled("embedding", 64).alias("vector"))
    found = mtree_search.top_k(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy that ends like the next one, and how alike they are."""
    return spot_signatures.with_successors(spark, read_table(spark, data_dir, "documents"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document: the smallest id that links reach."""
    return ngram_join.link(spark, read_table(spark, data_dir, "documents"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four directions of greatest variance, scaled to variance 1."""
    return whitening.whiten(spark, read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document whose three-word shingles nearly equal others', and whether it is the one to keep."""
    return path_join.link(spark, read_table(spark, data_dir, "documents"))


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the documents with the frequent word that it is probably a misspelling of."""
    return spelling.variants(spark, read_table(spark, data_dir, "documents"))
