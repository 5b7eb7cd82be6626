"""Prepare a corpus for training: from raw documents to token ids, in five stages.

Each stage takes the session, the documents and the data folder, and returns what goes
on. Between stages the documents are written and read again. All stages but the last keep
the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm import jobs, language_id, mixing, ngram_join, piece_codec, secret_scan
from tipoff.llm.sampling import bounded_sample, sample_by_group, unused
from tipoff.session import stage
from tipoff.sources.tables import read_table


#: Bytes of texts that go to Python at once. Spark's default counts rows only, and 10,000 texts can be large.
BATCH_BYTES = 4 << 20
#: Columns that the stages read or change.
USED = ("doc_id", "text", "lang", "source", "n_chars")


def set_aside(docs: DataFrame) -> DataFrame:
    """The documents with all further columns in one, so that no name clashes with those that a stage adds."""
    others = [c for c in docs.columns if c not in USED]
    return docs.select(*(c for c in docs.columns if c in USED), F.struct(F.lit(0), *(F.col(f"`{c}`") for c in others)).alias("others"))


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that the documents had before ``set_aside``."""
    return docs.select(*(c if c in USED else F.col("others").getField(c).alias(c) for c in columns))


def limit_batches(spark: SparkSession) -> None:
    """From now on, batches of this session for Python are of BATCH_BYTES, unless it has a limit of its own."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language: those without letters, or unlike all texts of known language."""
    limit_batches(spark)
    model = language_id.train(sample_by_group(docs.select("doc_id", "text", "lang"), "lang", ["doc_id", "text"], jobs.LANGUAGE_SAMPLE))
    found = language_id.identify(spark, set_aside(docs), model, text=F.col("text"), declared=F.col("lang"), host=F.col("source"))
    return restored(found.where(F.col("lid_language") != language_id.UNKNOWN), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, or one without id if none has any.

    Each row is judged by itself, also where several have the same id. Of rows that are equal in id and text, one stays.
    """
    limit_batches(spark)
    row = F.xxhash64("doc_id", "text")
    groups = ngram_join.link(spark, docs.select(row.alias("row"), "text"), "row").groupBy("row").agg(F.first("component_id").alias("group"), F.count("*").alias("times"))
    named = stage(groups.join(docs.select(row.alias("row"), "doc_id").distinct(), "row"), spark, "document-groups")
    first = named.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    named = named.join(first, "group").select("row", "times", (F.col("row") == F.col("first.row")).alias("stays"))
    only = lambda rows, how: docs.join(rows.select(F.col("row").alias(unused(docs, "row"))), row == F.col(unused(docs, "row")), how)
    once = only(named.where("not stays or times > 1"), "left_anti")
    return once.union(only(named.where("stays and times > 1"), "left_semi").dropDuplicates(["doc_id", "text"]))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blank out secrets, and bring the length in characters up to date."""
    limit_batches(spark)
    model = secret_scan.train(secret_scan.labelled_identifiers(bounded_sample(docs.select("doc_id", "text"), "doc_id", jobs.SECRET_SAMPLE)))
    clean = secret_scan.redact(docs, model)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of documents, some more than once, in shuffled shards."""
    limit_batches(spark)
    return restored(mixing.shuffled_copies(mixing.mix(spark, set_aside(docs))), docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with its length in tokens."""
    limit_batches(spark)
    model = piece_codec.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))
    encoded = docs.withColumn("pieces", piece_codec.encode("text", model))
    return encoded.select("doc_id", "lang", "source", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", distinct_documents),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", mixed_sources),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), spark, name.replace(" ", "-"))
    return docs
