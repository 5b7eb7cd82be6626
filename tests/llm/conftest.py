import os

import pytest

#: Rows that every job on texts must get through: nulls, nothing, white space, repeats, and a very long text.
ODD = [
    (1, "The cat sat on the mat and the dog ran to it"),
    (2, None),
    (3, ""),
    (4, " \t\n "),
    (5, "The cat sat on the mat and the dog ran to it"),
    (6, "é日本 🎉  x"),
    (7, "word " * 30_000),
    (8, "one two"),
    (None, "a row without an id and with some words in it"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents with an extra column whose name clashes with columns that jobs add."""
    rows = [(i, t, "en", None if i == 5 else "s", len(t or ""), "x") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n string").repartition(3)


@pytest.fixture(scope="session")
def nothing(odd):
    return odd.where("false")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")
