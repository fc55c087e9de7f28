import os

import pytest

from mailrake.session import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Texts made up for the tests: empty, blank, very long, repeated, marked and tied ones.
ODD_TEXTS = [
    None,
    "",
    "\n",
    " \t ",
    "one",
    "MIT License",
    "mit license mit LICENSE the GNU General Public License, apache-license",
    "Shared line of text\nown line of the seventh\n  shared LINE of text \t\n\nShared line of text",
    "shared line of text",
    "\x1cÄÖ ä b\x85c shared line of text\r\nx",
    "a b c d e f g h i a b c d e f g h i a b",
    "word " * 5000,
    "".join(f"w{i * i % 977} " for i in range(30000)),
    "x" * 200000,
    "日本語の文章 テスト 日本語の文章",
    "### $$$ a|b <c> & d* # e% f",
    "the quick brown fox jumps over the lazy dog and runs to the river " * 2 + "with words of its own for a while",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i * 3, text, [None, "en", "de"][i % 3], ["b", None, "a"][i % 3], None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def sample_docs(spark, data_root):
    return table(spark, os.path.join(data_root, "odd"), "documents")


@pytest.fixture(params=["odd_docs", "sample_docs", "no_docs"])
def docs(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def cluttered():
    """Adds columns whose names the operators might use themselves."""

    def add(df):
        for name in ("words", "key", "doc", "drop", "hash", "size", "n", "start", "bucket", "piece", "label", "length"):
            df = df.withColumn(name, df["doc_id"].cast("string"))
        return df

    return add


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}
