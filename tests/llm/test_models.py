"""Language identification and the quality classifier by held-out accuracy."""

import os

import pytest
from pyspark.sql import functions as F

from mailrake.llm.languages import predict_languages
from mailrake.llm.quality_model import grade_documents
from mailrake.session import table
from tests.llm.conftest import by_id


def test_languages_of_held_out_documents(spark, data_root):
    docs = table(spark, os.path.join(data_root, "sf0.01"), "documents")
    out = predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    right = out["lang_pred"] == out["lang"]
    assert len(out) > 100 and right.mean() > 0.97
    assert abs(out["score"].mean() - right.mean()) < 0.1


def test_languages_of_odd_texts(odd_docs, no_docs, cluttered):
    out = by_id(predict_languages(cluttered(odd_docs)))
    assert len(out) == odd_docs.count()
    assert [out[i]["lang_pred"] for i in (0, 3, 6, 9)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in out.values())
    assert predict_languages(no_docs).count() == 0
    assert {r["lang_pred"] for r in predict_languages(odd_docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_numbers_are_no_letters(spark, odd_docs):
    numbers = spark.createDataFrame([(900 + i, text) for i, text in enumerate(["½ ²", "12 ①", "Ⅷ", "_"])], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text", "lang").unionByName(numbers, allowMissingColumns=True)
    assert {r["lang_pred"] for r in predict_languages(docs).where("doc_id >= 900").collect()} == {"und"}


def test_held_out_languages_are_not_learned(spark):
    rows = [(i, f"text number {i}", "en") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    secret = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    out = predict_languages(docs.withColumn("lang", F.when(secret, "xx").otherwise(F.col("lang"))))
    assert {r["lang_pred"] for r in out.collect()} == {"en"}


@pytest.fixture(scope="module")
def ratings(spark, data_root):
    labels = table(spark, os.path.join(data_root, "sf0.1"), "labels")
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))


def test_grades_of_unseen_documents(spark, data_root, ratings):
    docs = table(spark, os.path.join(data_root, "sf0.1"), "documents")
    out = grade_documents(docs, ratings.where("doc_id % 4 != 0"), 3).join(ratings.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert len(out) > 500
    kept = out.groupby("grade")["kept"].mean()
    assert kept[2] > 0.97 and kept[0] < 0.06
    middle = out[out["grade"] == 1].merge(docs.select("doc_id", "lang").toPandas(), on="doc_id").groupby("lang")["kept"]
    assert middle.size().sum() > 80 and set(middle.size().index) >= {"de", "en", "es", "fr"}
    assert (middle.mean() < 0.2).all()
    means = out.groupby("grade")["expected_grade"].mean()
    assert means[0] < means[1] < means[2]


def test_grades_of_odd_texts(spark, odd_docs, no_docs, cluttered, ratings):
    assert grade_documents(cluttered(odd_docs), ratings, 3).count() == odd_docs.count()
    assert grade_documents(no_docs, ratings, 3).count() == 0
    assert grade_documents(odd_docs, ratings.limit(0), 3).count() == odd_docs.count()
