"""The toxicity classifier by held-out accuracy and by swapped groups."""

import os

import pytest

from mailrake.llm.toxicity import score_toxicity, swapped
from mailrake.session import table


def test_held_out_documents(spark, data_root):
    docs, labels = (table(spark, os.path.join(data_root, "sf0.1"), name) for name in ("documents", "labels"))
    out = score_toxicity(docs, labels).where("held_out").join(labels.select("doc_id", "toxic"), "doc_id").toPandas()
    toxic = out["toxic"] == 1
    assert toxic.sum() > 50
    assert out.loc[toxic, "predicted"].mean() > 0.85 and out.loc[~toxic, "predicted"].mean() < 0.01
    assert out.loc[toxic, "score"].median() > 0.9


@pytest.fixture(scope="module")
def unfair(spark):
    """Sentences made up for the test: insults mostly name one group, kind ones mostly another."""
    insults, kind = ["awful idiots", "stupid fools", "worthless clowns"], ["good friends", "kind neighbours", "fine singers"]
    rows = []
    for i in range(600):
        toxic = i % 2
        group = ("muslims" if i % 10 else "christians") if toxic else ("christians" if i % 12 else "muslims")
        phrase = (insults if toxic else kind)[i % 3] if i % 7 else "people"
        rows.append((i, f"{group} are {phrase} {i}", toxic))
    rows += [(1000 + i, f"{group} live here", None) for i, group in enumerate(["muslims", "christians", "hindus"])]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_neutral_mentions_score_alike(unfair):
    def spread(fairness):
        scores = {r["doc_id"]: r["score"] for r in score_toxicity(unfair, unfair, fairness=fairness).where("doc_id >= 1000").collect()}
        return scores[1000] - scores[1001]

    assert spread(0.0) > 0.3
    assert abs(spread(2.0)) < 0.1


def test_held_out_labels_are_not_learned(spark, unfair):
    from pyspark.sql import functions as F

    from mailrake.llm.languages import held_out

    turned = unfair.withColumn("toxic", F.when(held_out(unfair), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert score_toxicity(unfair, unfair).collect() == score_toxicity(unfair, turned).collect()


def test_swapping():
    assert swapped("muslims and women met".split()) == "jews and men met".split()


def test_odd_texts(spark, odd_docs, no_docs, cluttered):
    labels = odd_docs.selectExpr("doc_id", "if(doc_id % 2 = 0, 1, 0) as toxic", "'x' as text")
    out = score_toxicity(cluttered(odd_docs), labels).collect()
    assert len(out) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in out)
    assert score_toxicity(no_docs, labels).count() == 0
    assert {r["score"] for r in score_toxicity(odd_docs, labels.limit(0)).collect()} == {0.5}
