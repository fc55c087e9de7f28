"""The corpus pipeline, stage by stage."""

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES


def test_stages(spark, docs, data_root):
    columns, before = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, data_root)
        assert docs.columns == columns, name
        rows = docs.collect()
        after = {r["doc_id"] for r in rows}
        assert after <= before
        if name == "line dedup":
            assert after == before
        if name != "source mix":
            assert len(after) == len(rows)
        docs, before = spark.createDataFrame(rows, docs.schema), after
    packed = STAGES[-1][1](spark, docs, data_root).collect()
    pieces = Counter(r["doc_id"] for r in packed if r["piece"] == 0)
    assert pieces == Counter(r["doc_id"] for r in rows)


def test_rows_without_languages_ids_or_differences(spark, data_root):
    stages = dict(STAGES)
    words = " ".join(f"word{i}" for i in range(40))
    rows = [(i, f"{words} number {i * 7919}. " * 2 + f"own{i} " * i, None, "a", None) for i in range(20)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, lang string, source string, n_chars long").withColumn("key", F.lit("x"))
    assert stages["language ID"](spark, docs, data_root).count() == 40
    once = stages["near duplicates"](spark, docs, data_root)
    assert once.columns == docs.columns and once.count() == once.select("doc_id").distinct().count()
    no_ids = docs.limit(15).withColumn("doc_id", F.lit(None).cast("long"))
    assert stages["near duplicates"](spark, no_ids, data_root).count() == 15
    assert stages["source mix"](spark, no_ids, data_root).count() > 0


def test_languages_are_predicted_once(spark, odd_docs, data_root):
    kept = dict(STAGES)["language ID"](spark, odd_docs, data_root)
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
