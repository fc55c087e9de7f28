"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, written as Parquet, and all but the last
return the columns of ``documents``. Texts may be NULL or empty and columns may be added; an empty table stays empty:

1. language ID drops texts whose language cannot be told and fills in missing languages,
2. line dedup takes out lines that other documents have too,
3. the near-duplicate join keeps one document of each group of near copies,
4. mixing takes each document as often as its source's share asks, which may be not at all,
5. packing gives every piece of every document its place in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.llm.languages import UNKNOWN, fit_languages, identify
from mailrake.llm.line_dedup import drop_shared_lines
from mailrake.llm.mixing import mix_sources
from mailrake.llm.packing import pack_documents
from mailrake.llm.similar_documents import similar_documents
from mailrake.operators.filters import keep_rows
from mailrake.session import materialize, table

LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told with some certainty; NULL languages are filled in.

    If no document has a language there is nothing to learn from, and all stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("doc"), identify(docs, model).alias("found"))
    sure = keep_rows(found, (F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    language = F.coalesce("doc.lang", "found.lang_pred")
    return sure.select(F.col("doc").withField("lang", language).alias("doc")).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id has too."""
    rest = drop_shared_lines(docs)
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", F.char_length("text").cast("long"))
    return rest.select(doc.alias("doc")).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80% of its runs of five words.

    Of rows that repeat an id and text, one stays. Documents without an id are left alone.
    """
    copies = similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each time that the mix takes a document. Documents without an id go by their text."""
    key = F.coalesce("doc_id", F.xxhash64("text", "source"))
    copies = mix_sources(docs.withColumn("doc_id", key)).where("copies > 0").select(F.col("doc_id").alias("key"), "copies")
    taken = docs.select(key.alias("key"), F.struct("*").alias("doc")).join(copies, "key")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each piece of a document, with its sequence and place there."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline")
    return docs
