"""Corpus jobs over the ``documents`` table, each ``fn(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.llm import fingerprints, languages, licences, line_dedup, mixing, packing, quality_model, quality_rules, ranked_documents, similar_documents, token_files, toxicity
from mailrake.session import scratch_path, table


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the labelled ones."""
    return languages.predict_languages(table(spark, tables_dir, "documents"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of each document by the threshold table."""
    return quality_rules.judge_quality(table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and where."""
    return licences.scan_licences(table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words, directly or over others."""
    return similar_documents.similar_documents(table(spark, tables_dir, "documents"), k=3, percent=90)


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses as repeats of other documents' lines, and a digest of the rest."""
    rest = line_dedup.drop_shared_lines(table(spark, tables_dir, "documents"))
    return rest.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix with set source shares takes each document."""
    return mixing.mix_sources(table(spark, tables_dir, "documents")).drop("copies")


def token_data_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids as a data set in the new folder ``out_dir`` and digest what it reads back."""
    path = out_dir or scratch_path(spark, "tokens")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of each document: 0 poor, 1 well written but toxic, 2 good."""
    labels = table(spark, tables_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return quality_model.grade_documents(table(spark, tables_dir, "documents"), labels.select("doc_id", grade.alias("grade")), grades=3)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and how near a half-replaced version and the next document are."""
    return fingerprints.compare_with_edited(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from four fifths of the labelled ones."""
    return toxicity.score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=10)
