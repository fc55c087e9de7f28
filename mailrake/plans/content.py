"""Body and subject content: search, words, mentioned addresses, redaction, near copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.functions.text import MENTION, PHONE, body_words, let
from mailrake.operators.messages import FIELDS, messages
from mailrake.operators.quotes import quotes
from mailrake.operators.relevance import score_relevance
from mailrake.operators.similarity import near_duplicates
from mailrake.session import table, zone_session


def _messages(spark: SparkSession, tables_dir: str, fields=(), values=None) -> DataFrame:
    s = zone_session(spark)
    return messages(table(s, tables_dir, "mail_messages", parallel=True).select("file", "message"), fields, values=values)


def subject_search(spark: SparkSession, tables_dir: str, term: str = "contract") -> DataFrame:
    """Messages mentioning ``term`` as a whole word, case-insensitively, in subject or body."""
    t = term.lower()
    n_body = F.size(F.filter(body_words(FIELDS["body"]()), lambda w: w == F.lit(t))).cast("long")
    found = _messages(spark, tables_dir, ["subject"], {"n_body": n_body})
    found = found.withColumn("in_subject", F.array_contains(body_words(F.col("subject")), t))
    return found.select("message_key", "in_subject", (F.col("n_body") > 0).alias("in_body"), "n_body").filter(
        F.col("in_subject") | F.col("in_body")
    )


def ranked_search(spark: SparkSession, tables_dir: str, query: str = "gas contract approval") -> DataFrame:
    """How relevant each message is to the words of ``query``, by subject and body; messages with none are left out."""
    terms = _query_terms(spark, query)
    found = F.concat(*(F.coalesce(body_words(FIELDS[name]()), F.array().cast("array<string>")) for name in ("subject", "body")))

    def counted(words: Column) -> Column:
        return F.array(F.size(words), *[_occurrences(words, term) for term in terms])

    return score_relevance(_messages(spark, tables_dir, values={"counts": let(found, counted)}), "message_key", terms)


def _occurrences(words: Column, term: str) -> Column:
    return F.size(F.filter(words, lambda word: word == term))


def _query_terms(spark: SparkSession, query: str) -> list[str]:
    """The distinct words of a query, split as the words of bodies are."""
    return sorted(set(spark.createDataFrame([(query,)], "query string").select(body_words(F.col("query"))).first()[0]))


def quoted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier messages that bodies quote or forward, one row each, with their header lines and text."""
    found = _messages(spark, tables_dir, values={"quotes": quotes(FIELDS["body"]())})
    return found.select("message_key", F.posexplode("quotes").alias("pos", "quote")).select(
        "message_key", (F.col("pos") + 1).alias("quote_no"), "quote.*"
    )


def body_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every body word with its occurrences and the number of messages using it.

    One aggregation: each message contributes (word, 1, 0) per occurrence and (word, 0, 1)
    per distinct word, pre-combined map-side.
    """
    msgs = _messages(spark, tables_dir, ["body"]).select(body_words(F.col("body")).alias("w"))
    occ = msgs.select(F.explode("w").alias("word"), F.lit(1).alias("o"), F.lit(0).alias("m"))
    per_msg = msgs.select(F.explode(F.array_distinct("w")).alias("word"), F.lit(0).alias("o"), F.lit(1).alias("m"))
    return occ.union(per_msg).groupBy("word").agg(
        F.sum("o").cast("long").alias("n_occurrences"), F.sum("m").cast("long").alias("n_messages")
    )


def body_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses mentioned inside bodies, with mentions per message."""
    mentions = F.regexp_extract_all(FIELDS["body"](), F.lit(MENTION), 0)
    found = _messages(spark, tables_dir, values={"mentions": mentions}).select("message_key", F.explode("mentions").alias("a"))
    return found.groupBy("message_key", F.lower("a").alias("address")).agg(F.count(F.lit(1)).alias("n_mentions"))


def redact_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies with mentioned addresses and phone numbers masked, and the number masked."""
    msgs = _messages(spark, tables_dir, ["body"]).filter(F.col("body").isNotNull())
    n_mail = F.size(F.regexp_extract_all("body", F.lit(MENTION), 0))
    masked = msgs.select("message_key", F.regexp_replace("body", MENTION, "[email]").alias("b1"), n_mail.alias("n1"))
    n_phone = F.size(F.regexp_extract_all("b1", F.lit(PHONE), 0))
    return masked.select(
        "message_key",
        F.regexp_replace("b1", PHONE, "[phone]").alias("body"),
        (F.col("n1") + n_phone).cast("long").alias("n_redacted"),
    )


def near_duplicate_bodies(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of different messages whose bodies are nearly the same (Jaccard of 5-word shingles)."""
    msgs = _messages(spark, tables_dir, ["body"])
    return near_duplicates(msgs, "message_key", "body", threshold=threshold)
