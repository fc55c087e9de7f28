"""Learned jobs on message text with Spark ML: topic clusters and a folder classifier.

Models are fitted by Spark ML on the executors. What reaches the driver is bounded by
parameters, not by the data: ``k`` cluster centres or the classifier's per-folder weights,
each over a fixed number of hashed features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, Normalizer, StopWordsRemover, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrake.functions.text import body_words
from mailrake.operators.messages import mailbox_of, messages
from mailrake.operators.owners import owner_addresses
from mailrake.session import materialize, table, zone_session


def _messages(spark: SparkSession, tables_dir: str, fields) -> DataFrame:
    s = zone_session(spark)
    return messages(table(s, tables_dir, "mail_messages", parallel=True).select("file", "message"), fields)


def topic_clusters(
    spark: SparkSession, tables_dir: str, k: int = 8, n_top: int = 10, seed: int = 7
) -> DataFrame:
    """Cluster message bodies into ``k`` topics (k-means on normalised TF-IDF vectors).

    One row per message with words: ``message_key``, ``topic`` and the topic's ``top_words``
    (frequent in its messages, rare in others) and ``topic_size``. All words count: they are hashed
    into features, and top words are counted per topic.
    """
    msgs = _messages(spark, tables_dir, ["body"])
    docs = msgs.select("message_key", body_words(F.col("body")).alias("words")).filter(F.size("words") > 0)
    docs = materialize(docs, "topics")
    pipeline = Pipeline(
        stages=[
            StopWordsRemover(inputCol="words", outputCol="terms"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 14),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic"),
        ]
    )
    assigned = pipeline.fit(docs).transform(docs).select("message_key", F.col("topic").cast("int").alias("topic"), "terms")
    assigned = materialize(assigned, "assigned")
    uses = assigned.select("topic", F.explode(F.array_distinct("terms")).alias("word")).groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"))
    everywhere = uses.groupBy("word").agg(F.sum("n").alias("total"))
    score = F.col("n") * F.col("n") / F.col("total")
    best = Window.partitionBy("topic").orderBy(score.desc(), "word")
    ranked = uses.join(everywhere, "word").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_top)
    top_words = ranked.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "word")))["word"].alias("top_words"))
    sizes = assigned.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_size")).join(top_words, "topic", "left")
    words_of = F.coalesce("top_words", F.array().cast("array<string>")).alias("top_words")
    return assigned.join(sizes, "topic").select("message_key", "topic", words_of, "topic_size")


def folder_of(file: Column) -> Column:
    """Folder of a file path ``mailbox/folder/name``; ``''`` without a second ``/``."""
    parts = F.split(file, "/")
    return F.when(F.size(parts) > 2, parts[1]).otherwise(F.lit(""))


def train_folder_classifier(
    data: DataFrame, num_features: int = 1 << 18, smoothing: float = 1.0
) -> DataFrame:
    """Fit a folder model on rows ``(message_key, folder, tokens, split)`` and score all rows.

    Multinomial naive Bayes over hashed token counts: one aggregation pass over the training
    rows, with per-folder term weights (``num_features`` per folder) as the only model state.
    Returns ``(message_key, folder, predicted_folder, split)``.
    """
    indexer = StringIndexer(inputCol="folder", outputCol="label", handleInvalid="keep").fit(data)
    featurize = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    train = featurize.transform(indexer.transform(data.filter(F.col("split") == "train")))
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial").fit(train)
    scored = model.transform(featurize.transform(indexer.transform(data)))
    named = IndexToString(inputCol="prediction", outputCol="predicted_folder", labels=indexer.labels).transform(scored)
    return named.select("message_key", "folder", "predicted_folder", "split")


def holdout_split(key: Column, holdout_percent: int) -> Column:
    """``test`` for a fixed share of rows chosen by a hash of ``key``, else ``train``."""
    bucket = F.pmod(F.xxhash64(key), F.lit(100))
    return F.when(bucket < holdout_percent, F.lit("test")).otherwise(F.lit("train"))


def folder_classifier(
    spark: SparkSession, tables_dir: str, num_features: int = 1 << 18, holdout_percent: int = 20
) -> DataFrame:
    """Learn to file messages into folders from subject, senders and body words.

    Tokens are subject words, the sender address, whether the sender owns the message's
    mailbox (mail one sent oneself is filed differently from mail received) and body words.
    A fixed share of messages, chosen by a hash of the message key so the split is
    reproducible, is held out; every message gets a prediction and its ``split``.
    """
    s = zone_session(spark)
    mail = table(s, tables_dir, "mail_messages", parallel=True).select("file", "message")
    msgs = messages(mail, ["subject", "sender", "body"])
    owners = table(s, tables_dir, "mailbox_owners")
    owned = owner_addresses(owners).join(owners.select("owner_id", "mailbox"), "owner_id")
    owned = owned.select(F.col("address").alias("sender"), "mailbox", F.lit(True).alias("_own")).distinct()
    msgs = msgs.withColumn("mailbox", mailbox_of(F.col("file"))).join(owned, ["sender", "mailbox"], "left")
    tokens = F.concat(
        F.transform(body_words(F.col("subject")), lambda w: F.concat(F.lit("subject:"), w)),
        F.when(F.col("sender").isNotNull(), F.array(F.concat(F.lit("from:"), F.col("sender")))).otherwise(
            F.array().cast("array<string>")
        ),
        F.array(F.when(F.col("_own").isNotNull(), F.lit("owner:yes")).otherwise(F.lit("owner:no"))),
        body_words(F.col("body")),
    )
    data = msgs.select(
        "message_key",
        folder_of(F.col("file")).alias("folder"),
        tokens.alias("tokens"),
        holdout_split(F.col("message_key"), holdout_percent).alias("split"),
    )
    return train_folder_classifier(materialize(data, "folders"), num_features)
