"""Cluster short texts into topics using spherical k-means.

Text messages are too short to mix topics, so each is assigned to the single most similar one.
K-means alone tends to split large topics and combine small ones, so it is fitted with twice the
requested number of clusters, and clusters with similar distinctive words are then merged.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlytics.functions.text import empty_if_null
from flowlytics.operators.versions import distinct_messages
from flowlytics.sinks.files import replace_parquet
from flowlytics.sources.tables import read_table
from flowlytics.storage import materialize, output_folder

# Assigned to texts that share no word with any other text, such as "?" or an empty string.
NO_TOPIC = -1

_CLUSTERS_PER_TOPIC = 2

# Clusters at or above this similarity are merged, even if that leaves fewer topics than requested.
_MERGE_SIMILARITY_THRESHOLD = 0.5


def assign_topics(
    texts: DataFrame, topics: int, num_features: int = 2**15, seed: int = 1
) -> DataFrame:
    """Add the distinct ``words`` and the ``topic`` of each ``text``, using up to ``topics`` topics.

    Words are hashed into ``num_features`` features and weighted by inverse document frequency.
    """
    words = F.regexp_extract_all(F.lower(empty_if_null("text")), F.lit(r"\p{L}{2,}"), 0)
    tokenized = materialize(texts.withColumn("words", F.array_distinct(words)))
    if tokenized.isEmpty():
        return tokenized.withColumn("topic", F.lit(NO_TOPIC))
    hashed = HashingTF(
        numFeatures=num_features, inputCol="words", outputCol="uses"
    ).transform(tokenized)
    idf_model = IDF(minDocFreq=2, inputCol="uses", outputCol="features").fit(hashed)
    tfidf = idf_model.transform(hashed).drop("uses")

    has_nonzero_vector = F.exists(
        F.unwrap_udt("features")["values"], lambda weight: weight > 0
    )
    clusterable = tfidf.where(has_nonzero_vector)
    if clusterable.isEmpty():
        # No feature distinguishes the texts, so all texts that contain words share one topic.
        return tokenized.withColumn(
            "topic", F.when(F.size("words") > 0, 0).otherwise(NO_TOPIC)
        )
    num_clusters = _CLUSTERS_PER_TOPIC * topics
    kmeans = KMeans(
        k=num_clusters, distanceMeasure="cosine", solver="row", tol=1e-3, seed=seed
    )
    model = kmeans.fit(clusterable)
    centroids = np.array(model.clusterCenters())
    cluster_topics = _merge_similar_clusters(
        centroids, np.array(model.summary.clusterSizes[: len(centroids)]), topics
    )
    assigned = model.transform(clusterable).withColumn(
        "topic", F.get(F.lit(cluster_topics), "prediction")
    )
    unassigned = tfidf.where(~has_nonzero_vector).withColumn("topic", F.lit(NO_TOPIC))
    return assigned.drop("prediction").unionByName(unassigned).drop("features")


def describe_topics(assigned: DataFrame, keywords: int) -> DataFrame:
    """Return each topic's ``messages`` count, ``share``, ``keywords`` and a typical ``example``.

    Keywords are frequent within the topic and rare outside it. The example is the text whose words
    best match the keywords.
    """
    occurrences = assigned.where(F.col("topic") != NO_TOPIC).withColumn(
        "word", F.explode("words")
    )
    exclusivity = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    rank_window = Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    topic_keywords = (
        occurrences.groupBy("topic", "word")
        .count()
        .withColumn("weight", F.col("count") * exclusivity)
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= keywords)
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "keywords"
            )
        )
    )
    match_score = F.try_divide(
        F.size(F.array_intersect("words", "keywords")) ** 2, F.size("words")
    )
    # Broadcast the small keyword lists; shuffling by topic would put each topic in a single task.
    summaries = (
        assigned.join(F.broadcast(topic_keywords), "topic", "left")
        .groupBy(
            "topic", empty_if_null(F.array_join("keywords", " ")).alias("keywords")
        )
        .agg(
            F.count("*").alias("messages"),
            F.max(F.struct(match_score, "text"))["text"].alias("example"),
        )
    )
    share = F.col("messages") / assigned.select(F.count("*")).scalar()
    return summaries.select(
        "topic", "messages", share.alias("share"), "keywords", "example"
    )


def inbox_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topics: int = 24,
    keywords: int = 8,
) -> DataFrame:
    """Discover the topics of the messages that contacts send unprompted.

    Overwrites ``inbox_topics.parquet`` with each message's topic and returns one summary row
    per topic.
    """
    inbox = read_table(spark, data_dir, "messages").where(F.col("folder") == "inbox")
    assigned = assign_topics(
        distinct_messages(inbox, "contact_uuid", "created_on", "text"), topics
    )
    stored = replace_parquet(
        assigned, f"{output_folder(spark, out_dir)}/inbox_topics.parquet"
    )
    return describe_topics(stored, keywords)


def _merge_similar_clusters(
    centroids: np.ndarray, sizes: np.ndarray, max_topics: int
) -> list[int]:
    """Merge clusters agglomeratively and return each cluster's topic, numbered by descending size.

    A cluster's profile is the amount by which its centroid exceeds the 1/3 quantile of all
    centroids, which removes filler words. The square root keeps the top word from dominating.
    Average linkage prevents a large topic from absorbing the others.
    """
    profiles = np.sqrt(np.maximum(centroids - np.quantile(centroids, 1 / 3, axis=0), 0))
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True) + 1e-12
    cosines = profiles @ profiles.T
    membership = np.diag(sizes + 1e-9)
    while len(membership) > 1:
        weights = membership / membership.sum(axis=1, keepdims=True)
        similarity = weights @ cosines @ weights.T - 2 * np.eye(len(membership))
        if (
            len(membership) <= max_topics
            and similarity.max() < _MERGE_SIMILARITY_THRESHOLD
        ):
            break
        i, j = np.unravel_index(similarity.argmax(), similarity.shape)
        membership[i] += membership[j]
        membership = np.delete(membership, j, axis=0)
    return (
        membership[np.argsort(-membership.sum(axis=1), kind="stable")]
        .argmax(axis=0)
        .tolist()
    )
