"""Cluster error messages by text alone, so that errors without a code can be triaged."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.reports.errors import error_texts
from runwatch.storage.scratch import snapshot_with_metrics

NUM_HASH_FEATURES = 2048
MAX_PREFIX_WORDS = 4


def cluster_signatures(
    history: DataFrame, max_clusters: int = 40, seed: int = 1
) -> DataFrame:
    """Return each error signature with its row count and one of at most ``max_clusters`` k-means clusters."""
    signatures = (
        error_texts(history)
        .groupBy("signature")
        .agg(F.count("*").alias("failed_rows"))
        .withColumn("terms", _extract_terms(F.col("signature")))
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="present",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    normalizer = Normalizer(inputCol="present", outputCol="features")
    vectors, metrics = snapshot_with_metrics(
        normalizer.transform(hashing_tf.transform(signatures)).drop("terms", "present"),
        different=F.count_distinct(F.xxhash64("features")),
    )
    if metrics["different"] < 2:
        return vectors.select("signature", "failed_rows", F.lit(0).alias("cluster_id"))
    # Spark's k-means fails if initialization finds fewer than k centroids, so use extra init steps.
    kmeans = KMeans(
        k=min(max_clusters, metrics["different"]),
        initSteps=4,
        maxIter=10,
        seed=seed,
        weightCol="failed_rows",
        predictionCol="cluster_id",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def _extract_terms(signature: Column) -> Column:
    """Extract the plain words of a signature, plus its prefix n-grams, which indicate the error type.

    Object names are excluded and terms are deduplicated, so a long stack trace cannot dominate the features.
    """
    word_pattern = r"(?<![\w.])[A-Za-z]?[a-z]++(?!\w|\.\w)"
    words = F.array_distinct(F.regexp_extract_all(signature, F.lit(word_pattern), 0))
    prefixes = [
        F.concat(F.lit("^"), F.array_join(F.slice(words, 1, length), " "))
        for length in range(1, MAX_PREFIX_WORDS + 1)
    ]
    return F.concat(words, F.array(*prefixes))
