"""Logistic regression over a small set of numeric feature columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.storage.scratch import snapshot_with_metrics


def with_class_probabilities(
    df: DataFrame, labeled_df: DataFrame, feature_cols: Sequence[str], classes: int
) -> DataFrame:
    """Add per-class ``probabilities`` from a model fit on ``labeled_df`` using its ``label`` and ``weight``.

    Labels are zero-based. If the training data has fewer than two classes, no model is fit and
    every row gets the smoothed class priors.
    """
    feature_vector = array_to_vector(
        F.array(*feature_cols).cast("array<double>")
    ).alias("features")
    label, weight = F.col("label"), F.col("weight")
    train_df, metrics = snapshot_with_metrics(
        labeled_df.filter(weight > 0).select(feature_vector, label, weight),
        **{
            f"class_{i}": F.zeroifnull(F.sum(F.when(label == i, weight)))
            for i in range(classes)
        },
    )
    class_weights = [metrics[f"class_{i}"] for i in range(classes)]
    if sum(class_weight > 0 for class_weight in class_weights) < 2:
        priors = [
            (class_weight + 1) / (sum(class_weights) + classes)
            for class_weight in class_weights
        ]
        return df.withColumn("probabilities", F.lit(priors))

    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=0.002, maxIter=12
    )
    model = estimator.fit(train_df)
    coefficients = model.coefficientMatrix.toArray().tolist()
    intercepts = model.interceptVector.toArray().tolist()
    logits = [
        sum(
            (F.col(name) * coef for name, coef in zip(feature_cols, class_coefs)),
            F.lit(intercept),
        )
        for class_coefs, intercept in zip(coefficients, intercepts)
    ]
    # The model omits classes above the highest training label, so give them zero probability.
    logits += [F.lit(-math.inf)] * (classes - len(logits))
    return _softmax(
        df.withColumn("probabilities", F.array(*logits)), "probabilities", classes
    )


def _softmax(df: DataFrame, column: str, length: int) -> DataFrame:
    elements = [F.col(column)[i] for i in range(length)]
    exp_logits = F.array(*[F.exp(logit - F.array_max(column)) for logit in elements])
    probabilities = F.array(*[exp_logit / sum(elements) for exp_logit in elements])
    return df.withColumn(column, exp_logits).withColumn(column, probabilities)
