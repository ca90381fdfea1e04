"""Predict the owning team of tasks that are missing or ambiguous in the ownership mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.config import Teams
from runwatch.functions.text import normalize_name
from runwatch.learning.classifier import with_class_probabilities
from runwatch.operators.joins import lookup_join
from runwatch.storage.scratch import snapshot

# Each leading word position in a task name is its own feature kind; later words share the last kind.
NUM_WORD_FEATURES = 5
FEATURE_KINDS = [*(f"word{i}" for i in range(NUM_WORD_FEATURES)), "schema", "link"]
NUM_FOLDS = 5


def suggest_owners(
    definitions: DataFrame,
    owner_mapping: DataFrame,
    is_holdout: Column,
    teams: Teams = Teams(),
) -> DataFrame:
    """Return a ``suggested_team`` and its probability for every task outside the training set.

    The training set is the tasks mapped to exactly one team (their ``known_team``), excluding those
    reserved for evaluation by ``is_holdout``. The categorical features are the words of the task
    name, the schema, and dependency links. Each is target-encoded from the teams of the training
    tasks that share its value, and a logistic regression learns the weights of each feature kind.
    The encoding uses joins, so there is no limit on feature cardinality.
    """
    known_teams = (
        owner_mapping.filter(F.col("c3").isin(teams.names))
        .groupBy(normalize_name("c1").alias("name"))
        .agg(F.when(F.min("c3") == F.max("c3"), F.min("c3")).alias("known_team"))
    )
    label = F.when(
        ~is_holdout, F.array_position(F.lit(teams.names), F.col("known_team")) - 1
    )
    tasks = lookup_join(definitions, known_teams, ["name"], "left").withColumn(
        "label", label
    )

    encoded_df = snapshot(
        _target_encode_features(_extract_features(tasks), len(teams.names))
    )
    feature_cols = [name for name in encoded_df.columns if name.startswith("vote_")]
    train_df = encoded_df.filter(F.isnotnull("label")).withColumn("weight", F.lit(1))
    predictions = with_class_probabilities(
        encoded_df.filter(F.isnull("label")), train_df, feature_cols, len(teams.names)
    )
    confidence = F.array_max("probabilities")
    best_position = F.array_position("probabilities", confidence).cast("int")
    return predictions.select(
        "task_id",
        "known_team",
        F.element_at(F.lit(teams.names), best_position).alias("suggested_team"),
        confidence.alias("confidence"),
    )


def _extract_features(tasks: DataFrame) -> DataFrame:
    def make_feature(kind: Column, value: Column) -> Column:
        return F.struct(kind.alias("kind"), value.alias("clue"))

    words = F.transform(
        F.split(F.upper("name"), "_"),
        lambda word, i: make_feature(
            F.concat(F.lit("word"), F.least(i, F.lit(NUM_WORD_FEATURES - 1))), word
        ),
    )
    schema = make_feature(
        F.lit("schema"), F.concat_ws(".", "database_name", "schema_name")
    )
    linked_ids = F.array_union(
        F.array("task_id"), F.array_compact(F.coalesce("predecessors", F.array()))
    )
    links = F.transform(
        linked_ids, lambda task_id: make_feature(F.lit("link"), task_id)
    )
    return tasks.select(
        "task_id",
        "known_team",
        "label",
        F.inline(F.concat(words, F.array(schema), links)),
    )


def _target_encode_features(features_df: DataFrame, num_teams: int) -> DataFrame:
    """Target-encode each task's features into one column per feature kind and team.

    Each value is the mean smoothed difference between the team's label share and a uniform share.
    Training tasks use only out-of-fold labels to prevent target leakage.
    """
    label = F.col("label")
    team_indices = range(num_teams)
    folds_df = features_df.withColumn(
        "fold",
        F.when(label.isNotNull(), F.pmod(F.xxhash64("task_id"), F.lit(NUM_FOLDS))),
    )

    def sum_out_of_fold(count: Column) -> Column:
        return F.sum(count).over(Window.partitionBy("kind", "clue")) - count

    oof_count = sum_out_of_fold(F.count(label))
    encodings = folds_df.groupBy("kind", "clue", "fold").agg(
        *[
            (
                (sum_out_of_fold(F.count_if(label == i)) - oof_count / num_teams)
                / (oof_count + 1)
            ).alias(f"for_{i}")
            for i in team_indices
        ]
    )
    mean_encodings = [
        F.expr(f"coalesce(avg(for_{i}) FILTER (WHERE kind = '{kind}'), 0)").alias(
            f"vote_{kind}_{i}"
        )
        for kind in FEATURE_KINDS
        for i in team_indices
    ]
    encoded_df = lookup_join(folds_df, encodings, ["kind", "clue", "fold"])
    return encoded_df.groupBy("task_id", "known_team", "label").agg(*mean_encodings)
