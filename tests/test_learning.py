"""Evaluate the models against simple baselines on held-out rows and check for data leakage.

The error messages in this module are synthetic.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from runwatch.functions.text import normalize_name
from runwatch.functions.times import DAY, HOUR
from runwatch.learning.error_clusters import cluster_signatures
from runwatch.learning.error_templates import WILDCARDS, mine_templates
from runwatch.learning.failure_risk import predict_failure_risk
from runwatch.learning.owners import suggest_owners
from runwatch.plans import learning
from runwatch.schemas import RUN_KEY, TASK
from runwatch.sources.tables import DataFolder
from tests.builders import DEFAULT_NOW, history, run
from tests.comparison import query_duckdb, records, values


def table(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows)


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / positives / (len(labels) - positives)


def test_risk_auc_exceeds_historical_failure_rate_baseline(spark, medium_folder):
    sql = f"""
        SELECT
            database_name, schema_name, name, scheduled_time,
            bool_or(is_error) AS failed,
            bool_or(is_error) FILTER (loaded_time < '{learning.RISK_CUTOFF}') AS failed_in_training
        FROM runs WHERE is_error OR is_success GROUP BY ALL"""
    runs = table(query_duckdb(medium_folder, sql))
    failure_rates = runs.groupby(TASK)["failed_in_training"].agg(
        lambda labels: labels.sum() / (labels.count() + 1)
    )
    holdout_runs = runs[runs["scheduled_time"] >= learning.RISK_CUTOFF][
        [*RUN_KEY, "failed"]
    ]

    risks = table(records(learning.run_failure_risk(spark, medium_folder)))
    scored = holdout_runs.merge(risks).join(
        failure_rates.rename("past_rate").astype(float), on=TASK
    )
    assert (
        len(scored) == len(risks) == len(holdout_runs)
        and scored["risk"].between(0, 1).all()
    )
    baseline_auc = compute_auc(scored["failed"], scored["past_rate"])
    assert compute_auc(scored["failed"], scored["risk"]) > baseline_auc


def test_risk_does_not_leak_future_outcomes(spark, small_folder):
    history_df = DataFolder(spark, small_folder).history
    as_of = learning.RISK_CUTOFF + 5 * DAY + DAY / 3
    is_future = (F.col("loaded_time") >= as_of) | (F.col("scheduled_time") >= as_of)
    perturbed_df = history_df.withColumn(
        "state",
        F.when(is_future & (F.col("state") == "SUCCEEDED"), "FAILED").otherwise(
            F.col("state")
        ),
    )
    before, after = (
        values(
            predict_failure_risk(df, learning.RISK_CUTOFF).where(
                F.col("scheduled_time") <= as_of
            ),
            *RUN_KEY,
            "risk",
        )
        for df in (history_df, perturbed_df)
    )
    assert before and [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before]
    )


def test_risk_ignores_rows_loaded_after_scheduled_time(spark):
    states = ["FAILED", "FAILED", "SUCCEEDED", "SUCCEEDED", "SUCCEEDED"] * 6
    on_time = [
        run(state=state, at=DEFAULT_NOW - (age + 3) * DAY)
        for age, state in enumerate(states)
    ]
    late = [
        run(
            state="SUCCEEDED",
            at=DEFAULT_NOW - age * DAY + HOUR,
            loaded_time=DEFAULT_NOW + 5 * DAY,
        )
        for age in (1, 3, 8)
    ]
    before, after = (
        values(
            predict_failure_risk(history(spark, [*rows, run()]), DEFAULT_NOW - HOUR),
            "risk",
        )
        for rows in (on_time, on_time + late)
    )
    assert len(before) == 1 and after == pytest.approx(before)


def test_risk_with_no_failures_in_training_data(spark):
    rows = [
        run(state="SUCCEEDED", at=DEFAULT_NOW - days * DAY) for days in range(-1, 9)
    ]
    assert values(
        predict_failure_risk(history(spark, rows), DEFAULT_NOW - DAY / 2), "risk"
    ) == [0.1, 0.1]


def test_owner_suggestion_accuracy_meets_name_token_baseline(spark, medium_folder):
    sql = """
        SELECT task_id, split_part(name, '_', 2) AS word, if(min(c3) = max(c3), min(c3), NULL) AS known_team
        FROM task_definitions LEFT JOIN (FROM mapping WHERE c3 IN ('logistics', 'planning')) USING (name)
        GROUP BY ALL"""
    tasks = table(query_duckdb(medium_folder, sql))
    is_training = tasks["known_team"].notna() & ~tasks["task_id"].str[-1].isin(
        ["0", "1", "2"]
    )
    team_by_word = (
        tasks[is_training]
        .groupby("word")["known_team"]
        .agg(lambda teams: teams.mode().max())
    )

    suggestions = table(records(learning.owner_team_suggestion(spark, medium_folder)))
    scored = tasks[~is_training].merge(suggestions)
    assert len(scored) == len(suggestions) == (~is_training).sum()
    assert scored["confidence"].between(0.5, 1).all()
    labeled = scored.dropna(subset="known_team")
    baseline_accuracy = (
        labeled["word"].map(team_by_word).fillna("planning") == labeled["known_team"]
    ).mean()
    assert (
        labeled["suggested_team"] == labeled["known_team"]
    ).mean() >= baseline_accuracy


def test_owner_suggestions_ignore_held_out_labels(spark, small_folder):
    data = DataFolder(spark, small_folder)
    is_held_out = F.col("name").endswith("1")
    training_sheet = data.sheet.where(~normalize_name("c1").endswith("1"))
    before, after = (
        values(
            suggest_owners(data.definitions, sheet, is_held_out),
            "task_id",
            "suggested_team",
        )
        for sheet in (data.sheet, training_sheet)
    )
    assert before and after == before


def test_forecast_mae_is_within_tolerance_of_graph_median_baseline(
    spark, medium_folder
):
    sql = """
        SELECT root_task_id, graph_run_id, min(scheduled_time) AS start, max(completed_time) AS finish
        FROM runs JOIN watched_graphs USING (root_task_id)
        WHERE graph_run_id IS NOT NULL AND completed_time IS NOT NULL AND attempt_number = 1
        GROUP BY ALL HAVING bool_and(is_success)"""
    runs = table(query_duckdb(medium_folder, sql))
    runs["seconds"] = (runs["finish"] - runs["start"]).dt.total_seconds()
    training_runs = runs[runs["finish"] < learning.FORECAST_CUTOFF]
    holdout_runs = runs[runs["start"] >= learning.FORECAST_CUTOFF]

    forecasts = table(records(learning.completion_time_forecast(spark, medium_folder)))
    scored = holdout_runs.merge(forecasts)
    assert len(scored) == len(forecasts) == len(holdout_runs)
    assert list(scored["actual_seconds"]) == pytest.approx(list(scored["seconds"]))
    medians = scored["root_task_id"].map(
        training_runs.groupby("root_task_id")["seconds"].median()
    )
    baseline_mae = (
        (medians.fillna(training_runs["seconds"].median()) - scored["seconds"])
        .abs()
        .mean()
    )
    assert (
        scored["predicted_seconds"] - scored["seconds"]
    ).abs().mean() <= 1.05 * baseline_mae


def test_clusters_have_high_purity_against_withheld_error_codes(spark, medium_folder):
    sql = "SELECT signature, error_code FROM runs WHERE is_error AND signature IS NOT NULL"
    errors = table(query_duckdb(medium_folder, sql))
    clusters = table(records(learning.error_message_clusters(spark, medium_folder)))
    assert dict(zip(clusters["signature"], clusters["failed_rows"])) == Counter(
        errors["signature"]
    )
    assert clusters["cluster_id"].between(0, 39).all()
    labeled = errors.dropna().merge(clusters)
    majority_counts = labeled.groupby("cluster_id")["error_code"].agg(
        lambda codes: codes.value_counts().max()
    )
    assert majority_counts.sum() / len(labeled) > 0.9


def test_single_empty_signature_forms_one_cluster(spark):
    clusters = cluster_signatures(history(spark, [run(error_message="404")]))
    assert values(clusters, "signature", "failed_rows", "cluster_id") == [("", 1, 0)]


def test_each_message_pattern_gets_own_cluster_when_fewer_than_k(spark):
    messages = ["Disk full", "No table T_A", "No table T_B", "404"]
    clusters = cluster_signatures(
        history(spark, [run(error_message=message) for message in messages])
    )
    cluster_ids = dict(values(clusters, "signature", "cluster_id"))
    assert (
        cluster_ids["No table T_A"] == cluster_ids["No table T_B"]
        and len(set(cluster_ids.values())) == 3
    )


@pytest.mark.parametrize(
    "name", ["run_failure_risk", "owner_team_suggestion", "completion_time_forecast"]
)
def test_models_return_values_in_range_on_messy_data(spark, messy_folder, name):
    result = table(records(getattr(learning, name)(spark, messy_folder)))
    assert len(result) > 0 and result.iloc[:, -1].between(0, 1e9).all()


def test_templates_have_wildcards_for_names_values_and_traces(spark):
    messages = [f"Field {field} of DB.S.T_1 is empty" for field in ("QTY", "SHIP_DAY")]
    messages += [
        f"Pool {pool} isn't ready" for pool in ("amber", "birch", "cobalt", "dune")
    ]
    messages += [
        "Disk full",
        "Disk lost",
        "Raised 'a b' after 1.5 s\n  in f, line 3\n  in g, line 9",
    ]
    rows = [
        run(query_id=f"q{i}", error_message=message)
        for i, message in enumerate(messages)
    ]
    templates = mine_templates(history(spark, rows))
    assert [
        row[1:]
        for row in values(
            templates, "query_id", "template", "parameters", "template_rows"
        )
    ] == [
        ("Field <name> of <name> is empty", ["QTY", "DB.S.T_1"], 2),
        ("Field <name> of <name> is empty", ["SHIP_DAY", "DB.S.T_1"], 2),
        *[
            ("Pool <name> isn't ready", [pool], 4)
            for pool in ("amber", "birch", "cobalt", "dune")
        ],
        ("Disk full", [], 1),
        ("Disk lost", [], 1),
        (
            "Raised <value> after <value> s<trace>",
            ["'a b'", "1.5", "\n  in f, line 3\n  in g, line 9"],
            1,
        ),
    ]


def test_templates_and_parameters_reconstruct_every_message(spark, medium_folder):
    edge_cases = [
        "",
        "<name> <trace>",
        "it's 'open",
        "\n",
        "a\r\n\tb\n",
        "x " * 20_000,
        "\U0001f69a 倉庫 7",
    ]
    edge_case_df = history(
        spark, [run(error_message=message) for message in edge_cases]
    )
    history_df = DataFolder(spark, medium_folder).history.unionByName(edge_case_df)
    templates = records(mine_templates(history_df))

    def reconstruct_message(row: dict) -> str:
        parameters = iter(row["parameters"])
        return re.sub("|".join(WILDCARDS), lambda _: next(parameters), row["template"])

    sql = (
        "SELECT error_message FROM runs WHERE is_failure AND error_message IS NOT NULL"
    )
    messages = [
        row["error_message"] for row in query_duckdb(medium_folder, sql)
    ] + edge_cases
    assert Counter(map(reconstruct_message, templates)) == Counter(messages)
    assert len({row["template"] for row in templates}) < len(set(messages)) / 10
