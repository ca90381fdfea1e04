"""Reports on mapping sheet issues that cause missed, duplicate or misrouted alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.config import FailureRules, Teams
from runwatch.functions.states import is_error
from runwatch.functions.text import (
    classify_team,
    empty_to_null,
    loose_name,
    normalize_name,
)
from runwatch.operators.joins import lookup_join
from runwatch.operators.mapping import (
    get_owners_by_upload,
    get_mapped_task_names,
    normalize_mapping,
)
from runwatch.operators.ordered import sum_before, with_running_aggregates
from runwatch.operators.runs import failed_runs, filter_not_null
from runwatch.schemas import TASK


def _aggregate_task_failures(history: DataFrame, rules: FailureRules) -> DataFrame:
    return (
        failed_runs(history, rules.scope)
        .groupBy(*TASK)
        .agg(
            F.count("*").alias("failed_rows"),
            F.max("completed_time").alias("last_failed_time"),
        )
    )


def find_unmapped_tasks(
    history: DataFrame, sheet: DataFrame, rules: FailureRules = FailureRules()
) -> DataFrame:
    """Find failing tasks that cannot trigger alerts because no mapping row matches their name.

    ``near_match`` is true if a row would match when ignoring case and whitespace.
    """
    near_match_lookup = (
        filter_not_null(sheet, "c1")
        .select(loose_name("c1").alias("loose_name"), F.lit(True).alias("near_match"))
        .distinct()
    )
    unmapped_tasks = lookup_join(
        _aggregate_task_failures(history, rules),
        get_mapped_task_names(sheet),
        ["name"],
        "left_anti",
    )
    unmapped_with_key = unmapped_tasks.withColumn("loose_name", loose_name("name"))
    return (
        lookup_join(unmapped_with_key, near_match_lookup, ["loose_name"], "left")
        .fillna({"near_match": False})
        .drop("loose_name")
    )


def find_mapping_conflicts(
    history: DataFrame, sheet: DataFrame, rules: FailureRules = FailureRules()
) -> DataFrame:
    """Find task names with multiple mapping rows or an unrecognized team label.

    ``redundant_alerts`` counts the alerts in excess of one per failure and team.
    """
    is_known_team = F.col("c3").isin(rules.teams.names)
    conflicts = (
        filter_not_null(sheet, "c1")
        .groupBy(normalize_name("c1").alias("task_name"))
        .agg(
            F.count("*").alias("mapping_rows"),
            F.count_distinct(classify_team("c3", rules.teams)).alias("team_count"),
            (F.count("*") - F.count_if(is_known_team)).alias("fallback_rows"),
        )
        .filter("mapping_rows > 1 OR fallback_rows > 0")
    )
    failure_counts = (
        failed_runs(history, rules.scope)
        .groupBy(F.col("name").alias("task_name"))
        .agg(F.count("*").alias("failed_rows"))
    )
    return (
        conflicts.join(failure_counts, "task_name", "left")
        .fillna({"failed_rows": 0})
        .withColumn(
            "redundant_alerts", F.expr("failed_rows * (mapping_rows - team_count)")
        )
    )


def find_misrouted_tasks(
    history: DataFrame, sheet: DataFrame, rules: FailureRules = FailureRules()
) -> DataFrame:
    """Find failing tasks whose alerts go to a team that only owns same-named tasks in other schemas.

    Alerts are routed by task name alone, although the sheet also specifies a ``DATABASE.SCHEMA``. A row
    that omits the schema matches any task with that name.
    """
    owner_key = ["name", "team"]
    mapped_schemas = (
        filter_not_null(normalize_mapping(sheet, rules.teams), "task_name")
        .select(
            F.col("task_name").alias("name"),
            "team",
            empty_to_null(normalize_name("db_schema")).alias("place"),
        )
        .distinct()
    )
    owners = mapped_schemas.groupBy(*owner_key).agg(
        F.every(F.isnotnull("place")).alias("is_placed")
    )
    failed_tasks = _aggregate_task_failures(history, rules).withColumn(
        "place", F.concat_ws(".", "database_name", "schema_name")
    )
    routed_tasks = lookup_join(failed_tasks, owners.filter("is_placed"), ["name"])
    misrouted_tasks = lookup_join(
        routed_tasks, mapped_schemas, [*owner_key, "place"], "left_anti"
    )
    schemas_by_owner = (
        lookup_join(
            mapped_schemas,
            misrouted_tasks.select(*owner_key).distinct(),
            owner_key,
            "left_semi",
        )
        .groupBy(*owner_key)
        .agg(F.sort_array(F.collect_list("place")).alias("mapped_places"))
    )
    return lookup_join(misrouted_tasks, schemas_by_owner, owner_key).select(
        *TASK, "team", "mapped_places", "failed_rows"
    )


def owners_at_failure(
    history: DataFrame, uploads: DataFrame, teams: Teams = Teams()
) -> DataFrame:
    """Return a task's owning teams as of each failure, alongside its current owners.

    A mapping entry contributes +1 to its team when uploaded and -1 when that upload is replaced.
    Failures are unioned with these deltas and ownership is derived from the running sums, which
    avoids joining each failure to every mapping entry for its task.
    """
    team_by_counter = {f"listings_{i}": team for i, team in enumerate(teams.names)}
    ownership_deltas = (
        get_owners_by_upload(uploads, teams)
        .select(
            F.col("task_name").alias("name"),
            "team",
            F.expr("stack(2, uploaded_time, 1, replaced_time, -1) AS (time, change)"),
        )
        .filter(F.isnotnull("time"))
        .groupBy("name", "time")
        .agg(
            *[
                F.sum(F.when(F.col("team") == team, F.col("change"))).alias(
                    f"{counter}_change"
                )
                for counter, team in team_by_counter.items()
            ]
        )
    )
    failures = (
        filter_not_null(history.filter(is_error()), "completed_time")
        .select(*TASK, F.col("completed_time").alias("time"))
        .distinct()
    )
    # Deltas have a null database_name, so they sort before failures with the same timestamp.
    timeline = with_running_aggregates(
        failures.unionByName(ownership_deltas, allowMissingColumns=True),
        ["name"],
        ["time", "database_name", "schema_name"],
        **{counter: sum_before(f"{counter}_change") for counter in team_by_counter},
    )

    def get_owning_teams(suffix: str) -> Column:
        team_exprs = [
            F.when(F.col(counter + suffix) > 0, team)
            for counter, team in team_by_counter.items()
        ]
        return F.array_compact(F.array(*team_exprs))

    return (
        filter_not_null(timeline, "database_name")
        .select(
            *TASK,
            F.col("time").alias("completed_time"),
            get_owning_teams("").alias("teams_then"),
            get_owning_teams("_total").alias("teams_now"),
        )
        .withColumn("owner_changed", F.col("teams_then") != F.col("teams_now"))
    )
