"""Task dependency reports: graph membership, downstream impact and inherited ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.config import BUSINESS_TIMEZONE, CompletionRules, Teams
from runwatch.functions.states import is_error, is_failure
from runwatch.operators.components import connected_components
from runwatch.operators.downstream import compute_downstream_totals
from runwatch.operators.graph import (
    add_reverse_links,
    find_all_nearest_origins,
    build_seeds,
    shortest_paths,
    build_task_links,
)
from runwatch.operators.joins import lookup_join
from runwatch.operators.mapping import get_mapped_task_names, get_task_owners
from runwatch.operators.runs import with_completion_date, filter_in_scope
from runwatch.schemas import TASK
from runwatch.storage.scratch import snapshot


def _find_root_tasks(definitions: DataFrame, links: DataFrame) -> DataFrame:
    return definitions.join(
        links.select(F.col("target").alias("task_id")), "task_id", "left_anti"
    )


def graph_members(definitions: DataFrame) -> DataFrame:
    """Return the tasks reachable from each root. A root is a task without a known predecessor."""
    links = build_task_links(definitions)
    members = shortest_paths(
        build_seeds(_find_root_tasks(definitions, links)), links
    ).select(F.col("origin").alias("root_id"), F.col("node").alias("task_id"), "hops")
    graph_sizes = members.groupBy("root_id").agg(F.count("*").alias("graph_size"))
    return lookup_join(members, graph_sizes, ["root_id"])


def audit_completion_thresholds(
    definitions: DataFrame,
    graphs: DataFrame,
    rules: CompletionRules = CompletionRules(),
) -> DataFrame:
    """Check that one clean run of each monitored graph produces the expected number of successes.

    The ``verdict`` is 'ok', 'too_few', 'too_many', 'out_of_scope' (none of its tasks are in scope)
    or 'not_a_root' (the catalog has no such graph). Only 'ok' graphs trigger their completion
    notification at the right time.
    """
    links = build_task_links(definitions)
    monitored_ids = graphs.select(F.col("root_task_id").alias("task_id"))
    roots = _find_root_tasks(definitions, links).join(
        monitored_ids, "task_id", "left_semi"
    )
    in_scope_tasks = filter_in_scope(definitions, rules.scope).select(
        F.col("task_id").alias("node"), "name"
    )
    graph_sizes = (
        lookup_join(
            shortest_paths(build_seeds(roots), links), in_scope_tasks, ["node"], "left"
        )
        .groupBy(F.col("origin").alias("root_task_id"))
        .agg(F.count("*").alias("graph_size"), F.count("name").alias("counted_tasks"))
    )
    verdict = (
        F.when(F.col("graph_size") == 0, "not_a_root")
        .when(F.col("counted_tasks") == 0, "out_of_scope")
        .when(F.col("counted_tasks") < rules.expected, "too_few")
        .when(F.col("counted_tasks") > rules.expected, "too_many")
        .otherwise("ok")
    )
    return (
        graphs.drop("emails")
        .join(graph_sizes, "root_task_id", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def blast_radius(
    definitions: DataFrame, history: DataFrame, sheet: DataFrame, teams: Teams = Teams()
) -> DataFrame:
    """Summarize the downstream tasks and their owning teams for each task that has had an error."""
    errored_tasks = (
        history.filter(is_error())
        .select(*TASK, F.lit(True).alias("is_origin"))
        .distinct()
    )
    owners = (
        get_task_owners(sheet, teams)
        .groupBy("name")
        .agg(F.collect_list("team").alias("marks"))
    )
    tasks = lookup_join(
        lookup_join(definitions, errored_tasks, TASK, "left"), owners, ["name"], "left"
    )
    totals = compute_downstream_totals(
        tasks.selectExpr("task_id AS node", "is_origin", "marks"),
        build_task_links(definitions),
    )
    return totals.toDF("task_id", "downstream_tasks", "max_hops", "downstream_teams")


def failure_groups(
    history: DataFrame, definitions: DataFrame, zone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Group each day's failed tasks into connected components by the dependencies between them."""
    date_key = ["local_date"]
    daily_failures = (
        with_completion_date(history.filter(is_failure()), zone)
        .groupBy(*date_key, *TASK)
        .agg(
            F.count("*").alias("rows"), F.min("completed_time").alias("completed_time")
        )
    )
    failed_tasks = snapshot(lookup_join(daily_failures, definitions, TASK).drop(*TASK))
    nodes = failed_tasks.withColumnRenamed("task_id", "node")
    return (
        connected_components(nodes, build_task_links(failed_tasks, date_key), date_key)
        .groupBy(*date_key, "component")
        .agg(
            F.min("node").alias("group_task_id"),
            F.count("*").alias("task_count"),
            F.sum("rows").alias("failed_rows"),
            F.min("completed_time").alias("first_failed_time"),
        )
        .drop("component")
    )


def inherited_owners(
    definitions: DataFrame, sheet: DataFrame, teams: Teams = Teams()
) -> DataFrame:
    """For each unmapped task, return the teams of the nearest mapped tasks, ignoring link direction."""
    mapped_tasks = lookup_join(definitions, get_task_owners(sheet, teams), ["name"])
    unmapped_tasks = lookup_join(
        definitions, get_mapped_task_names(sheet), ["name"], "left_anti"
    ).select("task_id")
    # The shortest path from a nearest mapped task only passes through unmapped tasks.
    links = add_reverse_links(build_task_links(definitions)).join(
        unmapped_tasks.withColumnRenamed("task_id", "target"), "target", "left_semi"
    )
    seeds = mapped_tasks.select(
        F.col("team").alias("origin"), F.col("task_id").alias("node")
    )
    nearest_owners = (
        find_all_nearest_origins(seeds, links)
        .groupBy(F.col("node").alias("task_id"), "hops")
        .agg(F.sort_array(F.collect_list("origin")).alias("teams"))
    )
    inherited = unmapped_tasks.join(nearest_owners, "task_id", "left")
    return inherited.withColumn("teams", F.coalesce("teams", F.array()))
