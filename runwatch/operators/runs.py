"""Run log filters, written as simple predicates that are pushed down to the file scan."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.config import Scope
from runwatch.functions.states import is_failure, is_finished, is_success
from runwatch.functions.times import (
    date_in,
    instant,
    local_date,
    local_midnight,
    start_of_day,
)
from runwatch.operators.joins import lookup_join
from runwatch.schemas import RUN_KEY

_BRANCHING_FACTOR = 10


def filter_in_scope(history: DataFrame, scope: Scope) -> DataFrame:
    return history.filter(
        F.col("database_name").isin(list(scope.databases))
        & F.col("schema_name").isin(list(scope.schemas))
    )


def failed_runs(history: DataFrame, scope: Scope) -> DataFrame:
    """Return the in-scope rows that should trigger an alert."""
    return filter_in_scope(history, scope).filter(is_failure())


def filter_successful_runs(history: DataFrame, scope: Scope) -> DataFrame:
    """Return the in-scope rows that count towards a completion notice."""
    return filter_in_scope(history, scope).filter(is_success())


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def with_completion_date(df: DataFrame, zone: str) -> DataFrame:
    """Keep rows with a non-null ``completed_time`` and add its date as ``local_date``."""
    completed = filter_not_null(df, "completed_time")
    return completed.withColumn("local_date", local_date("completed_time", zone))


def filter_by_graphs(df: DataFrame, graphs: DataFrame | Sequence[str]) -> DataFrame:
    """Filter to the given task graphs, passed as a DataFrame with ``root_task_id`` or a list of ids.

    Apply this after any aggregation by graph. Spark pushes the join below the aggregation if ``graphs``
    is small enough to broadcast; otherwise only the aggregated rows are shuffled for the join.
    """
    if isinstance(graphs, DataFrame):
        root_ids = filter_not_null(graphs, "root_task_id").select("root_task_id")
        return lookup_join(df, root_ids, ["root_task_id"], "left_semi")
    return df.filter(F.col("root_task_id").isin(list(graphs)))


def filter_completed_as_of(
    history: DataFrame, as_of: datetime, zone: str, lookback_days: int | None
) -> DataFrame:
    """Return rows completed at or before ``as_of``, on its local date or in the prior ``lookback_days``.

    Dates are converted to a timestamp range because a time zone conversion on the column would prevent
    predicate pushdown. Ingested history also gets partition pruning on ``local_date``, with a one-day
    margin on each side in case it was written using another time zone.
    """
    filtered = history.filter(F.col("completed_time") <= instant(as_of))
    if lookback_days is None:
        return filtered
    today = date_in(as_of, zone)
    start_date = today - timedelta(days=lookback_days)
    if "local_date" in history.columns:
        margin = timedelta(days=1)
        filtered = filtered.filter(
            F.col("local_date").between(start_date - margin, today + margin)
        )
    return filtered.filter(
        F.col("completed_time") >= instant(start_of_day(start_date, zone))
    )


def filter_completed_between(
    df: DataFrame, start_date: date, end_date: date, zone: str
) -> DataFrame:
    """Return rows completed between the two local dates, inclusive."""
    start, end = (
        instant(start_of_day(day, zone))
        for day in (start_date, end_date + timedelta(days=1))
    )
    return df.filter(
        (F.col("completed_time") >= start) & (F.col("completed_time") < end)
    )


def filter_to_dates(history: DataFrame, dates: DataFrame, zone: str) -> DataFrame:
    """Return rows completed on any ``local_date`` in ``dates``, which must be at most calendar-sized.

    Joining on the date would scan the whole log, whereas timestamp ranges allow data skipping from file
    statistics, and date ranges allow partition pruning on ingested history.
    """
    day = F.col("local_date")
    bounds = [F.unix_micros(local_midnight(start, zone)) for start in (day, day + 1)]
    day_ranges = sorted(
        filter_not_null(dates, "local_date")
        .select(F.unix_date(day), *bounds)
        .distinct()
        .collect()
    )
    filtered = history.filter(
        _build_range_predicate(
            "completed_time", "timestamp_micros", [day[1:] for day in day_ranges]
        )
    )
    if "local_date" in history.columns:
        filtered = filtered.filter(
            _build_range_predicate(
                "local_date",
                "date_from_unix_date",
                [(n - 1, n + 2) for n, *_ in day_ranges],
            )
        )
    return filtered


def _build_range_predicate(
    column: str, literal_func: str, ranges: Sequence[tuple[int, int]]
) -> str:
    """Build a SQL predicate matching ``column`` to sorted, half-open ranges, merging any that touch or overlap.

    The predicate is nested as a search tree, so each row needs few comparisons even with many ranges.
    """
    merged: list[tuple[int, int]] = []
    for start, end in ranges:
        merged.append(
            (merged.pop()[0] if merged and start <= merged[-1][1] else start, end)
        )

    def build_subtree(subranges: list[tuple[int, int]]) -> str:
        in_bounds = f"{column} >= {literal_func}({subranges[0][0]}) AND {column} < {literal_func}({subranges[-1][1]})"
        step = math.ceil(len(subranges) / _BRANCHING_FACTOR)
        branches = (
            build_subtree(subranges[i : i + step])
            for i in range(0, len(subranges), step)
        )
        return (
            f"{in_bounds} AND ({' OR '.join(branches)})"
            if len(subranges) > 1
            else in_bounds
        )

    return build_subtree(merged) if merged else "false"


def get_run_outcomes(history: DataFrame) -> DataFrame:
    """Return one row per finished run, with ``failed`` set if any of its rows is a failure."""
    return (
        history.filter(is_finished())
        .groupBy(*RUN_KEY)
        .agg(F.bool_or(is_failure()).alias("failed"))
    )
