"""Workday calendar lookups. Each row holds a date and its workday ordinal in the month, both as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.functions.times import parse_date
from runwatch.operators.runs import filter_not_null


def parse_calendar_dates(calendar: DataFrame) -> DataFrame:
    """Add ``local_date``, which is null if ``calendar_date`` is not a valid ``yyyy-MM-dd`` date."""
    return calendar.withColumn(
        "local_date", parse_date(F.col("calendar_date").cast("string"))
    )


def get_labelled_workdays(calendar: DataFrame, workdays: Sequence[int]) -> DataFrame:
    """Return the ``local_date`` of the given workdays in each month, labelled 'WD1', 'WD2', ... in ``day``.

    If an ordinal has several dates, the earliest is used. If a date has several ordinals, the lowest
    is used. Ordinals missing from a month produce no row.
    """
    ordinal = F.col("workday").cast("string")
    return (
        filter_not_null(parse_calendar_dates(calendar), "local_date")
        .filter(ordinal.isin([str(workday) for workday in workdays]))
        .groupBy(
            F.trunc("local_date", "month"), ordinal.try_cast("int").alias("ordinal")
        )
        .agg(F.min("local_date").alias("local_date"))
        .groupBy("local_date")
        .agg(F.concat(F.lit("WD"), F.min("ordinal")).alias("day"))
    )


def join_workdays(
    df: DataFrame, calendar: DataFrame, workdays: Sequence[int], how: str = "inner"
) -> DataFrame:
    """Join workday labels on ``local_date``. An inner join keeps only rows on the given workdays."""
    # Safe to broadcast: at most one row per month and workday, regardless of calendar size.
    return df.join(
        F.broadcast(get_labelled_workdays(calendar, workdays)), "local_date", how
    )
