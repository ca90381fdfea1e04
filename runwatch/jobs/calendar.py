"""Workday calendar validation, to detect gaps that would suppress completion notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.operators.calendar import parse_calendar_dates
from runwatch.operators.runs import filter_not_null
from runwatch.storage.tables import StoredTable

_ORDINALS = [str(ordinal) for ordinal in range(1, 32)]


def validate_calendar(
    calendar_df: DataFrame, label: str, quarantine: StoredTable
) -> DataFrame:
    """Quarantine rows with invalid dates and summarize the remaining rows by month.

    Each summary has the first and second workday, the number of candidate dates for each, and counts
    of missing days and days with an invalid workday ordinal.
    """
    parsed_df = parse_calendar_dates(calendar_df)
    quarantine.replace(parsed_df.filter(F.isnull("local_date")), label)

    workday = F.col("workday")
    day = F.col("local_date")
    daily_df = (
        filter_not_null(parsed_df, "local_date")
        .groupBy("local_date")
        .agg(
            F.bool_or(workday == "1").alias("is_first"),
            F.bool_or(workday == "2").alias("is_second"),
            F.bool_or(~workday.isin(_ORDINALS)).alias("is_misspelled"),
        )
    )
    month_columns = [
        F.year(day).alias("calendar_year"),
        F.month(day).alias("calendar_month"),
    ]
    return daily_df.groupBy(*month_columns).agg(
        F.min(F.when(F.col("is_first"), day)).alias("wd1_date"),
        F.min(F.when(F.col("is_second"), day)).alias("wd2_date"),
        F.count_if("is_first").alias("wd1_candidates"),
        F.count_if("is_second").alias("wd2_candidates"),
        (F.dayofmonth(F.last_day(F.min(day))) - F.count("*")).alias("missing_days"),
        F.count_if("is_misspelled").alias("bad_ordinal_days"),
    )
