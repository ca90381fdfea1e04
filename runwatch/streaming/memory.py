"""Persistent event history for streams that must match arbitrarily late rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runwatch import schemas
from runwatch.functions.times import DAY, utc_date
from runwatch.operators.joins import prefilter_by_keys
from runwatch.storage.scratch import snapshot_with_metrics
from runwatch.storage.tables import PartitionedTable


class EventStore:
    """Stores all of a stream's events so that a batch can look them up by key and time range.

    Events are partitioned by day. A partition is read only when a batch needs its date, and its rows
    are prefiltered by the batch's keys before any further processing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        time_column: str,
    ):
        self.table = PartitionedTable(
            spark, path, schemas.build_schema(schema, day=schemas.DATE), "day"
        )
        self.key = key
        self.time_column = time_column

    def add_and_recall(
        self, events: DataFrame, label: str, time_tolerance: timedelta
    ) -> DataFrame:
        """Append ``events`` and return them, flagged ``is_new``, with stored events within ``time_tolerance``.

        A replayed batch also reads back its own events, so callers must tolerate duplicates.
        """
        new_events, metrics = snapshot_with_metrics(
            events.withColumn("day", utc_date(self.time_column)),
            size=F.count("*"),
            days=F.collect_set("day"),
        )
        margin_days = math.ceil(time_tolerance / DAY)
        dates = {
            day + offset * DAY
            for day in metrics.days
            for offset in range(-margin_days, margin_days + 1)
        }
        stored_events = prefilter_by_keys(
            self.table.read_partitions(dates), new_events, self.key, metrics.size
        )
        self.table.append(new_events, label)
        return new_events.withColumn("is_new", F.lit(True)).union(
            stored_events.withColumn("is_new", F.lit(False))
        )
