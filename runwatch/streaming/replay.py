"""Replay of stored tables through a streaming job, for state backfills and testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch.storage.files import find_paths, make_folder, move
from runwatch.storage.scratch import new_workspace_path
from runwatch.streaming.runner import await_all, read_file_stream


class ReplayFeed:
    """Replays a table into a landing directory in arrival order, as ``num_loads`` loads of similar size.

    Rows with a null arrival time are included in the first load.
    """

    def __init__(self, table: DataFrame, arrival_column: str, num_loads: int = 3):
        self.spark = table.sparkSession
        self.schema = table.schema
        self.loads = num_loads
        self._folder = new_workspace_path(self.spark)

        arrival_micros = F.unix_micros(arrival_column)
        percentiles = [load_index / num_loads for load_index in range(1, num_loads + 1)]
        upper_bounds = (
            table.agg(F.percentile_approx(arrival_micros, percentiles, 100)).first()[0]
            or []
        )
        load_index = sum(
            (
                F.when(arrival_micros > bound, 1).otherwise(0)
                for bound in upper_bounds[:-1]
            ),
            F.lit(0),
        )
        table.withColumn("load", load_index).write.partitionBy("load").parquet(
            f"{self._folder}/waiting"
        )
        make_folder(self.spark, f"{self._folder}/landed")

    def land(self, load_index: int) -> None:
        for staged_path in find_paths(
            self.spark, f"{self._folder}/waiting/load={load_index}"
        ):
            move(self.spark, staged_path, f"{self._folder}/landed/{load_index}")

    def stream(self) -> DataFrame:
        return read_file_stream(self.spark, f"{self._folder}/landed", self.schema)


def replay(
    start_job: Callable[..., Sequence[StreamingQuery]], *feeds: ReplayFeed
) -> None:
    """After each load, run ``start_job(*streams)`` until it has processed all available data and stops.

    The job therefore processes several batches and resumes from its checkpoint for all but the first.
    """
    for load_index in range(max(feed.loads for feed in feeds)):
        for feed in feeds:
            feed.land(load_index)
        await_all(start_job(*[feed.stream() for feed in feeds]))
