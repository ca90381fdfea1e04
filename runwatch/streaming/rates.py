"""Streaming failure rate per schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch import schemas
from runwatch.functions.states import is_failure, is_finished
from runwatch.storage.tables import KeyedTable
from runwatch.streaming.runner import StreamOptions, write_to_table

RATE_WINDOWS = schemas.build_schema(
    database_name=schemas.STRING,
    schema_name=schemas.STRING,
    window_start=schemas.TIMESTAMP,
    finished_rows=schemas.LONG,
    failed_rows=schemas.LONG,
    failure_rate=schemas.DOUBLE,
)


class FailureRateMonitor:
    """Tracks each schema's failure rate over sliding completion-time windows that contain a failure.

    The state holds one row per schema and window, regardless of the number of runs. A ``watermark`` such
    as ``"30 days"`` evicts old windows from the state, but drops rows that arrive later than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
        watermark: str | None = None,
    ):
        key = ["database_name", "schema_name", "window_start"]
        self.windows = KeyedTable(spark, f"{path}/windows", RATE_WINDOWS, key)
        self.length = window_duration
        self.slide = slide_duration
        self.watermark = watermark

    def start(self, runs: DataFrame, options: StreamOptions) -> list[StreamingQuery]:
        finished_runs = runs.filter(is_finished())
        if self.watermark is not None:
            finished_runs = finished_runs.withWatermark(
                "completed_time", self.watermark
            )
        window = F.window("completed_time", self.length, self.slide)
        rates = (
            finished_runs.groupBy("database_name", "schema_name", window)
            .agg(
                F.count("*").alias("finished_rows"),
                F.count_if(is_failure()).alias("failed_rows"),
            )
            .filter("failed_rows > 0")
            .withColumn("window_start", F.col("window.start"))
            .withColumn("failure_rate", F.col("failed_rows") / F.col("finished_rows"))
            .select(*RATE_WINDOWS.names)
        )
        return [write_to_table(rates, self.windows, options, "update")]

    def read(self) -> DataFrame:
        return self.windows.read()
