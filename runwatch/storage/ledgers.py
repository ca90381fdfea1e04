"""Append-only ledgers of sent messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runwatch import schemas
from runwatch.functions.text import first_oversized_column
from runwatch.functions.times import truncate_to_millisecond
from runwatch.storage.files import find_paths
from runwatch.storage.tables import StoredTable


class Ledger(StoredTable):
    """A table with maximum string column widths and millisecond-precision timestamps."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        widths: Mapping[str, int],
    ):
        super().__init__(spark, path, schema)
        self.widths = widths
        # Plain Parquet files would be read as an empty ledger, causing all their messages to be resent.
        is_plain_file = (
            self.path.endswith(".parquet")
            and not self.commits()
            and find_paths(spark, self.path)
        )
        if is_plain_file or find_paths(spark, f"{self.path}/*.parquet"):
            raise ValueError(
                f"{path} holds plain Parquet; load it into a new ledger with setup-ledger"
            )

    def create(self) -> None:
        """Create an empty table with the ledger's schema. An existing ledger is left unchanged."""
        if not self.commits():
            self.append(self.read(), "created")

    def append(self, df: DataFrame, label: str, check_widths: bool = True) -> None:
        """Append ``df`` with timestamps truncated to milliseconds. Any oversized string fails the whole write.

        Jobs that must retain oversized rows, such as copies and backfills, pass ``check_widths=False``.
        Their rows are then stored unmodified.
        """
        if check_widths:
            df = self.conform(df)
            width_error = F.raise_error(
                F.concat(F.lit("too wide for the ledger: "), "too_wide")
            )
            df = df.withColumn(
                "id", F.when(F.isnull("too_wide"), F.col("id")).otherwise(width_error)
            )
        super().append(df, label)

    def conform(self, df: DataFrame) -> DataFrame:
        """Truncate timestamps to milliseconds and record each row's first oversized column in ``too_wide``."""
        timestamp_columns = [
            field.name for field in self.schema if field.dataType == schemas.TIMESTAMP
        ]
        truncated_columns = {
            name: truncate_to_millisecond(name) for name in timestamp_columns
        }
        return df.withColumns(
            {**truncated_columns, "too_wide": first_oversized_column(self.widths)}
        )

    def quarantine_at(self, path: str) -> StoredTable:
        """Return the quarantine table for rows that exceed this ledger's column widths."""
        return StoredTable(
            self.spark, path, schemas.build_schema(self.schema, too_wide=schemas.STRING)
        )


def failure_ledger(spark: SparkSession, path: str) -> Ledger:
    return Ledger(spark, path, schemas.FAILURE_LEDGER, schemas.FAILURE_LEDGER_WIDTHS)


def success_ledger(spark: SparkSession, path: str) -> Ledger:
    return Ledger(spark, path, schemas.SUCCESS_LEDGER, schemas.SUCCESS_LEDGER_WIDTHS)
