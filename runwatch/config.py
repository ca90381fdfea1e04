"""Configuration for the failure and completion notification jobs."""

from __future__ import annotations

from dataclasses import dataclass

BUSINESS_TIMEZONE = "America/Los_Angeles"


@dataclass(frozen=True)
class Scope:
    """Databases and schemas that a job monitors. Any listed schema matches in any listed database."""

    databases: tuple[str, ...]
    schemas: tuple[str, ...]


@dataclass(frozen=True)
class Teams:
    """Recognised team labels in the mapping sheet. Any other label falls back to ``default``."""

    known: tuple[str, ...] = ("logistics",)
    default: str = "planning"

    @property
    def names(self) -> list[str]:
        return sorted({*self.known, self.default})


@dataclass(frozen=True)
class CsvDialect:
    """CSV format of the mapping sheet. If ``header`` is set, the first line of each file is skipped."""

    delimiter: str = ","
    header: bool = False

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(f"{self.delimiter!r} cannot be a delimiter")


@dataclass(frozen=True)
class FailureRules:
    """Rules for selecting failed runs and formatting their alerts.

    Attributes:
        zone: Time zone used to determine the current date and to format send times.
        zone_label: Text appended to the send time in a message.
        lookback_days: Number of previous local days that a poll also covers; ``None`` for no limit. With
            0, a run that fails after the day's last poll is never reported, so 1 is safer.
        poll_hours: The UTC hours at which the poll is scheduled.
        null_safe_ids: Identify a run without a query id by its task and completion time. When
            disabled, the ledger lookup follows SQL's ``query_id NOT IN (...)`` semantics, so a single
            recorded null id suppresses every later alert.
        null_text: Placeholder for missing values in a message; ``None`` produces a JSON null.
        random_ids: Give each message a random id. A relay then cannot deduplicate resent messages.
        dialect: Format of the mapping when it is stored as CSV files.
    """

    zone: str = BUSINESS_TIMEZONE
    zone_label: str = " Los Angeles, USA"
    scope: Scope = Scope(("PRD_MART", "PRD_CORE"), ("PLANNING", "DELIVERY"))
    teams: Teams = Teams()
    lookback_days: int | None = 0
    poll_hours: tuple[int, ...] = (0, 7)
    null_safe_ids: bool = True
    null_text: str | None = "null"
    random_ids: bool = False
    dialect: CsvDialect = CsvDialect()


@dataclass(frozen=True)
class CompletionRules:
    """Rules for detecting completed task graphs and formatting their notices.

    Attributes:
        zone: Time zone used to determine a run's completion date.
        workdays: The workdays of a month on which notices are sent.
        expected: Number of successful runs on one date required for a graph to be complete.
        distinct_tasks: Count distinct tasks instead of rows, so that a rerun cannot mask
            a missing task.
        at_least: Also send a notice when the success count exceeds ``expected``.
        message_suffix: Text appended to the workday label in the message type.
    """

    zone: str = BUSINESS_TIMEZONE
    scope: Scope = Scope(("PRD_MART",), ("PLANNING",))
    workdays: tuple[int, ...] = (1, 2)
    expected: int = 8
    distinct_tasks: bool = False
    at_least: bool = False
    message_suffix: str = " Updated4"


@dataclass(frozen=True)
class FailureLocations:
    """Paths or Hadoop URIs that the failure job reads and writes.

    ``mapping`` is the output table of a mapping refresh, a Parquet table with the sheet's three columns
    or, with ``mapping_format="csv"``, the directory containing the sheet's CSV files.
    """

    history: str
    mapping: str
    routes: str
    ledger: str
    outbox: str
    quarantine: str
    mapping_format: str = "parquet"


@dataclass(frozen=True)
class CompletionLocations:
    """Paths or Hadoop URIs that the completion job reads and writes."""

    history: str
    calendar: str
    graphs: str
    ledger: str
    outbox: str
