"""Deduplication keys for runs and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runwatch.functions import ColumnOrName


def _encode_key_parts(*parts: ColumnOrName) -> Column:
    """Encode a composite key as a single null-safe, collision-free string."""
    return F.to_json(F.array(*parts))


def run_key(task_column: str = "task_name") -> Column:
    """Build a run's key from its query id, falling back to its task and completion time in milliseconds.

    The fallback covers skipped runs, which have no query id. The key is null if a run has neither
    an id nor a completion time.
    """
    completed_millis = F.unix_millis("completed_time")
    task_key = _encode_key_parts("database_name", "schema_name", task_column)
    return F.coalesce(
        F.concat(F.lit("#"), "query_id"), F.concat(completed_millis, task_key)
    )


def stable_uuid(*parts: ColumnOrName) -> Column:
    """Hash string columns into a deterministic UUID-formatted id, so that a resent message keeps its id."""
    digest = F.md5(_encode_key_parts(*parts))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
