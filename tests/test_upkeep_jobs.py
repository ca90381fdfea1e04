"""Tests that loads and merges are idempotent and independent of how the input is batched.

The malformed CSV lines and JSON bodies are synthetic.
"""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.config import BUSINESS_TIMEZONE, Teams
from runwatch.functions.times import DAY, HOUR
from runwatch.jobs import history as history_jobs
from runwatch.jobs import mapping, outbox_import
from runwatch.jobs.calendar import validate_calendar
from runwatch.jobs.digests import DIGEST, send_digests
from runwatch.jobs.failure_notifier import FailureNotifier
from runwatch.jobs.ledger_upkeep import initialize_ledger
from runwatch.sources.sheet_files import UploadFolder, read_sheet_lines
from runwatch.sources.tables import DataFolder, ingested_history_table
from runwatch.storage.ledgers import failure_ledger
from runwatch.storage.outbox import Outbox
from runwatch.storage.tables import StoredTable
from tests.builders import (
    DEFAULT_NOW,
    POLL_TIME,
    ROUTES,
    failure_job,
    list_paths,
    frame,
    history,
    run,
)
from tests.comparison import assert_equals_sql, values
from tests.measures import work_of


def test_reinitializing_ledger_preserves_appended_entries(spark, tmp_path):
    ledger = failure_ledger(spark, str(tmp_path / "ledger"))
    quarantine = ledger.quarantine_at(str(tmp_path / "quarantine"))
    build_ledger_df = partial(frame, spark, schemas.FAILURE_LEDGER)
    seed_df = build_ledger_df([{"query_id": "old"}, {"query_id": "q" * 51}])
    initialize_ledger(ledger, quarantine, seed_df)
    ledger.append(build_ledger_df([{"query_id": "new"}]), "poll")
    initialize_ledger(ledger, quarantine, seed_df)
    assert values(ledger.read(), "query_id") == ["new", "old"]
    assert values(quarantine.read(), "query_id", "too_wide") == [("q" * 51, "query_id")]


def test_poll_prunes_ingested_history_partitions(spark, tmp_path):
    history_df = history(
        spark,
        [run(query_id="today"), run(at=DEFAULT_NOW - 10 * DAY), run(state="EXECUTING")],
    )
    table = ingested_history_table(spark, str(tmp_path / "ingested"))
    quarantine = StoredTable(
        spark, str(tmp_path / "rejected"), history_jobs.REJECTED_RUNS
    )
    for _ in range(2):
        history_jobs.ingest_history(
            history_df, "load-1", table, quarantine, BUSINESS_TIMEZONE
        )
    assert values(table.read(), "local_date") == [date(2024, 11, 23), date(2024, 12, 3)]
    assert values(quarantine.read(), "verdict") == ["unfinished"]

    (old_file,) = tmp_path.glob("ingested/*/local_date=2024-11-23/*.parquet")
    old_file.write_text("reading this file would fail")
    locations = replace(failure_job(spark, tmp_path, []).locations, history=table.path)
    assert values(
        FailureNotifier(spark, locations).poll(POLL_TIME).alerts, "query_id"
    ) == ["today"]


def test_current_runs_are_independent_of_batch_boundaries(
    spark, tmp_path, messy_folder
):
    history_df = DataFolder(spark, messy_folder).history
    table = history_jobs.current_runs_table(spark, str(tmp_path))
    for bucket in (2, 0, 1, 0):
        batch_df = history_df.filter(
            F.pmod(F.xxhash64(*history_df.columns), F.lit(3)) == bucket
        )
        history_jobs.merge_load(table, batch_df, f"part-{bucket}")
    assert_equals_sql(
        table.read().drop("scheduled_date"), messy_folder, "task_history_upsert"
    )


def test_daily_load_rewrites_only_affected_partitions(spark, tmp_path):
    completed_run = run(state="SUCCEEDED")
    stale_snapshot = {
        **completed_run,
        "state": "EXECUTING",
        "completed_time": None,
        "loaded_time": POLL_TIME,
    }
    history_df = history(
        spark, [run(at=DEFAULT_NOW - 5 * DAY), completed_run, stale_snapshot]
    )
    table = history_jobs.current_runs_table(spark, str(tmp_path))
    history_jobs.merge_daily_loads(table, history_df)
    assert values(table.read(), "state", "version_count") == [
        ("FAILED", 1),
        ("SUCCEEDED", 2),
    ]
    assert [path.rpartition("=")[2] for path in table.superseded()] == ["2024-12-03"]

    paths_before = list_paths(tmp_path)
    history_jobs.merge_daily_loads(table, history_df)
    assert list_paths(tmp_path) == paths_before


def test_daily_merge_accepts_later_same_day_rows_and_rejects_backdated_rows(
    spark, tmp_path
):
    first, second, third = (
        run(name, at=DEFAULT_NOW + hours * HOUR) for hours, name in enumerate("ABC")
    )
    table = history_jobs.current_runs_table(spark, str(tmp_path))
    for batch in ([first], [first, second], [third], [first, second, third]):
        history_jobs.merge_daily_loads(table, history(spark, batch))
    assert values(table.read(), "name", "version_count") == [
        ("A", 1),
        ("B", 1),
        ("C", 1),
    ]
    with pytest.raises(ValueError, match="differ from those merged"):
        history_jobs.merge_daily_loads(table, history(spark, [first, run("BACKDATED")]))


def upload(file_name: str, hour_offset: int, *lines: str) -> list[tuple]:
    return [
        (file_name, DEFAULT_NOW + hour_offset * HOUR, line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


def test_mapping_refresh_uses_latest_version_of_each_file(spark, tmp_path):
    upload_folder = UploadFolder(spark, str(tmp_path / "files"))
    table = StoredTable(spark, str(tmp_path / "mapping"), schemas.MAPPING)
    quarantine = StoredTable(spark, str(tmp_path / "broken"), mapping.MALFORMED_LINES)

    def refresh(label: str, *uploads: list[tuple]) -> list:
        upload_folder.publish(
            frame(spark, schemas.MAPPING_UPLOADS, sum(uploads, [])), label
        )
        mapping.refresh_mapping(
            upload_folder.lines(), label, table, quarantine, Teams()
        )
        return values(table.read(), "file_name", "task_name")

    unchanged_upload = upload("kept.csv", 0, "k")
    first_result = refresh(
        "1",
        upload("a.csv", 0, "old", '"open,x'),
        upload("emptied.csv", 0, "e"),
        unchanged_upload,
    )
    assert first_result == [("a.csv", "OLD"), ("emptied.csv", "E"), ("kept.csv", "K")]
    assert values(quarantine.read(), "line_text") == ['"open,x']

    new_upload = upload("b.csv", 1, "b")
    second_result = refresh(
        "2",
        upload("a.csv", 1, "new"),
        upload("emptied.csv", 1, ""),
        new_upload,
        unchanged_upload,
    )
    assert second_result == [("a.csv", "NEW"), ("b.csv", "B"), ("kept.csv", "K")]
    assert quarantine.read().count() == 0


def test_mapping_refresh_scans_small_files_once_and_compacts_output(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    parallelism = spark.sparkContext.defaultParallelism
    sheet_dir = tmp_path / "sheet"
    file_names = sorted(f"{i}.csv" for i in range(3 * parallelism))
    # Synthetic edge cases: a duplicate, a missing task name, a blank line and an unclosed quote.
    lines = ["a,,logistics", "a,,logistics", ",x", "", '"open,x']
    sheet_dir.mkdir()
    for name in file_names:
        (sheet_dir / name).write_text("\n".join(lines))
    table = StoredTable(spark, str(tmp_path / "mapping"), schemas.MAPPING)
    quarantine = StoredTable(spark, str(tmp_path / "broken"), mapping.MALFORMED_LINES)

    with work_of(spark) as metrics:
        mapping.refresh_mapping(
            read_sheet_lines(spark, str(sheet_dir)), "1", table, quarantine, Teams()
        )
        mapping.refresh_mapping(
            read_sheet_lines(spark, str(sheet_dir)), "1", table, quarantine, Teams()
        )
    assert values(quarantine.read(), "file_name", "line_text") == [
        (name, '"open,x') for name in file_names
    ]
    counts = table.read().groupBy("task_name", "db_schema", "team").count().collect()
    assert set(counts) == {
        ("A", None, "logistics", 2 * len(file_names)),
        (None, "x", "planning", len(file_names)),
    }
    assert len(table.read().inputFiles()) <= parallelism
    assert metrics.read == len(lines) * len(file_names)


def test_uploads_close_extend_and_reopen_ownership_periods(spark, tmp_path):
    uploads = [
        upload("a.csv", 0, "stays", "moves,,logistics", "returns"),
        upload("a.csv", 1, "stays", "moves,,planning")
        + upload("a.csv", 2, "stays", "moves", "returns"),
        upload("a.csv", 3, "stays", "stays", "returns"),
    ]
    table = mapping.ownership_table(spark, str(tmp_path))
    for label, lines in enumerate([*uploads, uploads[1] + uploads[2]]):
        mapping.merge_uploads(
            table, frame(spark, schemas.MAPPING_UPLOADS, lines), str(label), Teams()
        )
    assert values(
        table.read(), "task_name", "team", "valid_from", "valid_to", "upload_count"
    ) == [
        ("MOVES", "logistics", DEFAULT_NOW, DEFAULT_NOW + HOUR, 1),
        ("MOVES", "planning", DEFAULT_NOW + HOUR, DEFAULT_NOW + 3 * HOUR, 2),
        ("RETURNS", "planning", DEFAULT_NOW, DEFAULT_NOW + HOUR, 1),
        ("RETURNS", "planning", DEFAULT_NOW + 2 * HOUR, None, 2),
        ("STAYS", "planning", DEFAULT_NOW, None, 4),
    ]


def test_out_of_order_upload_is_rejected_or_quarantined(spark, tmp_path):
    table = mapping.ownership_table(spark, str(tmp_path / "periods"))
    quarantine = StoredTable(spark, str(tmp_path / "late"), schemas.MAPPING_UPLOADS)
    newer_upload = upload("a.csv", 2, "new")
    older_upload = upload("a.csv", 1, "old")
    mapping.merge_uploads(
        table, frame(spark, schemas.MAPPING_UPLOADS, newer_upload), "1", Teams()
    )
    uploads_df = frame(spark, schemas.MAPPING_UPLOADS, newer_upload + older_upload)
    with pytest.raises(ValueError, match="older than"):
        mapping.merge_uploads(table, uploads_df, "2", Teams())
    mapping.merge_uploads(table, uploads_df, "2", Teams(), quarantine)
    assert (
        values(table.read(), "task_name"),
        values(quarantine.read(), "line_text"),
    ) == (["NEW"], ["old"])


def test_calendar_rows_with_invalid_dates_are_quarantined(spark, tmp_path):
    rows = [("2024-02-29", "1"), ("2023-02-29", "1"), ("11/01/2024", "2"), (None, "3")]
    quarantine = StoredTable(spark, str(tmp_path), schemas.WORKDAY_CALENDAR)
    months_df = validate_calendar(
        frame(spark, schemas.WORKDAY_CALENDAR, rows), "check", quarantine
    )
    assert values(months_df, "wd1_date", "wd2_date", "missing_days") == [
        (date(2024, 2, 29), None, 28)
    ]
    assert values(quarantine.read(), "calendar_date") == [
        "11/01/2024",
        "2023-02-29",
        None,
    ]


def test_malformed_outbox_files_are_quarantined_with_raw_body(spark, tmp_path):
    valid_body = json.dumps(
        dict.fromkeys(schemas.FAILURE_MESSAGE.names, "x") | {"emails": []}
    )
    bodies = {"whole": valid_body, "cut": valid_body[:-1], "empty": "", "null": None}
    file_rows = [(path, "failure", DEFAULT_NOW, body) for path, body in bodies.items()]
    files_df = frame(spark, schemas.OUTBOX_FILES, file_rows)
    table = StoredTable(spark, str(tmp_path / "table"), outbox_import.SENT_ALERTS)
    quarantine = StoredTable(spark, str(tmp_path / "quarantine"), schemas.OUTBOX_FILES)

    outbox_import.import_failure_messages(files_df, "import", table, quarantine)
    assert values(table.read(), "file_path") == ["whole"]
    assert values(quarantine.read(), *schemas.OUTBOX_FILES.names) == sorted(
        file_rows[1:]
    )


def test_digests_are_exported_and_unrouted_alerts_are_quarantined(spark, tmp_path):
    entries = [
        {"team": team, "task_name": "TSK_A", "load_time": DEFAULT_NOW}
        for team in ("planning", "x", None)
    ]
    outbox = Outbox(spark, str(tmp_path / "outbox"), DIGEST)
    quarantine = StoredTable(
        spark, str(tmp_path / "quarantine"), schemas.FAILURE_LEDGER
    )
    ledger_df = frame(spark, schemas.FAILURE_LEDGER, entries)
    routes_df = frame(spark, schemas.TEAM_ROUTES, ROUTES)
    digests_df = send_digests(
        ledger_df, routes_df, "today", outbox, quarantine, BUSINESS_TIMEZONE
    )
    assert values(digests_df, "email") == sorted(dict(ROUTES)["planning"])
    assert values(outbox.read(), *DIGEST.names) == values(digests_df, *DIGEST.names)
    assert values(quarantine.read(), "team") == ["x", None]
