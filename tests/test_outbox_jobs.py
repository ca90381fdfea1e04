"""Tests for outbox ingestion, reconciliation and resend jobs. The corrupt files are synthetic."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

from runwatch import schemas
from runwatch.functions.times import DAY
from runwatch.jobs.outbox_import import ingest_outboxes, unreadable_files_table
from runwatch.jobs.resends import resend_lost_alerts, resend_lost_notices
from runwatch.operators.outbox_files import split_json_lines
from runwatch.plans.completion import success_message_export
from runwatch.plans.outbox import outbox_folder_import
from runwatch.reports.audits import reconcile_notices
from runwatch.sources.outbox_folders import list_outbox, restore_outbox
from runwatch.sources.tables import DataFolder
from runwatch.storage.outbox import Outbox, failure_outbox, success_outbox
from runwatch.storage.tables import StoredTable
from tests.builders import (
    DEFAULT_NOW,
    POLL_TIME,
    completion_job,
    failure_job,
    list_paths,
    frame,
    run,
    successes,
    write_table,
)
from tests.comparison import values

SAME_MESSAGE_GRAPHS = [(root, "Done", ["close@example.com"]) for root in ("a", "b")]


def collect(
    spark, base_dir: Path, failures: str = "failure", notices: str = "success"
) -> StoredTable:
    return ingest_outboxes(
        spark,
        str(base_dir / failures),
        str(base_dir / notices),
        str(base_dir / "files"),
    )


def build_same_message_job(spark, base_dir: Path):
    """Build a completion job for two completed graphs with identical message text."""
    job = completion_job(spark, base_dir, successes("a", 8) + successes("b", 8))
    write_table(base_dir, "watched_graphs", SAME_MESSAGE_GRAPHS)
    return job


def test_restore_outbox_preserves_exact_body(spark, tmp_path):
    body = ' {"a": "é\\n"}\r\n\n'
    files_df = frame(
        spark,
        schemas.OUTBOX_FILES,
        [("1", "failure", DEFAULT_NOW, body), ("2", "success", DEFAULT_NOW, body)],
    )
    for kind in ("failure", "success"):
        restore_outbox(files_df, str(tmp_path / "with space" / kind), kind)
    (plain_file,), (gzip_file,) = tmp_path.glob("*/failure/*"), tmp_path.glob(
        "*/success/*"
    )
    assert (
        plain_file.read_bytes()
        == gzip.decompress(gzip_file.read_bytes())
        == body.encode()
    )


def test_ingestion_is_incremental_and_quarantines_unreadable_files(spark, tmp_path):
    def write_file(name: str, content: bytes) -> None:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)

    write_file("failure/a.json", b"same")
    write_file(
        "failure/commit=000000001.append.stopped/b.json",
        b"of an export that never finished",
    )
    assert values(collect(spark, tmp_path).read(), "body") == ["same"]

    write_file("failure/deep/c.json", b"same")
    write_file("success/d.json.gz", gzip.compress(b"{cut"))
    corrupt_contents = [b"\xff\xfe", b"plain", gzip.compress(b"whole")[:-5]]
    for name, content in zip(
        ["failure/e.json", "success/f.json.gz", "success/g.json.gz"], corrupt_contents
    ):
        write_file(name, content)
    table = collect(spark, tmp_path)
    assert values(table.read(), "kind", "body") == [
        ("failure", "same"),
        ("failure", "same"),
        ("success", "{cut"),
    ]
    assert values(
        unreadable_files_table(spark, table.path).read(), "content"
    ) == sorted(corrupt_contents)

    paths_before = list_paths(tmp_path)
    collect(spark, tmp_path)
    assert list_paths(tmp_path) == paths_before


def test_list_outbox_matches_binary_file_source_without_file_index(spark, tmp_path):
    outbox_dir = tmp_path / "out box%41"
    names = [
        "a.json",
        "b/c d%20.json",
        "b/e/f/g.json",
        "_h=1/i.json",
        ".j",
        "_k/l.json",
        "m.json._COPYING_",
        "empty",
    ]
    for name in names:
        (outbox_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (outbox_dir / name).write_text(name.removeprefix("empty"))
    files_df = list_outbox(spark, str(outbox_dir), "failure")
    binary_files_df = spark.read.load(
        str(outbox_dir), "binaryFile", recursiveFileLookup=True
    )
    expected = values(binary_files_df, "path", "modificationTime", "content")
    assert (
        values(files_df, "file_path", "written_time", "content") == expected
        and len(expected) == 4
    )
    assert files_df.inputFiles() == []


def test_ingestion_supports_hadoop_only_paths(spark, tmp_path, mounted_path):
    (tmp_path / "failure").mkdir()
    for name in "abb":
        (tmp_path / "failure" / name).write_text(name)
        table = ingest_outboxes(
            spark,
            f"{mounted_path}/failure",
            f"{mounted_path}/success",
            str(tmp_path / "files"),
        )
    assert values(table.read(), "body") == ["a", "b"]


def test_folder_round_trip_preserves_message_bodies(spark, messy_folder):
    source_df = DataFolder(spark, messy_folder).outbox_files.filter(
        "kind != 'other' AND body != ''"
    )
    imported_df = outbox_folder_import(spark, messy_folder)
    assert values(imported_df, "kind", "body") == values(source_df, "kind", "body")
    assert set(Counter(values(imported_df.dropna(), "file_path")).values()) == {1}


def test_reconciliation_flags_only_missing_or_duplicate_messages(spark, tmp_path):
    job = build_same_message_job(spark, tmp_path)
    job.check(POLL_TIME)
    files_df = collect(spark, tmp_path, notices="outbox").read()

    def get_findings(outbox_df) -> list[tuple]:
        mismatches_df = reconcile_notices(job.ledger.read(), outbox_df, job.graphs())
        return values(mismatches_df, "ledger_rows", "message_count", "finding")

    assert get_findings(files_df) == []
    assert get_findings(files_df.filter("file_path LIKE '%root_task_id=a/%'")) == [
        (2, 1, "not_sent")
    ]
    assert get_findings(
        files_df.union(files_df.withColumn("file_path", files_df.kind))
    ) == [(2, 3, "possible_copy")]


def test_export_result_omits_unwritten_messages(spark, tmp_path, monkeypatch):
    build_same_message_job(spark, tmp_path)
    original_send = Outbox.send
    predicate = "root_task_id = 'b'"
    monkeypatch.setattr(
        Outbox,
        "send",
        lambda outbox, rows, label: original_send(
            outbox, rows.filter(predicate), label
        ),
    )
    assert values(success_message_export(spark, str(tmp_path)), "root_task_id") == ["b"]


def test_alerts_are_resent_unless_later_file_covers_all_recipients(spark, tmp_path):
    def build_file_row(
        task: str,
        written_time=DEFAULT_NOW,
        emails=("b@example.com", "a@example.com", "c@example.com"),
    ) -> tuple:
        payload = dict.fromkeys(["dbName", "schemaName", "spName", "errorCode"], "null")
        return (
            task,
            "failure",
            written_time,
            json.dumps(
                payload | {"taskName": task, "errorMessage": "E", "emails": emails}
            ),
        )

    tasks = ["COVERED", "EARLY", "PARTLY", "LOST", "LOST"]
    entries = [
        {
            "task_name": task,
            "error_message": "E1",
            "team": "planning",
            "load_time": DEFAULT_NOW,
        }
        for task in tasks
    ]
    ledger_df = frame(
        spark,
        schemas.FAILURE_LEDGER,
        [*entries, {"team": "planning"}, {"team": "x", "load_time": DEFAULT_NOW}],
    )
    file_rows = [
        build_file_row("COVERED"),
        build_file_row("EARLY", DEFAULT_NOW - timedelta(microseconds=1)),
        build_file_row("PARTLY", emails=["a@example.com"]),
    ]
    routes_df = frame(
        spark,
        schemas.TEAM_ROUTES,
        [("planning", ["a@example.com", None, "b@example.com"])],
    )
    outbox = failure_outbox(spark, str(tmp_path / "outbox"))
    quarantine = StoredTable(
        spark, str(tmp_path / "quarantine"), schemas.FAILURE_LEDGER
    )
    inputs = (
        ledger_df,
        frame(spark, schemas.OUTBOX_FILES, file_rows),
        routes_df,
        outbox,
        quarantine,
    )

    resent_df = resend_lost_alerts(*inputs, POLL_TIME)
    assert values(resent_df, "taskName", "lost_rows") == [
        ("EARLY", 1),
        ("LOST", 2),
        ("PARTLY", 1),
    ]
    assert values(outbox.read(), *outbox.schema.names[1:]) == values(
        resent_df, *outbox.schema.names[1:]
    )
    assert values(quarantine.read(), "team") == ["planning", "x"]
    paths_before = list_paths(tmp_path)
    assert (
        resend_lost_alerts(*inputs, POLL_TIME + DAY).isEmpty()
        and list_paths(tmp_path) == paths_before
    )


def test_no_alerts_are_resent_after_successful_poll(spark, tmp_path):
    job = failure_job(
        spark, tmp_path, [run(query_id=f"q{n}", error_code=str(n)) for n in range(20)]
    )
    job.poll(POLL_TIME)
    files_df = split_json_lines(collect(spark, tmp_path, failures="outbox").read())
    quarantine = StoredTable(spark, str(tmp_path / "unrouted"), schemas.FAILURE_LEDGER)
    assert files_df.count() == 20
    resent_df = resend_lost_alerts(
        job.ledger.read(), files_df, job.routes(), job.outbox, quarantine, POLL_TIME
    )
    assert resent_df.isEmpty()


def test_notices_are_resent_when_none_is_confirmed_for_graph_and_date(spark, tmp_path):
    graphs_df = frame(
        spark,
        schemas.WATCHED_GRAPHS,
        [*SAME_MESSAGE_GRAPHS, ("c", *SAME_MESSAGE_GRAPHS[0][1:])],
    )
    # Three ledger rows match a single file at poll time. Graph c also has an earlier notice with its own file.
    ledger_rows = [
        (1, "wd2", DEFAULT_NOW, 8, POLL_TIME, "a"),
        (2, "WD2", DEFAULT_NOW, 8, POLL_TIME, "b"),
        (3, "WD2", DEFAULT_NOW, 8, POLL_TIME, "c"),
    ]
    ledger_rows += [
        (4, "WD2", DEFAULT_NOW, 8, DEFAULT_NOW, "c"),
        (5, "WD1", DEFAULT_NOW, 8, DEFAULT_NOW, "a"),
        (6, None, DEFAULT_NOW - DAY, 8, DEFAULT_NOW, "a"),
    ]
    message = {
        "emails": ["close@example.com"],
        "messageType": "WD2 Updated4",
        "taskName": "Done",
    }
    timestamps = ["2024-12-03 23:00:00.000", "2024-12-03 12:00:00.000"]
    file_rows = [
        (ts, "success", POLL_TIME, json.dumps(message | {"timestamp": ts}))
        for ts in timestamps
    ]
    inputs = (
        frame(spark, schemas.SUCCESS_LEDGER, ledger_rows),
        frame(spark, schemas.OUTBOX_FILES, file_rows),
        graphs_df,
    )
    outbox = success_outbox(spark, str(tmp_path))

    assert values(
        resend_lost_notices(*inputs, outbox),
        "root_task_id",
        "local_date",
        "messageType",
        "timestamp",
    ) == [(root, date(2024, 12, 3), "WD2 Updated4", timestamps[0]) for root in "ab"]
    (message_file,) = tmp_path.glob("*/root_task_id=a/local_date=2024-12-03/*.json.gz")
    assert (
        list(json.loads(gzip.decompress(message_file.read_bytes())))
        == schemas.SUCCESS_MESSAGE.names
    )
    assert resend_lost_notices(*inputs, outbox).isEmpty() and len(outbox.commits()) == 1
