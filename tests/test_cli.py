"""End-to-end tests for each CLI command."""

from __future__ import annotations

from dataclasses import asdict, replace

import pytest

from runwatch.cli import main
from runwatch.jobs.history import current_runs_table
from runwatch.plans import discover_queries
from runwatch.sources.tables import ingested_history_table
from runwatch.streaming.health import TaskHealthMonitor
from tests.builders import completion_job, failure_job, run, successes, write_table
from tests.comparison import values

AT_OPTION = "--at=2024-12-03T23:00-08:00"


@pytest.fixture
def command(spark, capsys):
    def run_command(*args: str, **options) -> str:
        main(
            [
                *args,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_poll_backfill_and_compact_failure_ledger(spark, tmp_path, command):
    runs = [run(query_id="q1")] * 2 + [run(query_id="q2", database_name="OTHER")]
    paths = asdict(failure_job(spark, tmp_path, runs).locations)
    command(
        "setup-ledger",
        "failure",
        ledger=paths["ledger"],
        quarantine=paths["quarantine"],
    )
    assert command("poll-failures", AT_OPTION, **paths) == "Total Task Failed : 2\n"
    assert (
        command("backfill-failures", "--databases", "OTHER", **paths)
        == "Alerts recorded: 1\n"
    )
    assert command("compact-ledger", ledger=paths["ledger"]) == "Rows kept: 2\n"

    digest_options = {
        "outbox": tmp_path / "digests",
        "quarantine": tmp_path / "unrouted",
        "date": "2024-12-03",
    }
    output = command(
        "send-digests", ledger=paths["ledger"], routes=paths["routes"], **digest_options
    )
    assert output == "Digests: 3\n"


def test_refresh_mapping_reports_malformed_lines(tmp_path, command):
    # The second line is intentionally malformed.
    (tmp_path / "sheet.csv").write_text('tsk_a,X.Y,logistics\n"unclosed,X.Y\n')
    paths = {
        "mapping": tmp_path / "sheet.csv",
        "table": tmp_path / "table",
        "quarantine": tmp_path / "q",
    }
    assert command("refresh-mapping", label=1, **paths) == "Broken lines: 1\n"


def test_check_and_backfill_completion(spark, tmp_path, command):
    paths = asdict(
        completion_job(spark, tmp_path, successes("a", 3) + successes("b", 9)).locations
    )
    assert "OVER_COUNT" in command("completion-status", AT_OPTION, **paths)
    assert (
        command("check-completion", AT_OPTION, "--expected=3", **paths)
        == "Notices sent: 1\n"
    )
    assert (
        command("backfill-completion", "--at-least", **paths) == "Notices recorded: 1\n"
    )


def test_stream_and_ingest_history_directory(spark, tmp_path, command):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    runs = [run(), *successes("graph", 8)]
    write_table(input_dir, "task_history", runs)
    job_factories = {
        "stream-failures": failure_job,
        "stream-completion": completion_job,
    }
    for name, make_job in job_factories.items():
        notifier = make_job(spark, tmp_path / name, runs)
        paths = asdict(replace(notifier.locations, history=input_dir))
        command(name, checkpoint=tmp_path / name / "checkpoint", **paths)
        assert notifier.ledger.read().count() == 1

    command(
        "monitor",
        "health",
        history=input_dir,
        table=tmp_path / "health",
        checkpoint=tmp_path / "c",
    )
    assert "FAILING" in values(
        TaskHealthMonitor(spark, str(tmp_path / "health")).read(), "health"
    )
    command(
        "ingest-history",
        load=input_dir,
        label=1,
        table=tmp_path / "days",
        quarantine=tmp_path / "q",
    )
    assert ingested_history_table(spark, str(tmp_path / "days")).read().count() == 9
    command("merge-history", load=input_dir, label=1, table=tmp_path / "current")
    assert current_runs_table(spark, str(tmp_path / "current")).read().count() == 9


def test_list_and_run_queries(spark, tmp_path, small_folder, command):
    assert [line.split()[0] for line in command("queries").splitlines()] == list(
        discover_queries()
    )
    assert "scope_level" in command("query", "failure_rollup", data=small_folder)
    command("query", "failure_status", data=small_folder, output=tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_rejects_timestamp_without_utc_offset(spark, tmp_path, command):
    paths = asdict(failure_job(spark, tmp_path, []).locations)
    with pytest.raises(SystemExit):
        command("poll-failures", "--at=2024-12-03T23:00", **paths)


def test_import_outboxes_and_resend_unsent_backfill_entries(spark, tmp_path, command):
    runs = [
        run(query_id="q1"),
        run(query_id="q2", error_code="never sent", database_name="OTHER"),
    ]
    alert_paths = asdict(failure_job(spark, tmp_path / "alerts", runs).locations)
    notice_paths = asdict(
        completion_job(
            spark, tmp_path / "notices", successes("a", 8) + successes("b", 9)
        ).locations
    )
    command("poll-failures", AT_OPTION, **alert_paths)
    command("backfill-failures", AT_OPTION, "--databases", "OTHER", **alert_paths)
    command("check-completion", AT_OPTION, **notice_paths)
    command("backfill-completion", AT_OPTION, "--at-least", **notice_paths)

    files_path = tmp_path / "files"
    outbox_paths = {
        "failure_outbox": alert_paths["outbox"],
        "success_outbox": notice_paths["outbox"],
    }
    alert_paths = {
        name: alert_paths[name] for name in ("ledger", "routes", "outbox")
    } | {"quarantine": tmp_path / "unrouted"}
    notice_paths = {name: notice_paths[name] for name in ("ledger", "graphs", "outbox")}
    for file_count, resent_count in ((2, 1), (4, 0)):
        assert (
            command("import-outboxes", files=files_path, **outbox_paths)
            == f"Files: {file_count}, unreadable: 0\n"
        )
        assert (
            command("resend-alerts", files=files_path, **alert_paths)
            == f"Alerts resent: {resent_count}\n"
        )
        assert (
            command("resend-notices", files=files_path, **notice_paths)
            == f"Notices resent: {resent_count}\n"
        )
