"""End-to-end tests of the failure job, from input files to outbox and ledger. Emails and errors are synthetic."""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock, call

import pytest
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.config import CsvDialect, FailureRules, Teams
from runwatch.functions.times import DAY, HOUR
from runwatch.jobs.failure_notifier import FailureNotifier
from runwatch.jobs.ledger_upkeep import compact_failure_ledger
from runwatch.jobs.mapping import MALFORMED_LINES, refresh_mapping
from runwatch.operators import messages
from runwatch.operators.alerts import exclude_notified_runs
from runwatch.operators.ordered import ROWS_PER_TASK
from runwatch.plans.failures import failure_job_restart
from runwatch.sources.sheet_files import mapping_table, read_sheet_lines
from runwatch.storage import commits
from runwatch.storage.tables import StoredTable
from tests.builders import (
    DEFAULT_NOW,
    POLL_TIME,
    ROUTES,
    failure_job,
    list_paths,
    frame,
    run,
    write_table,
)
from tests.comparison import values
from tests.measures import work_of


def sent(notifier: FailureNotifier) -> list[dict]:
    files = sorted(Path(notifier.locations.outbox).glob("*/*.json"))
    return [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]


def test_poll_sends_and_records_failure(spark, tmp_path):
    failure = run(
        query_id="q1",
        query_text="CALL A.P('é\n\"x\"')",
        error_message="Object 'T_1' missing: line 3",
        at=DEFAULT_NOW + timedelta(microseconds=1999),
    )
    notifier = failure_job(spark, tmp_path, [failure], [(" tsk_a ", None, "logistics")])
    result = notifier.poll(POLL_TIME)

    (message,) = sent(notifier)
    assert list(message.items()) == [
        ("emails", dict(ROUTES)["logistics"]),
        ("errorCode", "null"),
        ("errorMessage", "Object T_ missing line "),
        ("messageId", message["messageId"]),
        ("messageType", "TASK FAILED"),
        ("dbName", "PRD_MART"),
        ("schemaName", "PLANNING"),
        ("taskName", "TSK_A"),
        ("spName", "P('é\n\"x\"')"),
        ("timestamp", "2024-12-03 23:00:00.000 Los Angeles, USA"),
    ]
    columns = [
        "id",
        "error_code",
        "error_message",
        "completed_time",
        "team",
        "load_time",
    ]
    assert values(notifier.ledger.read(), *columns) == [
        (
            1,
            None,
            "Object T_1 missing: line 3",
            DEFAULT_NOW + timedelta(milliseconds=1),
            "logistics",
            POLL_TIME,
        )
    ]
    assert result.status_text == "Total Task Failed : 1"


def test_duplicates_fan_out_and_ids_are_ordered_by_query_id(spark, tmp_path):
    runs = [
        run(query_id=None, at=DEFAULT_NOW - HOUR),
        run(query_id="b"),
        run(query_id="b"),
    ]
    runs += [
        run("TSK_B", query_id="a", at=DEFAULT_NOW + HOUR),
        run("TSK_UNMAPPED"),
        run("tsk_a"),
    ]
    sheet = [
        ("TSK_A", None, None),
        ("TSK_B", None, "logistics"),
        ("TSK_B", None, "planning"),
    ]
    notifier = failure_job(spark, tmp_path, runs, sheet)
    oldest_first = [
        (row.id, row.query_id) for row in notifier.poll(POLL_TIME).alerts.collect()
    ]
    assert oldest_first == [(5, None), (3, "b"), (4, "b"), (1, "a"), (2, "a")]
    assert len({message["messageId"] for message in sent(notifier)}) == 5


def test_many_duplicates_get_consecutive_ids_and_unique_message_ids(spark, tmp_path):
    runs = [
        run(query_id="a"),
        *[run(query_id="b")] * (ROWS_PER_TASK + 5),
        run(query_id="c"),
    ]
    notifier = failure_job(spark, tmp_path, runs)
    alerts = notifier.poll(POLL_TIME).alerts
    assert values(alerts, "id", "query_id") == [
        (i, row["query_id"]) for i, row in enumerate(runs, 1)
    ]
    assert notifier.outbox.read().select("messageId").distinct().count() == len(runs)


def test_poll_is_idempotent(spark, tmp_path):
    runs = [
        run(query_id="q1"),
        run(state="SKIPPED"),
        run(query_id="q2", error_code="x" * 11),
    ]
    notifier = failure_job(spark, tmp_path, runs)
    assert notifier.poll(POLL_TIME).alert_count == 2
    paths_before = list_paths(tmp_path)
    assert notifier.poll(POLL_TIME).status_text == "Total Task Failed : 0"
    assert list_paths(tmp_path) == paths_before


def test_oversized_alerts_are_quarantined_once(spark, tmp_path):
    runs = [run(query_id="q1", error_code="x" * 11)]
    notifier = failure_job(spark, tmp_path, runs)
    notifier.poll(POLL_TIME - HOUR)
    write_table(tmp_path, "task_history", [*runs, run(query_id="q" * 51)])
    notifier.poll(POLL_TIME)
    assert values(notifier.quarantine.read(), "too_wide") == ["error_code", "query_id"]
    assert sent(notifier) == []


def test_restart_after_send_updates_ledger_without_resending(spark, tmp_path):
    interrupted = failure_job(spark, tmp_path, [run(query_id="q1")] * 2)
    interrupted.send(interrupted.prepare(POLL_TIME))
    restarted = FailureNotifier(spark, interrupted.locations)
    assert restarted.poll(POLL_TIME).alert_count == 2
    assert len(sent(restarted)) == restarted.ledger.read().count() == 2


def test_alert_resent_by_later_poll_keeps_message_id(spark, tmp_path):
    runs = [run(query_id="q2"), run(query_id="q1", at=POLL_TIME - HOUR)]
    interrupted = failure_job(spark, tmp_path, runs)
    interrupted.send(interrupted.prepare(DEFAULT_NOW))
    (first_message,) = sent(interrupted)

    FailureNotifier(spark, interrupted.locations).poll(POLL_TIME, resend=True)
    message_ids = [message["messageId"] for message in sent(interrupted)]
    assert len(message_ids) == 3 and message_ids.count(first_message["messageId"]) == 2
    assert values(interrupted.ledger.read(), "query_id") == ["q1", "q2"]


@pytest.mark.parametrize("was_sent", [False, True])
def test_restart_after_local_midnight_completes_pending_batch_once(
    spark, tmp_path, was_sent
):
    interrupted = failure_job(spark, tmp_path, [run(query_id="q1")])
    batch = interrupted.prepare(POLL_TIME)
    if was_sent:
        interrupted.send(batch)
    restarted = FailureNotifier(spark, interrupted.locations)
    assert [restarted.poll(POLL_TIME + 2 * HOUR).alert_count for _ in range(2)] == [
        1,
        0,
    ]
    assert values(restarted.ledger.read(), "query_id", "load_time") == [
        ("q1", POLL_TIME)
    ]
    assert len(sent(restarted)) == 1


def test_restart_query_detects_nondeterministic_message_ids(
    spark, tmp_path, monkeypatch
):
    failure_job(spark, tmp_path, [run(query_id="q1")])
    monkeypatch.setattr(messages, "message_id", F.uuid)
    assert values(
        failure_job_restart(spark, str(tmp_path)), "ledger_rows", "message_ids"
    ) == [(1, 2)]


def test_message_ids_can_be_random(spark, tmp_path):
    locations = failure_job(spark, tmp_path, [run(query_id="q1")]).locations
    notifier = FailureNotifier(spark, locations, FailureRules(random_ids=True))
    notifier.send(notifier.prepare(POLL_TIME))
    notifier.poll(POLL_TIME, resend=True)
    assert len({uuid.UUID(message["messageId"]) for message in sent(notifier)}) == 2


def test_poll_uses_mapping_refreshed_from_semicolon_csv_with_header(spark, tmp_path):
    locations = failure_job(
        spark, tmp_path, [run("TSK_A"), run("TSK;B"), run("TASK")]
    ).locations
    sheet_dir = tmp_path / "sheet"
    dialect = CsvDialect(";", header=True)
    sheet_dir.mkdir()
    (sheet_dir / "a.csv").write_text(
        'task;schema;team\n tsk_a;X,Y;logistics\n"open;;\n'
    )
    (sheet_dir / "b.csv").write_text('task;schema;team\n"TSK;B"\n')
    mapping = mapping_table(spark, str(tmp_path / "mapping"))
    quarantine = StoredTable(spark, str(tmp_path / "broken"), MALFORMED_LINES)
    refresh_mapping(
        read_sheet_lines(spark, str(sheet_dir), dialect),
        "first",
        mapping,
        quarantine,
        Teams(),
        dialect,
    )

    alerts = (
        FailureNotifier(spark, replace(locations, mapping=mapping.path))
        .poll(POLL_TIME)
        .alerts
    )
    assert values(alerts, "task_name", "team") == [
        ("TSK;B", "planning"),
        ("TSK_A", "logistics"),
    ]
    assert values(quarantine.read(), "line_text") == ['"open;;']
    for wrong_table_path in (quarantine.path, locations.routes):
        with pytest.raises(ValueError, match="lacks the columns"):
            FailureNotifier(spark, replace(locations, mapping=wrong_table_path)).poll(
                POLL_TIME
            )


def test_poll_keeps_shuffle_constant_and_lists_commits_once_as_ledger_grows(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    find_paths_spy = Mock(wraps=commits.find_paths)
    monkeypatch.setattr(commits, "find_paths", find_paths_spy)

    def measure_shuffle(ledger_size: int) -> int:
        notifier = failure_job(
            spark,
            tmp_path / str(ledger_size),
            [run(query_id="new"), run(query_id="q1"), run()],
        )
        rows = [
            {
                "query_id": f"q{n}" if n % 2 else None,
                "completed_time": DEFAULT_NOW - n * HOUR,
            }
            for n in range(ledger_size)
        ]
        notifier.ledger.append(frame(spark, schemas.FAILURE_LEDGER, rows), "earlier")
        find_paths_spy.reset_mock()
        with work_of(spark) as metrics:
            assert notifier.poll(POLL_TIME).alert_count == 2
        assert (
            find_paths_spy.call_args_list.count(
                call(spark, f"{notifier.ledger.path}/commit=*")
            )
            == 1
        )
        return metrics.shuffled

    assert 0 < measure_shuffle(10_000) == measure_shuffle(100) < 50


def test_nothing_is_recorded_if_sending_fails(spark, tmp_path):
    notifier = failure_job(spark, tmp_path, [run(query_id="q1")])
    Path(notifier.locations.outbox).write_text("a file where the folder should be")
    with pytest.raises(Exception, match="outbox"):
        notifier.poll(POLL_TIME)
    assert notifier.ledger.commits() == []


def test_each_poll_reloads_csv_mapping(spark, tmp_path):
    locations = failure_job(
        spark, tmp_path, [run("TSK_A"), run("TSK_B"), run("TSK_C")]
    ).locations
    sheet_dir = tmp_path / "sheet"
    sheet_dir.mkdir()
    (sheet_dir / "first.csv").write_text(
        'tsk_a,X.Y,logistics\r\n\r\n"TSK_B,X.Y,planning\r\n', "utf-8-sig"
    )
    notifier = FailureNotifier(
        spark, replace(locations, mapping=str(sheet_dir), mapping_format="csv")
    )
    assert values(notifier.poll(POLL_TIME).alerts, "task_name", "team") == [
        ("TSK_A", "logistics")
    ]

    (sheet_dir / "first.csv").write_text("TSK_B,X.Y,logistics,remark\n")
    (sheet_dir / "second.csv").write_text("TSK_C\n")
    alerts = notifier.poll(POLL_TIME).alerts
    assert values(alerts, "task_name", "team") == [
        ("TSK_B", "logistics"),
        ("TSK_C", "planning"),
    ]


def test_lookback_includes_failure_after_last_poll_of_day(spark, tmp_path):
    notifier = failure_job(spark, tmp_path, [run(at=POLL_TIME + HOUR / 2)])
    assert (
        notifier.poll(POLL_TIME).alert_count
        == notifier.poll(POLL_TIME + 17 * HOUR).alert_count
        == 0
    )
    lookback_notifier = FailureNotifier(
        spark, notifier.locations, FailureRules(lookback_days=1)
    )
    assert lookback_notifier.poll(POLL_TIME + 17 * HOUR).alert_count == 1


def test_timezone_and_message_format_are_configurable(spark, tmp_path):
    locations = failure_job(
        spark, tmp_path, [run(at=DEFAULT_NOW), run(at=POLL_TIME - HOUR)]
    ).locations
    rules = FailureRules(zone="Europe/Paris", zone_label=" Paris", null_text=None)
    notifier = FailureNotifier(spark, locations, rules)
    notifier.poll(POLL_TIME)
    (message,) = sent(notifier)
    assert (message["timestamp"], message["errorCode"]) == (
        "2024-12-04 08:00:00.000 Paris",
        None,
    )


def test_backfill_respects_lookback_and_is_idempotent(spark, tmp_path):
    notifier = failure_job(
        spark, tmp_path, [run(at=DEFAULT_NOW - age * DAY) for age in (1, 1, 2, 9)]
    )
    assert notifier.backfill(POLL_TIME, lookback_days=2).count() == 2
    assert sent(notifier) == []
    assert (
        notifier.backfill(POLL_TIME, lookback_days=None, notify=True).count()
        == len(sent(notifier))
        == 1
    )
    assert notifier.backfill(POLL_TIME, lookback_days=None).count() == 0


def test_schedule_replay_resumes_and_resets_ids_per_poll(spark, tmp_path):
    first_poll = POLL_TIME - 7 * HOUR
    runs = [
        run(query_id="a"),
        run(query_id="b"),
        run(query_id="a", loaded_time=POLL_TIME),
    ]
    notifier = failure_job(
        spark, tmp_path, [*runs, run(query_id="c", loaded_time=POLL_TIME)]
    )
    notifier.replay_schedule(until=first_poll)
    notifier.replay_schedule()
    assert notifier.replay_schedule().count() == 0
    assert values(notifier.ledger.read(), "load_time", "id", "query_id") == [
        (first_poll, 1, "a"),
        (first_poll, 2, "b"),
        (POLL_TIME, 1, "c"),
    ]


def test_compacted_ledger_still_excludes_notified_runs(spark, tmp_path):
    notifier = failure_job(
        spark, tmp_path, [run(query_id="q1")] * 3 + [run(state="SKIPPED")] * 2
    )
    notifier.poll(POLL_TIME)
    assert values(compact_failure_ledger(notifier.ledger), "id", "copies") == [
        (1, 3),
        (4, 2),
    ]
    assert values(compact_failure_ledger(notifier.ledger), "id", "copies") == [
        (1, 1),
        (4, 1),
    ]
    assert (
        notifier.ledger.read().count() == 2
        and notifier.poll(POLL_TIME).alert_count == 0
    )


@pytest.mark.parametrize(
    ("recorded", "null_safe", "strict"),
    [
        ([], ["a", "b", None], ["a", "b", None]),
        (["a"], ["b", None], ["b"]),
        (["a", None], ["b", None], []),
    ],
)
def test_null_query_ids_in_null_safe_and_strict_modes(
    spark, recorded, null_safe, strict
):
    def build_ledger_df(query_ids, task_name):
        rows = [
            {"query_id": q, "task_name": task_name, "completed_time": DEFAULT_NOW}
            for q in query_ids
        ]
        return frame(spark, schemas.FAILURE_LEDGER, rows)

    runs = build_ledger_df(["a", "b", None], "TSK_A")
    ledger = build_ledger_df(recorded, "TSK_OTHER")
    assert values(exclude_notified_runs(runs, ledger), "query_id") == null_safe
    assert (
        values(exclude_notified_runs(runs, ledger, null_safe_ids=False), "query_id")
        == strict
    )
