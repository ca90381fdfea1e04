"""End-to-end tests for the completion job, from input files to outbox and ledger. Email addresses are synthetic."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest

from runwatch import schemas
from runwatch.config import CompletionRules
from runwatch.functions.times import DAY, HOUR
from runwatch.jobs.completion_notifier import CompletionNotifier
from tests.builders import (
    DEFAULT_NOW,
    POLL_TIME,
    completion_job,
    list_paths,
    frame,
    successes,
)
from tests.comparison import values

GRAPH_RUNS = [
    *successes("seven", 7),
    *successes("eight", 8),
    *successes("nine", 9),
    *successes("rerun", 7),
    *successes("rerun", 1),
]


def sent(notifier: CompletionNotifier) -> list[dict]:
    files = Path(notifier.locations.outbox).glob(
        "*/root_task_id=*/local_date=*/*.json.gz"
    )
    return [
        json.loads(line)
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]


def test_check_notifies_once_per_graph(spark, tmp_path):
    notifier = completion_job(spark, tmp_path, successes("eight", 8))
    notifier.ledger.append(
        frame(spark, schemas.SUCCESS_LEDGER, [{"id": 41}]), "earlier"
    )
    recorded_rows = values(notifier.check(POLL_TIME), *schemas.SUCCESS_LEDGER.names)
    assert recorded_rows == [(42, "WD2", DEFAULT_NOW, 8, POLL_TIME, "eight")]
    assert [list(message.items()) for message in sent(notifier)] == [
        [
            ("emails", ["close@example.com"]),
            ("successMessage", "SuccessMessage"),
            ("messageType", "WD2 Updated4"),
            ("taskName", "eight is done"),
            ("timestamp", "2024-12-03 23:00:00.000"),
        ]
    ]
    paths_before = list_paths(tmp_path)
    assert notifier.check(POLL_TIME + HOUR / 2).count() == 0
    assert list_paths(tmp_path) == paths_before


@pytest.mark.parametrize(
    ("rules", "announced"),
    [
        (CompletionRules(), ["eight", "rerun"]),
        (CompletionRules(distinct_tasks=True), ["eight"]),
        (CompletionRules(at_least=True), ["eight", "nine", "rerun"]),
        (CompletionRules(expected=7), ["seven"]),
        (CompletionRules(workdays=(1, 3)), []),
    ],
)
def test_completion_rules_select_graphs_to_notify(spark, tmp_path, rules, announced):
    notifier = completion_job(spark, tmp_path, GRAPH_RUNS, rules)
    assert values(notifier.prepare(POLL_TIME).rows, "root_task_id") == announced


@pytest.mark.parametrize(
    "restart", [POLL_TIME, POLL_TIME + 2 * HOUR], ids=["same day", "next day"]
)
def test_restart_after_send_updates_ledger_without_resending(spark, tmp_path, restart):
    interrupted_notifier = completion_job(spark, tmp_path, GRAPH_RUNS)
    interrupted_notifier.send(interrupted_notifier.prepare(POLL_TIME))
    restarted_notifier = CompletionNotifier(spark, interrupted_notifier.locations)
    restarted_notifier.check(restart)
    assert (
        len(sent(restarted_notifier)) == restarted_notifier.ledger.read().count() == 2
    )


def test_status_distinguishes_all_five_outcomes(spark, tmp_path):
    notifier = completion_job(spark, tmp_path, GRAPH_RUNS)
    notice = {"id": 1, "root_task_id": "rerun", "completed_time": DEFAULT_NOW}
    notifier.ledger.append(frame(spark, schemas.SUCCESS_LEDGER, [notice]), "earlier")
    format_message = "Already Mail sent for WD22024-12-03 | Or Task in progress with Count: {}/8".format
    assert values(notifier.status(POLL_TIME), "root_task_id", "status", "message") == [
        ("eight", "SENT", None),
        ("nine", "OVER_COUNT", format_message(9)),
        ("rerun", "ALREADY_SENT", format_message(0)),
        ("seven", "IN_PROGRESS", format_message(7)),
    ]
    assert set(values(notifier.status(POLL_TIME + DAY), "status", "message")) == {
        ("NOT_DUE", None)
    }


def test_backfill_is_idempotent(spark, tmp_path):
    notifier = completion_job(
        spark, tmp_path, successes("b", 8, DEFAULT_NOW - DAY) + successes("a", 8)
    )
    recorded_df = notifier.backfill(POLL_TIME + 5 * DAY, lookback_days=None)
    assert values(recorded_df, "id", "day", "root_task_id") == [
        (1, "WD1", "b"),
        (2, "WD2", "a"),
    ]
    assert notifier.backfill(POLL_TIME + 5 * DAY, lookback_days=None).count() == 0
    assert sent(notifier) == []


@pytest.mark.parametrize(
    "rules", [CompletionRules(), CompletionRules(distinct_tasks=True, at_least=True)]
)
def test_schedule_replay_matches_sequential_checks(spark, tmp_path, rules):
    runs = [
        *GRAPH_RUNS,
        *successes("seven", 8, DEFAULT_NOW + HOUR),
        *successes("late", 8, DEFAULT_NOW + HOUR / 2),
    ]
    live_notifier = completion_job(spark, tmp_path / "live", runs, rules)
    for check_time in (DEFAULT_NOW, DEFAULT_NOW + HOUR):
        live_notifier.check(check_time)

    replay_notifier = completion_job(spark, tmp_path / "replayed", runs, rules)
    replay_notifier.replay_schedule(HOUR, until=DEFAULT_NOW)
    replay_notifier.replay_schedule(HOUR)
    columns = schemas.SUCCESS_LEDGER.names
    assert values(replay_notifier.ledger.read(), *columns) == values(
        live_notifier.ledger.read(), *columns
    )
    assert set(values(live_notifier.ledger.read(), "load_time")) == {
        DEFAULT_NOW,
        DEFAULT_NOW + HOUR,
    }
