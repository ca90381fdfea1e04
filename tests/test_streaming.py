"""Tests for streaming jobs across micro-batches, restarts and crashes. The malformed JSON body is synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.config import CompletionRules
from runwatch.functions.times import DAY, HOUR
from runwatch.plans import streams
from runwatch.sources.tables import DataFolder
from runwatch.streaming.alerts import build_alert_batch, start_failure_alerts
from runwatch.streaming.completion import start_completion_notices
from runwatch.streaming.deadlines import EVENTS, AlertDeadlineMonitor
from runwatch.streaming.dedup import FailureDeduplicator
from runwatch.streaming.deliveries import DeliveryTracker
from runwatch.streaming.health import TaskHealthMonitor
from runwatch.streaming.rates import FailureRateMonitor
from runwatch.streaming.replay import ReplayFeed, replay
from runwatch.streaming.runner import StreamOptions, await_all, read_file_stream
from runwatch.streaming.stuck import StuckRunMonitor
from tests.builders import (
    DEFAULT_NOW,
    build_arrow_table,
    completion_job,
    failure_job,
    frame,
    history,
    run,
    successes,
    utc,
    write_table,
)
from tests.comparison import query_duckdb, assert_equals_sql, records, values
from tests.measures import work_of


class StreamingJobHarness:
    """Run a streaming job on a source directory. Each delivery writes a file and runs the job until it terminates."""

    def __init__(self, spark, folder: Path, start, schema=schemas.TASK_HISTORY):
        self.spark = spark
        self.folder = folder / "inbox"
        self.start = start
        self.schema = schema
        self.options = StreamOptions(str(folder / "checkpoint"))
        self.folder.mkdir()

    def deliver(self, *rows) -> list:
        if rows:
            file_path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
            pq.write_table(build_arrow_table(self.schema, rows), file_path)
        stream_df = read_file_stream(self.spark, str(self.folder), self.schema)
        queries = self.start(stream_df, options=self.options)
        await_all(queries)
        return queries

    def deliver_with_crash(self, table, after_writing: bool, *rows) -> None:
        """Deliver ``rows``, crash the job on its next append to ``table``, then restart it."""
        original_append = table.append

        def failing_append(*args) -> None:
            if after_writing:
                original_append(*args)
            raise OSError("the job dies here")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(table, "append", failing_append)
            with pytest.raises(StreamingQueryException, match="the job dies here"):
                self.deliver(*rows)
        self.deliver()


@pytest.mark.parametrize("after_writing", [False, True])
def test_replayed_batch_alerts_exactly_once(spark, tmp_path, after_writing):
    notifier = failure_job(spark, tmp_path, [])
    harness = StreamingJobHarness(
        spark, tmp_path, partial(start_failure_alerts, notifier=notifier)
    )
    harness.deliver_with_crash(
        notifier.ledger, after_writing, run(query_id="q1"), run(query_id="q1")
    )
    assert notifier.ledger.read().count() == notifier.outbox.read().count() == 1


def test_alerts_use_current_mapping_and_ignore_reloaded_rows(spark, tmp_path):
    notifier = failure_job(spark, tmp_path, [])
    start = partial(
        start_failure_alerts, notifier=notifier, since=DEFAULT_NOW - 60 * DAY
    )
    harness = StreamingJobHarness(spark, tmp_path, start)
    harness.deliver(
        run(state="SKIPPED"),
        run(query_id="before the start", at=DEFAULT_NOW - 61 * DAY),
    )
    write_table(
        tmp_path,
        "team_mapping_raw",
        [("TSK_A", None, None), ("TSK_B", None, "logistics")],
    )
    harness.deliver(
        run(state="SKIPPED"), run("TSK_B", query_id="late", at=DEFAULT_NOW - 30 * DAY)
    )
    ledger_rows = values(notifier.ledger.read(), "query_id", "team")
    assert ledger_rows == [("late", "logistics"), (None, "planning")]
    assert values(notifier.outbox.read(), "taskName") == ["TSK_A", "TSK_B"]


def test_completion_notice_is_sent_in_batch_that_reaches_threshold(spark, tmp_path):
    runs = successes("graph", 10)
    notifier = completion_job(spark, tmp_path, runs)
    harness = StreamingJobHarness(
        spark, tmp_path, partial(start_completion_notices, notifier=notifier)
    )
    harness.deliver(*runs[:7])
    assert notifier.outbox.commits() == []
    harness.deliver_with_crash(notifier.ledger, False, *runs[7:9])
    harness.deliver(runs[9])
    assert values(notifier.ledger.read(), "id", "count_task") == [(1, 9)]
    assert notifier.outbox.read().count() == 1


def test_completion_stream_supports_distinct_task_count(spark, tmp_path):
    runs = successes("graph", 8)
    notifier = completion_job(
        spark, tmp_path, runs, CompletionRules(distinct_tasks=True)
    )
    harness = StreamingJobHarness(
        spark, tmp_path, partial(start_completion_notices, notifier=notifier)
    )
    harness.deliver(*runs[:7], runs[0])
    assert notifier.outbox.commits() == []
    harness.deliver(runs[1], runs[7])
    assert values(notifier.ledger.read(), "count_task") == [8]


def test_distinct_task_count_is_exact_at_high_cardinality(spark, tmp_path):
    runs = successes("graph", 20_000)
    notifier = completion_job(
        spark, tmp_path, runs[:1], CompletionRules(distinct_tasks=True, expected=20_000)
    )
    harness = StreamingJobHarness(
        spark, tmp_path, partial(start_completion_notices, notifier=notifier)
    )
    harness.deliver(*runs[1:])
    assert notifier.outbox.commits() == []
    harness.deliver(*runs[:5])
    assert values(notifier.ledger.read(), "count_task") == [20_000]


def test_alert_batch_does_not_shuffle_large_ledger(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    notifier = failure_job(spark, tmp_path, [])
    ledger_df = frame(
        spark,
        schemas.FAILURE_LEDGER,
        [{"query_id": f"q{n}", "completed_time": DEFAULT_NOW} for n in range(3000)],
    )
    for label in ("poll-earlier", "stream-earlier"):
        notifier.ledger.append(ledger_df, label)
    with work_of(spark) as metrics:
        assert (
            build_alert_batch(
                history(spark, [run(query_id="q1"), run(query_id="new")]),
                notifier,
                DEFAULT_NOW,
            ).size
            == 1
        )
    assert 0 < metrics.shuffled < 50


def test_single_row_health_batch_updates_only_affected_task(spark, tmp_path):
    job = TaskHealthMonitor(spark, str(tmp_path))
    job.health.fold_after = 2
    job.apply(history(spark, [run(f"TSK_{n}") for n in range(2000)]), "many")
    with work_of(spark) as metrics:
        job.apply(history(spark, [run("TSK_7", at=DEFAULT_NOW + HOUR)]), "one")
    assert metrics.shuffled < 50 and metrics.written == 2

    job.apply(history(spark, [run("TSK_7", "SUCCEEDED", DEFAULT_NOW)]), "folding")
    assert values(job.read().filter("name = 'TSK_7'"), "open_failures") == [1]
    assert job.failures.live_writes() == 1 and job.failures.read().count() == 2000


def test_single_row_deadline_batch_processes_only_affected_query_id_and_dates(
    spark, tmp_path
):
    job = AlertDeadlineMonitor(spark, str(tmp_path))
    job.apply(
        frame(
            spark,
            EVENTS,
            [(f"q{n}", DEFAULT_NOW - n % 10 * DAY, True) for n in range(2000)],
        ),
        "many",
    )
    with work_of(spark) as metrics:
        job.apply(frame(spark, EVENTS, [("q0", DEFAULT_NOW + 12 * HOUR, False)]), "one")
    assert metrics.read < 500 and metrics.shuffled < 50 and metrics.written == 2
    assert values(job.read().filter("NOT deadline_missed"), "query_id") == ["q0"]


def test_single_row_stuck_run_batch_updates_only_affected_run(spark, tmp_path):
    job = StuckRunMonitor(spark, str(tmp_path / "job"))
    harness = StreamingJobHarness(spark, tmp_path, job.start)
    harness.deliver(*[run(f"TSK_{n}", "EXECUTING", None) for n in range(2000)])
    (query,) = harness.deliver(run("TSK_7", "SUCCEEDED"))
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    assert (
        job.findings.read(lambda label: label.endswith("-1")).count() == 1
        and job.read().count() == 1999
    )


def test_streaming_notices_match_groups_whose_final_count_meets_threshold(
    spark, messy_folder
):
    sql = "SELECT root_task_id, local_date, day, count(*) AS n FROM unannounced GROUP BY ALL HAVING n >= 8"
    final_counts = {
        (*list(row.values())[:3],): row["n"] for row in query_duckdb(messy_folder, sql)
    }
    notices = [
        list(row.values())
        for row in records(streams.stream_daily_completion(spark, messy_folder))
    ]
    assert sorted(tuple(notice[:3]) for notice in notices) == sorted(final_counts)
    assert notices and all(
        8 <= count <= final_counts[tuple(key)] for *key, count in notices
    )


def test_deduplicator_drops_duplicates_and_evicts_expired_state(spark, tmp_path):
    job = FailureDeduplicator(spark, str(tmp_path / "job"))
    harness = StreamingJobHarness(spark, tmp_path, job.start)
    just_before_cutoff = DEFAULT_NOW + 48 * HOUR - timedelta(microseconds=1)
    epoch_run = run("B", at=utc("1970-01-01"))
    harness.deliver(
        epoch_run,
        run("A"),
        run("A"),
        run("NEWEST", at=just_before_cutoff),
        run("OPEN", at=None),
    )
    harness.deliver(
        *[run(name, loaded_time=just_before_cutoff) for name in ("A", "JUST_IN_TIME")]
    )
    queries = harness.deliver(
        run("A", loaded_time=DEFAULT_NOW + 48 * HOUR),
        run("LATER", at=DEFAULT_NOW + 9 * DAY),
    )
    assert values(job.read(), "name") == ["A", "B", "JUST_IN_TIME", "LATER", "NEWEST"]
    assert values(job.late.read(), "name") == ["A", "OPEN"]
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 1


def test_replayed_batch_is_counted_once_per_window(spark, tmp_path):
    job = FailureRateMonitor(spark, str(tmp_path / "job"))
    harness = StreamingJobHarness(spark, tmp_path, job.start)
    harness.deliver(
        run(state="SUCCEEDED"), run(state="SUCCEEDED", at=DEFAULT_NOW + 30 * DAY)
    )
    harness.deliver_with_crash(job.windows, True, run())
    harness.deliver(run(state="SUCCEEDED"), run(state="SUCCEEDED"))
    assert values(job.read(), "finished_rows", "failure_rate") == [(4, 0.25)] * 4


def test_running_stream_processes_new_files_and_preserves_session_conf(spark, tmp_path):
    original_conf = dict(spark.conf.getAll)
    job = FailureRateMonitor(spark, str(tmp_path / "job"), watermark="1 day")
    options = StreamOptions(
        str(tmp_path / "checkpoint"), interval="100 milliseconds", state_partitions=2
    )
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    (query,) = job.start(
        read_file_stream(spark, str(source_dir), schemas.TASK_HISTORY), options
    )
    try:
        assert spark.conf.getAll == original_conf
        for file_name, row in {
            "first": run(),
            "too-late": run(at=DEFAULT_NOW - 5 * DAY),
        }.items():
            write_table(tmp_path, "task_history", [row])
            (tmp_path / "task_history.parquet").rename(source_dir / file_name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "failed_rows") == [1] * 4
    assert all(commit.label.startswith(query.id) for commit in job.windows.commits())


def test_late_arriving_success_resolves_only_earlier_failures(spark, tmp_path):
    job = TaskHealthMonitor(spark, str(tmp_path / "job"))
    harness = StreamingJobHarness(spark, tmp_path, job.start)
    harness.deliver(
        *[run(at=DEFAULT_NOW + hours * HOUR) for hours in (0, 1, 2, 2)],
        run("UNTOUCHED"),
    )
    harness.deliver_with_crash(
        job.health, False, run(state="SUCCEEDED", at=DEFAULT_NOW + HOUR)
    )
    assert values(job.read(), "name", "open_failures") == [
        ("TSK_A", 1),
        ("UNTOUCHED", 1),
    ]


def test_run_completion_updates_or_retracts_stuck_run_finding(spark, tmp_path):
    job = StuckRunMonitor(spark, str(tmp_path / "job"))
    harness = StreamingJobHarness(spark, tmp_path, job.start)
    executing_runs = [
        run(name, "EXECUTING", None) for name in ("QUICK", "SLOW", "HUNG")
    ]
    harness.deliver(*executing_runs)
    assert values(job.read(), "finding") == ["unfinished"] * 3
    completed_runs = [
        run("QUICK", "SUCCEEDED"),
        run("SLOW", "SUCCEEDED", completed_time=DEFAULT_NOW + DAY),
    ]
    harness.deliver_with_crash(job.findings, False, *completed_runs)
    assert values(job.read(), "name", "finding") == [
        ("HUNG", "unfinished"),
        ("SLOW", "overran"),
    ]


def test_duplicate_messages_count_as_one_delivery(spark, tmp_path):
    job = DeliveryTracker(spark, str(tmp_path / "job"))
    harness = StreamingJobHarness(spark, tmp_path, job.start, schemas.OUTBOX_FILES)
    body = json.dumps(
        {"messageId": "m", "emails": ["a@example.com", " A@EXAMPLE.COM", " "]}
    )
    harness.deliver(
        ("first", "failure", DEFAULT_NOW, body),
        ("cut", "failure", DEFAULT_NOW, body[:-2]),
    )
    harness.deliver_with_crash(
        job.deliveries, True, ("copy", "failure", DEFAULT_NOW - HOUR, body)
    )
    harness.deliver(("another copy", "failure", DEFAULT_NOW, body))
    deliveries = values(job.read(), "email", "first_written_time", "file_count")
    assert deliveries == [("a@example.com", DEFAULT_NOW - HOUR, 3)]
    assert values(job.quarantine.read(), "file_path") == ["cut"]


@pytest.mark.parametrize(
    ("name", "job_class", "tables"),
    [
        ("stream_failure_rate_windows", FailureRateMonitor, ["history"]),
        ("stream_task_health", TaskHealthMonitor, ["history"]),
        ("stream_stuck_runs", StuckRunMonitor, ["history"]),
        ("stream_alert_deadline", AlertDeadlineMonitor, ["history", "failure_ledger"]),
    ],
)
def test_results_are_independent_of_arrival_order(
    spark, tmp_path, messy_folder, name, job_class, tables
):
    data = DataFolder(spark, messy_folder)
    job = job_class(spark, str(tmp_path / "job"))
    arrival_time = F.timestamp_seconds(F.pmod(F.xxhash64("*"), F.lit(10**6)))
    feeds = [
        ReplayFeed(getattr(data, table).withColumn("arrival", arrival_time), "arrival")
        for table in tables
    ]
    replay(
        partial(job.start, options=StreamOptions(str(tmp_path / "checkpoint"))), *feeds
    )
    assert_equals_sql(job.read(), messy_folder, name)
