"""Test each report against hand-computed results on small inputs covering boundaries, ties and nulls.

Hour offset 0 is noon on Tuesday 3 December 2024 in Los Angeles (20:00 UTC). The JSON bodies are synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from runwatch.functions.times import DAY, HOUR
from runwatch.plans import discover_queries
from runwatch.reports.noise import apply_alert_cooldown
from runwatch.reports.reliability import find_slow_successes
from runwatch.reports.tracing import find_critical_paths, find_skip_causes
from runwatch.sources.tables import DataFolder
from tests.builders import (
    DEFAULT_NOW,
    POLL_TIME,
    history,
    run,
    successes,
    write_data_folder,
)
from tests.comparison import values

ONE_MICROSECOND = timedelta(microseconds=1)
TODAY = date(2024, 12, 3)
CALENDAR = [("2024-12-02", "1"), ("2024-12-03", "2"), ("2024-12-04", "2"), (None, "1")]
WATCHED_GRAPHS = [(root, "Done", []) for root in ("root", "other")]

parametrize_group_strategies = pytest.mark.parametrize(
    "max_folded", [0, 1000], ids=["as large groups", "as small groups"]
)


def at(hours: float) -> datetime:
    return DEFAULT_NOW + hours * HOUR


def success(name: str = "TSK_A", hours: float = 0, **fields) -> dict:
    return run(name, "SUCCEEDED", at(hours), **fields)


def tasks(**predecessors: list | None) -> list[tuple]:
    """Build task definition rows, using each keyword as both the task ID and name."""
    return [
        (name, "PRD_MART", "PLANNING", name, upstream_ids)
        for name, upstream_ids in predecessors.items()
    ]


def collect_without_location_columns(df) -> list[tuple]:
    return values(
        df,
        *[name for name in df.columns if name not in ("database_name", "schema_name")],
    )


@pytest.fixture
def data(spark, tmp_path):
    def build_data_folder(runs=(), **tables) -> DataFolder:
        input_tables = {
            "task_history": runs,
            "workday_calendar": CALENDAR,
            "watched_graphs": WATCHED_GRAPHS,
            **tables,
        }
        return DataFolder(spark, write_data_folder(tmp_path, **input_tables))

    return build_data_folder


@pytest.fixture
def report(spark, data):
    def run_report(name: str, runs=(), columns=(), **tables) -> list[tuple]:
        result_df = discover_queries()[name](spark, data(runs, **tables).path)
        return (
            values(result_df, *columns)
            if columns
            else collect_without_location_columns(result_df)
        )

    return run_report


def test_tied_successes_share_rank_and_null_timestamps_sort_last(report):
    runs = [
        success("A", 1),
        success("B", 1),
        success("C"),
        *[run("D", "SUCCEEDED", None)] * 2,
    ]
    runs += [success("E", root_task_id=None), run("F", "succeeded")]
    assert report("graph_success_history", runs, ["name", "recency_rank"]) == [
        ("A", 1),
        ("B", 1),
        ("C", 3),
        ("D", 4),
        ("D", 4),
    ]


def test_graph_run_summary_classifies_outcomes(report):
    states_by_run = {
        1: ["FAILED", None],
        2: ["SUCCEEDED", "EXECUTING"],
        3: ["SKIPPED"],
        4: ["SUCCEEDED"],
        None: ["FAILED"],
    }
    runs = [
        run(name, state, graph_run_id=run_id)
        for run_id, states in states_by_run.items()
        for name, state in zip("AB", states)
    ]
    runs += [
        success("A", graph_run_id=3, attempt_number=2),
        success("A", graph_run_id=4, attempt_number=None),
    ]
    columns = [
        "graph_run_id",
        "task_count",
        "succeeded_tasks",
        "failed_tasks",
        "attempt_count",
        "outcome",
    ]
    assert report("graph_run_summary", runs, columns) == [
        (1, 2, 0, 1, 1, "FAILED"),
        (2, 2, 1, 0, 1, "OPEN"),
        (3, 1, 1, 1, 2, "RECOVERED"),
        (4, 1, 1, 0, 1, "CLEAN"),
    ]


def test_detects_missing_tasks_masked_by_rerun(report):
    runs = [
        *successes("root", 7),
        success("TSK_0"),
        run("b", "SCHEDULED", None),
        success("Z", 12),
    ]
    assert report("month_start_missing_tasks", runs + successes("other", 3)) == [
        ("root", TODAY, "WD2", ["Z", "b"], 8, True)
    ]


def test_graph_is_ready_when_eighth_distinct_task_succeeds(report):
    runs = [
        *successes("root", 7),
        success("TSK_0", 1),
        success("X", 2),
        success("Y", 3),
        *successes("other", 8),
    ]
    ledger = [
        (1, "WD2", DEFAULT_NOW, 8, at(1), "root"),
        (2, "WD2", DEFAULT_NOW, 8, at(5), "root"),
        (3, "WD2", DEFAULT_NOW, 8, DEFAULT_NOW, None),
    ]
    assert report("month_start_timeliness", runs, success_ledger=ledger) == [
        ("other", TODAY, "WD2", DEFAULT_NOW, None, None),
        ("root", TODAY, "WD2", at(2), at(1), -3600.0),
    ]


def test_mapping_takes_effect_at_upload_timestamp(report):
    uploads = [
        ("f", DEFAULT_NOW, 1, "tsk_a,,logistics"),
        ("f", at(1), 1, "TSK_A"),
        ("g", DEFAULT_NOW, 1, '"TSK_A,,planning'),
    ]
    runs = [
        run(at=ts)
        for ts in (DEFAULT_NOW - ONE_MICROSECOND, DEFAULT_NOW, DEFAULT_NOW, at(1), None)
    ]
    assert report("failure_owner_at_run_time", runs, mapping_uploads=uploads) == [
        ("TSK_A", DEFAULT_NOW - ONE_MICROSECOND, [], ["planning"], True),
        ("TSK_A", DEFAULT_NOW, ["logistics"], ["planning"], True),
        ("TSK_A", at(1), ["planning"], ["planning"], False),
    ]


def test_reports_unmapped_tasks_and_flags_near_matches(report):
    mapping_rows = [(" a ", None, None), ("\tB ", None, None), (None, None, None)]
    runs = [run("A"), run("a"), run("B"), run("B"), run("C", at=None)]
    assert report("unmapped_failing_tasks", runs, team_mapping_raw=mapping_rows) == [
        ("B", 2, DEFAULT_NOW, True),
        ("C", 1, None, False),
        ("a", 1, DEFAULT_NOW, True),
    ]


def test_detects_conflicting_mapping_rows(report):
    labels = [
        ("A", "logistics"),
        (" a", "Logistics"),
        ("A", "planning"),
        ("B", None),
        ("C", "planning"),
        (None, "x"),
    ]
    mapping_rows = [(name, None, label) for name, label in labels]
    assert report(
        "mapping_conflicts", [run("A")] * 2, team_mapping_raw=mapping_rows
    ) == [
        ("A", 3, 2, 1, 2, 2),
        ("B", 1, 1, 1, 0, 0),
    ]


def test_team_is_misrouted_only_if_no_mapped_schema_matches(report):
    mapping_rows = [("A", location, "logistics") for location in ("x.y ", "X.Y", "B.C")]
    mapping_rows += [
        ("A", "X.Y", None),
        ("A", " prd_mart.planning", None),
        ("B", None, None),
        ("B", " ", "logistics"),
    ]
    assert report(
        "cross_schema_misrouting",
        [run("A"), run("A"), run("B")],
        team_mapping_raw=mapping_rows,
    ) == [("A", "logistics", ["B.C", "X.Y"], 2)]


def test_success_ledger_audit_assigns_verdicts(report):
    ledger = [
        (1, "WD2", DEFAULT_NOW, 8, DEFAULT_NOW, "root"),
        (2, "WD2", DEFAULT_NOW, 8, DEFAULT_NOW - ONE_MICROSECOND, "root"),
        (3, "WD2", DEFAULT_NOW, 8, DEFAULT_NOW, "other"),
        (4, "WD1", DEFAULT_NOW - DAY, 8, DEFAULT_NOW, "root"),
        (5, "wd1", DEFAULT_NOW - DAY, 8, DEFAULT_NOW, "other"),
        (6, "WD2", None, 8, DEFAULT_NOW, "root"),
    ]
    runs = successes("root", 8) + successes("other", 7) * 2
    assert report(
        "success_ledger_audit",
        runs,
        ["id", "tasks_done", "verdict"],
        success_ledger=ledger,
    ) == [
        (1, 8, "ok"),
        (2, 0, "repeat"),
        (3, 7, "premature"),
        (4, 0, "no_runs"),
        (5, 0, "wrong_day"),
        (6, 0, "incomplete"),
    ]


def test_null_query_id_in_ledger_blocks_alerts_from_load_date(report):
    runs = [
        run(query_id=query_id, at=DEFAULT_NOW + days * DAY)
        for days in range(3)
        for query_id in ("a", "b", None)
    ]
    task_key = {
        "database_name": "PRD_MART",
        "schema_name": "PLANNING",
        "task_name": "TSK_A",
    }
    ledger = [{"query_id": "a", "load_time": at(12)}, {"query_id": "b"}]
    ledger += [{**task_key, "completed_time": at(48), "load_time": at(48)}]
    assert report("ledger_null_id_impact", runs, failure_ledger=ledger) == [
        (TODAY, 3, 3, 3, False),
        (TODAY + DAY, 3, 2, 1, False),
        (TODAY + 2 * DAY, 3, 1, 0, True),
    ]


def test_classifies_unalerted_failures_by_reason(report):
    runs = [
        run("X", query_id="1"),
        run(query_id="2", at=POLL_TIME + ONE_MICROSECOND),
        run(query_id="3", loaded_time=POLL_TIME + ONE_MICROSECOND),
        run(query_id="4", at=POLL_TIME),
        run(query_id="4", at=POLL_TIME, loaded_time=POLL_TIME + DAY),
        run(query_id="recorded"),
        run(),
    ]
    tables = {
        "team_mapping_raw": [("TSK_A", None, None)],
        "failure_ledger": [{"query_id": "recorded"}],
    }
    assert report(
        "unalerted_failure_reasons", runs, ["query_id", "reason"], **tables
    ) == [
        ("1", "unmapped"),
        ("2", "after_last_poll"),
        ("3", "loaded_late"),
        ("4", "not_recorded"),
        (None, "no_query_id"),
    ]


def test_poll_detects_failure_from_completion_time_until_local_midnight(report):
    runs = [run(), run(loaded_time=at(40)), run(at=None)]
    coverage_by_schedule = {
        row[:2]: row[2:] for row in report("poll_hours_coverage", runs)
    }
    assert len(coverage_by_schedule) == 276
    assert [coverage_by_schedule[hours] for hours in [(0, 20), (7, 19), (8, 19)]] == [
        (1, 0, 0.0),
        (1, 0, 39_600.0),
        (0, 1, None),
    ]


def test_scheduled_polls_include_only_rows_loaded_by_poll_time(report):
    runs = [
        run(query_id="a", loaded_time=at(4)),
        run(query_id="a", loaded_time=POLL_TIME),
        run(loaded_time=at(4) + ONE_MICROSECOND),
    ]
    mapping_rows = [("TSK_A", None, "logistics"), ("TSK_A", None, None)]
    assert report("scheduled_failure_polls", runs, team_mapping_raw=mapping_rows) == [
        (poll_time, 2, 1, "Total Task Failed : 2") for poll_time in (at(4), POLL_TIME)
    ]


def test_alert_latency_uses_nearest_rank_percentiles_per_local_week(report):
    ledger = [
        {"completed_time": at(-36), "load_time": at(-36) + timedelta(seconds=s)}
        for s in (-1.5, 7, 7.001, 900)
    ]
    ledger += [
        {
            "completed_time": at(-36) - ONE_MICROSECOND,
            "load_time": at(-36) - ONE_MICROSECOND,
        },
        {"completed_time": DEFAULT_NOW},
    ]
    assert report("alert_latency_by_team", failure_ledger=ledger) == [
        (None, date(2024, 11, 25), 1, 0.0, 0.0, 0.0),
        (None, date(2024, 12, 2), 4, 7.0, 900.0, 900.0),
    ]


def test_field_profile_distinguishes_json_null_from_string_null(report):
    bodies = [
        '{"a": null, "A": {"nested": 1}}',
        '{"a": "null"}',
        '{"a": null}',
        "{}",
        '{"a": 1',
        "[1]",
        None,
    ]
    file_rows = [(str(n), "failure", at(n), body) for n, body in enumerate(bodies)]
    assert report("outbox_field_profile", outbox_files=file_rows) == [
        ("failure", "A", "object", 1, 0.25, at(0), at(0)),
        ("failure", "a", "null", 2, 0.5, at(0), at(2)),
        ("failure", "a", "string", 1, 0.25, at(1), at(1)),
    ]


def test_reconciliation_deduplicates_messages_per_utc_date(report):
    message = json.dumps(
        {"messageId": "m", "dbName": "D", "schemaName": "S", "taskName": "T"}
    )
    file_rows = [
        (str(n), "failure", ts, message)
        for n, ts in enumerate([DEFAULT_NOW, at(4) - ONE_MICROSECOND, at(4)])
    ]
    task_key = {"database_name": "D", "schema_name": "S", "task_name": "T"}
    ledger = [{**task_key, "load_time": ts} for ts in (DEFAULT_NOW, DEFAULT_NOW, None)]
    assert report(
        "ledger_outbox_reconciliation", outbox_files=file_rows, failure_ledger=ledger
    ) == [
        (TODAY, "T", 2, 1, "not_sent"),
        (TODAY + DAY, "T", 0, 1, "not_recorded"),
    ]


def test_rollup_counts_a_run_with_both_outcomes_as_failed(report):
    runs = [
        run(),
        success(),
        success(hours=1),
        *[success("B", n, schema_name="X") for n in (0, 1)],
        run("C", None),
    ]
    assert report("failure_rollup", runs) == [
        ("database", None, 4, 1, 0.25),
        ("schema", None, 2, 0, 0.0),
        ("schema", None, 2, 1, 0.5),
        ("task", "B", 2, 0, 0.0),
        ("task", "TSK_A", 2, 1, 0.5),
        ("total", None, 4, 1, 0.25),
    ]


def test_failure_trend_uses_rolling_seven_calendar_day_window(report):
    runs = [run(), run(), success(hours=6 * 24), success(hours=7 * 24), run("X")]
    assert report(
        "team_failure_trend", runs, team_mapping_raw=[("TSK_A", None, None)] * 2
    ) == [
        ("planning", TODAY, 1, 1, 1.0),
        ("planning", TODAY + 6 * DAY, 1, 0, 0.5),
        ("planning", TODAY + 7 * DAY, 1, 0, 0.0),
        ("unmapped", TODAY, 1, 1, 1.0),
    ]


def build_runs_with_durations(name: str, *seconds: float) -> list[dict]:
    return [
        success(name, n, query_start_time=at(n) - timedelta(seconds=s))
        for n, s in enumerate(seconds)
    ]


def test_slow_run_must_exceed_three_times_lower_median(report):
    runs = build_runs_with_durations(
        "A", 10, 10, 10, 10.01, 30, 30.000001, -5
    ) * 2 + build_runs_with_durations("FEW", 1, 1, 1, 99)
    runs.append(success("FEW", 9, query_start_time=None))
    assert report(
        "slow_runs", runs, ["name", "duration_seconds", "median_seconds"]
    ) == [("A", 30.000001, 10.0)]


@pytest.mark.parametrize(
    "max_sorted", [0, 10, 1000], ids=["all busy", "some busy", "none busy"]
)
def test_slow_runs_keeps_null_names_and_drops_only_exact_duplicates(spark, max_sorted):
    runs = (
        build_runs_with_durations(None, 1, 1, 2, 2, 7) * 3
        + build_runs_with_durations("", 0, 0, 0, 0, 1)
        + build_runs_with_durations("FEW", 1, 1, 1, 99) * 2
    )
    runs += [
        success("SAME_END", query_start_time=at(-hours)) for hours in (1, 2, 3, 9, 10)
    ]
    runs += [
        run("FEW", "SUCCEEDED", None),
        run("FEW", None),
        success("FEW", query_start_time=at(1)),
    ]
    slow_runs_df = find_slow_successes(
        history(spark, runs), max_sorted=max_sorted
    ).fillna({"name": "NULL"})
    assert collect_without_location_columns(slow_runs_df) == [
        ("", at(4) - timedelta(seconds=1), at(4), 1.0, 0.0),
        ("NULL", at(4) - timedelta(seconds=7), at(4), 7.0, 2.0),
        ("SAME_END", at(-10), DEFAULT_NOW, 36_000.0, 10_800.0),
    ]
    assert find_slow_successes(history(spark, []), max_sorted=max_sorted).isEmpty()


def test_approx_duration_quantiles_are_exact_for_small_inputs(report):
    runs = [
        *build_runs_with_durations("A", 0, 2, 2, 2, 9, -1),
        success(root_task_id=None),
    ]
    assert report("approx_run_duration_quantiles", runs) == [("root", 5, 2.0, 9.0, 9.0)]


def test_incident_ends_at_strictly_later_success_across_days(report):
    runs = [run(), run(), success(), run(at=at(30)), success(hours=100)]
    runs += [success(hours=101), run(at=at(101)), run(at=None)]
    assert report("failure_incidents", runs) == [
        ("TSK_A", DEFAULT_NOW, at(30), 2, at(100), 360_000.0),
        ("TSK_A", at(101), at(101), 1, None, None),
    ]


@pytest.mark.parametrize("hours_apart", [0.25, 3, 7, 24, 60])
def test_incidents_handle_ties_duplicates_and_null_names_within_and_across_days(
    report, hours_apart
):
    state_by_code = {"F": "FAILED", "S": "SUCCEEDED", "K": "SKIPPED", "?": None}
    timeline = ["S", "FK", "F", "FS", "?", "K", "S", "S", "FS", "S", "FS", "F"]
    timestamps = [at(n * hours_apart) for n in range(len(timeline))]
    outcomes = [
        (state_by_code[code], ts)
        for codes, ts in zip(timeline, timestamps)
        for code in codes
    ]
    runs = [run(name, *outcome) for name in ("", None) for outcome in outcomes]
    step_seconds = hours_apart * 3600
    expected = [
        (timestamps[1], timestamps[2], 2, timestamps[3], 2 * step_seconds),
        (timestamps[3], timestamps[5], 2, timestamps[6], 3 * step_seconds),
        (timestamps[8], timestamps[8], 1, timestamps[9], step_seconds),
        (timestamps[10], timestamps[11], 2, None, None),
    ]
    actual = report(
        "failure_incidents", [*runs, *runs, run(None, at=None), success("NEVER_FAILS")]
    )
    assert actual == [(name, *incident) for name in ("", None) for incident in expected]


@pytest.mark.parametrize("hours_apart", [0.1, 7, 24])
def test_flaky_tasks_counts_flips_and_streaks_within_and_across_days(
    report, hours_apart
):
    state_by_code = {"F": "FAILED", "S": "SUCCEEDED", "K": "SKIPPED"}
    runs = [
        run(state=state_by_code[code], at=at(n * hours_apart))
        for n, code in enumerate("SSFFKFSFSS")
    ]
    assert report("flaky_tasks", [*runs, run(), run(at=None), run("ALWAYS")]) == [
        ("TSK_A", 9, 5, 5, 0.625, 3)
    ]


def test_task_is_overdue_when_time_since_last_run_exceeds_longest_gap(report):
    hours_ago = {"LATE": [5, 3, 2.5, -1], "EQUAL": [5, 3, 2], "FEW": [9, 8, 8]}
    runs = [
        run(name, None, scheduled_time=POLL_TIME - age * HOUR)
        for name, ages in hours_ago.items()
        for age in ages
    ]
    assert report("overdue_tasks", runs) == [
        ("LATE", 3, POLL_TIME - 2.5 * HOUR, 7200.0, 9000.0, False)
    ]


def test_alert_storm_allows_gaps_of_at_most_thirty_minutes(report):
    runs = [run(at=at(n / 2)) for n in (0, 0, 1, 2, 3)] + [
        run("B"),
        run(at=at(2) + ONE_MICROSECOND),
        run("C", root_task_id=None),
    ]
    runs += [run(name, root_task_id="other") for name in "ABCD"]
    assert report("alert_storms", runs) == [("root", DEFAULT_NOW, at(1.5), 5, 2)]


@parametrize_group_strategies
def test_suppressed_failures_do_not_extend_cooldown(data, max_folded):
    runs = [
        run(at=ts)
        for ts in (
            DEFAULT_NOW,
            DEFAULT_NOW,
            at(3),
            at(6) - ONE_MICROSECOND,
            at(6),
            at(11),
            at(13),
            None,
        )
    ]
    assert collect_without_location_columns(
        apply_alert_cooldown(data(runs).history, max_folded=max_folded)
    ) == [
        ("TSK_A", DEFAULT_NOW, 1, 2),
        ("TSK_A", at(6), 2, 1),
        ("TSK_A", at(13), 3, 0),
    ]


def test_error_spike_baseline_is_exactly_one_week(report):
    failed_tasks_by_hour = {-169: "A", -168: "ABB", 0: "ABC"}
    runs = [
        run(name, at=at(hour + 1) - ONE_MICROSECOND, error_code="E")
        for hour, names in failed_tasks_by_hour.items()
        for name in names
    ]
    assert report("error_spike_hours", [*runs, run("NO_CODE")]) == [
        ("E", at(-169), 1, 0.0, False),
        ("E", at(-168), 2, 1 / 168, False),
        ("E", DEFAULT_NOW, 3, 2 / 168, True),
    ]


def test_top_ten_procedures_break_ties_by_name(report):
    runs = [run(query_text=f"X.{letter}") for letter in "ABCDEFGHIJa"] + [
        run(query_text="X.")
    ] * 9
    runs += [run(query_text="z", error_code=code) for code in ("2", "1", None, None)]
    assert report("top_failing_procedures", runs) == [
        (1, "z", 4, "1"),
        *[(rank, letter, 1, None) for rank, letter in enumerate("ABCDEFGHI", 2)],
    ]


def test_signatures_ignore_digits_and_are_new_for_less_than_a_week(report):
    runs = [run(error_message="T1 'x'", at=at(-168)), run("B", error_message="T22 x")]
    runs += [
        run(error_message="42", at=at(-168) + ONE_MICROSECOND),
        run(),
        run(at=None),
    ]
    assert report(
        "error_signature_catalog",
        runs,
        ["signature", "failed_rows", "task_count", "is_new"],
    ) == [
        ("", 1, 1, True),
        ("T x", 2, 2, False),
        (None, 1, 1, True),
    ]


def test_signature_at_half_percent_threshold_is_frequent(report):
    runs = [
        run(error_message=message)
        for message in ["common"] * 397 + ["1", "2", "rare", None]
    ]
    assert report("frequent_error_signatures", runs) == [
        ("", 2, 400),
        ("common", 397, 400),
    ]


def test_graph_membership_handles_shared_tasks_and_cycles(report):
    definitions = tasks(
        A=None, B=["dropped", None], C=["A", "A"], D=["A", "B", "C"], X=["Y"], Y=["X"]
    )
    assert report("task_graph_membership", task_definitions=definitions) == [
        ("A", "A", 0, 3),
        ("A", "C", 1, 3),
        ("A", "D", 1, 3),
        ("B", "B", 0, 2),
        ("B", "D", 1, 2),
    ]


def test_gate_audit_requires_exactly_eight_in_scope_tasks(report):
    graph_sizes = {"seven": 7, "eight": 8, "nine": 9}
    child_tasks = {
        f"{root}{n}": [root]
        for root, size in graph_sizes.items()
        for n in range(size - 1)
    }
    definitions = [
        *tasks(**dict.fromkeys(graph_sizes), **child_tasks),
        ("far", "DEV", "X", "far", None),
    ]
    graphs = [(root, "Done", []) for root in (*graph_sizes, "far", "nine0")]
    actual = report(
        "watched_graph_gate_audit", task_definitions=definitions, watched_graphs=graphs
    )
    assert {root: verdict for root, *_, verdict in actual} == {
        "seven": "too_few",
        "eight": "ok",
        "nine": "too_many",
        "far": "out_of_scope",
        "nine0": "not_a_root",
    }


def test_blast_radius_deduplicates_descendants_and_excludes_failed_task(report):
    definitions = tasks(
        A=["D"], B=["A"], C=["A", None], D=["B", "C", "C"], E=["D"], F=None
    )
    mapping_rows = [("A", None, "logistics"), ("e", None, None), ("E", None, "x")]
    runs = [run("A"), run("B"), run("E"), run("F", "SKIPPED")]
    assert report(
        "failure_blast_radius",
        runs,
        task_definitions=definitions,
        team_mapping_raw=mapping_rows,
    ) == [
        ("A", 4, 3, ["planning"]),
        ("B", 4, 3, ["logistics", "planning"]),
        ("E", 0, 0, []),
    ]


@parametrize_group_strategies
def test_skip_is_traced_to_nearest_cause_with_lexicographic_tiebreak(data, max_folded):
    definitions = tasks(
        A=None, B=None, C=["B", "A"], D=["C", None], E=["A"], F=["E", "F"]
    )
    runs = [
        run("A", "CANCELLED"),
        run("B"),
        success("E"),
        run("E", attempt_number=None),
    ]
    folder = data(
        runs + [run(name, "SKIPPED") for name in "ACDDF"], task_definitions=definitions
    )
    assert collect_without_location_columns(
        find_skip_causes(folder.history, folder.definitions, max_folded=max_folded)
    ) == [
        (1, 1, "C", "A", 1),
        (1, 1, "D", "A", 2),
        (1, 1, "F", None, None),
    ]


@parametrize_group_strategies
def test_critical_path_follows_predecessors_that_complete_strictly_earlier(
    data, max_folded
):
    definitions = tasks(A=None, B=["A"], C=["A"], D=["C", "B", "E", None], E=["A"])
    completions = [("A", 0), ("B", 1), ("C", 1), ("C", 9), ("D", 2), ("E", 2)]
    runs = [
        *[success(*completion) for completion in completions],
        success("E", 8, graph_run_id=None),
    ]
    folder = data(runs, task_definitions=definitions)
    paths_df = find_critical_paths(
        folder.history, folder.definitions, folder.graphs, max_folded=max_folded
    )
    assert collect_without_location_columns(paths_df) == [
        (1, ["A", "B", "D"], 3, at(2))
    ]


def test_failing_tasks_are_grouped_into_connected_components_per_date(report):
    definitions = tasks(A=["B"], B=[None], C=["A"], D=["C"])
    runs = [
        run("A", at=at(12) - ONE_MICROSECOND),
        run("B"),
        run("B"),
        run("C", at=at(12)),
        run("D"),
        run("UNDEFINED"),
    ]
    assert report("failure_alert_grouping", runs, task_definitions=definitions) == [
        (TODAY, "A", 2, 3, DEFAULT_NOW),
        (TODAY, "D", 1, 1, DEFAULT_NOW),
        (TODAY + DAY, "C", 1, 1, at(12)),
    ]


def test_owners_are_inherited_from_all_nearest_neighbours(report):
    definitions = tasks(
        A=None, B=["A"], C=["B"], D=["C"], E=["D"], ALONE=[None, "dropped"]
    )
    mapping_rows = [("A", None, "logistics"), ("E", None, None), ("E", None, None)]
    assert report(
        "inherited_task_owners",
        task_definitions=definitions,
        team_mapping_raw=mapping_rows,
    ) == [
        ("ALONE", None, []),
        ("B", 1, ["logistics"]),
        ("C", 2, ["logistics", "planning"]),
        ("D", 1, ["planning"]),
    ]
