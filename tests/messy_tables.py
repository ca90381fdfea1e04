"""Generate random input tables with frequent nulls, ties, duplicates, cycles and boundary timestamps.

All data is synthetic, including the malformed CSV lines and JSON bodies. Values are drawn from
small pools so that key matches and collisions are common.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from runwatch import schemas
from runwatch.functions.states import FAILURE_STATES
from tests.builders import run, utc

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

TASK_NAMES = [f"TSK_{area}_{i}" for area in ("LANE", "STOCK") for i in range(9)]
EDGE_CASE_TASK_NAMES = [
    "tsk_lower",
    "TSK_ÉTÉ",
    "TSK_\U0001f69a",
    "TSK_Ａ",
    "TSK PADDED",
    "",
    "T" * 201,
]
DATABASE_SCHEMA_PAIRS = [("PRD_MART", "PLANNING")] * 8 + [
    ("PRD_CORE", "DELIVERY"),
    ("DEV_MART", "PLANNING"),
]
STATES = ["SUCCEEDED"] * 5 + [
    *FAILURE_STATES,
    "SKIPPED",
    "EXECUTING",
    "SCHEDULED",
    "failed",
    None,
]
ROOT_TASK_IDS = [f"root-{i}" for i in range(14)]
TEAM_LABELS = (
    ["logistics"] * 3 + ["planning"] * 3 + ["LOGISTICS", "logistics ", "", None]
)
STATEMENTS = [
    "CALL A.B.P()",
    "CALL A.Q('x');",
    "no dot",
    "ends.",
    "a.b\n",
    "",
    None,
    "p" * 201,
]
ERROR_CODES = ["000100", "000100", "000200", "000300", "", "ELEVEN-CHARS", None]
ERROR_TEXTS = [
    "Table 'T_1' is gone",
    "Table 'T_22' is gone",
    'a\\b "c"\r\n  at é',
    "404",
    "",
    None,
]
CSV_LINES = [
    "",
    "  ",
    "\t",
    ",,",
    '"",x,logistics',
    "TASK,PLACE,TEAM",
    '"TSK_LANE_0,unclosed,logistics',
    'TSK_LANE_1,in"side,logistics',
    '"TSK_LANE_2"after,x,logistics',
    ' "TSK_LANE_3",x,logistics',
    '" tsk_lane_4 ","a, ""b""","logistics",extra',
    "#TSK_LANE_5,back\\slash,logistics",
    '"TSK_LANE_6","two\nlines",logistics',
    "TSK_LANE_7 ",
    "TSK_LANE_8,x,logistics\r",
]
# Local midnights around two month starts. The second entry begins the 25-hour day when DST ends.
MIDNIGHTS = [
    utc(text)
    for text in (
        "2024-11-01 07:00",
        "2024-11-03 07:00",
        "2024-11-04 08:00",
        "2024-11-26 08:00",
        "2024-12-02 08:00",
        "2024-12-03 08:00",
    )
]
CALENDAR = [
    ("2024-11-01", "1"),
    ("2024-11-01", "1"),
    ("2024-11-04", "1"),
    ("2024-11-03", "2"),
    ("2024-12-01", "01"),
    ("2024-12-01", " 2"),
    ("2024-12-02", "1"),
    ("2024-12-03", "2"),
    ("2024-12-04", None),
    ("2024-10-01", "1"),
    ("2024-10-01", "2"),
    ("2024-10-02", "2"),
    ("2024-02-29", "n/a"),
    *[
        (text, "1")
        for text in ("2023-02-29", "2024-12-1", "2024-12-01 ", "2024-12-01\n", "", None)
    ],
]


def generate_messy_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    history = _generate_random_runs(rng) + _generate_month_start_runs(rng)
    history += [dict(row) for row in rng.sample(history, 40)]
    return {
        "task_history": history,
        "task_definitions": _generate_task_definitions(rng),
        "team_mapping_raw": _generate_team_mapping(rng),
        "mapping_uploads": _generate_mapping_uploads(rng),
        "workday_calendar": CALENDAR,
        "watched_graphs": [
            (
                root_id,
                rng.choice(['Données "prêtes"', "Done"]),
                rng.choice([[], ["a@example.com", None]]),
            )
            for root_id in ROOT_TASK_IDS[1:] + ["never-ran"]
        ],
        "team_routes": [
            ("planning", ["a@example.com", None, "b@example.com", "a@example.com"]),
            ("finance", ["a@example.com"]),
        ],
        "failure_ledger": _generate_failure_ledger(rng, history),
        "success_ledger": _generate_success_ledger(rng),
        "outbox_files": _generate_outbox_files(rng),
    }


def _generate_timestamp(rng: Random) -> datetime:
    """Return a timestamp within 1 ms of a half-hour mark on a test day, biased toward day boundaries."""
    half_hours = rng.choice([0, 32, 46, 48, rng.randrange(50), rng.randrange(50)])
    jitter = rng.choice([0, 0, 0, 0, 1, -1, 999, 1000]) * MICROSECOND
    return rng.choice(MIDNIGHTS) + half_hours * 30 * MINUTE + jitter


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.08 else value


def _generate_random_runs(rng: Random) -> list[dict]:
    rows = []
    for _ in range(900):
        end_time = _generate_timestamp(rng)
        database, schema = rng.choice(DATABASE_SCHEMA_PAIRS)
        query_number = rng.randrange(300)
        query_id = f"q{query_number}" * (20 if query_number < 12 else 1)
        rows.append(
            run(
                rng.choice(
                    [TASK_NAMES[0]] * 10 + TASK_NAMES * 2 + EDGE_CASE_TASK_NAMES
                ),
                rng.choice(STATES),
                _maybe_null(rng, end_time),
                query_id=query_id if query_number < 200 else None,
                database_name=database,
                schema_name=schema,
                query_text=rng.choice(STATEMENTS),
                error_code=rng.choice(ERROR_CODES),
                error_message=rng.choice(ERROR_TEXTS),
                scheduled_time=rng.choice(
                    [
                        end_time - HOUR,
                        rng.choice(MIDNIGHTS[:3]),
                        _generate_timestamp(rng),
                    ]
                ),
                query_start_time=_maybe_null(
                    rng, end_time - rng.choice([-1, 0, 1, 1, 1, 3, 60, 61]) * MINUTE
                ),
                root_task_id=_maybe_null(rng, rng.choice(ROOT_TASK_IDS[:3])),
                graph_run_id=_maybe_null(rng, rng.randrange(5)),
                attempt_number=_maybe_null(rng, rng.choice([1, 1, 1, 2])),
                loaded_time=end_time + rng.choice([-1, 0, 0, 1, 7, 47, 48, 800]) * HOUR,
            )
        )
    suspended_runs = [
        run("TSK_SILENT", "FAILED_AND_AUTO_SUSPENDED", midnight)
        for midnight in MIDNIGHTS[:3]
    ]
    return rows + suspended_runs


def _generate_month_start_runs(rng: Random) -> list[dict]:
    """Generate about eight successful runs per graph per day, including some reruns of the same task."""
    rows = []
    for run_index, (root_id, midnight) in enumerate(
        (r, m) for r in ROOT_TASK_IDS[3:] for m in MIDNIGHTS
    ):
        names = TASK_NAMES[: rng.choice([7, 8, 8])] + rng.choice(
            [[], [], [TASK_NAMES[0]], [TASK_NAMES[9]]]
        )
        for name in names:
            end_time = (
                midnight
                + rng.randrange(47) * 30 * MINUTE
                + rng.choice([0, 1]) * MICROSECOND
            )
            loaded_time = end_time + rng.choice([0, 0, 0, 0, 0, 2]) * HOUR
            rows.append(
                run(
                    name,
                    "SUCCEEDED",
                    end_time,
                    root_task_id=root_id,
                    graph_run_id=100 + run_index,
                    loaded_time=loaded_time,
                )
            )
    return rows


def _generate_task_definitions(rng: Random) -> list[tuple]:
    tasks = [
        (*namespace, name)
        for namespace in sorted(set(DATABASE_SCHEMA_PAIRS))
        for name in TASK_NAMES + EDGE_CASE_TASK_NAMES[:4]
    ]
    tasks.append(tasks[-10])
    rows = []
    for i, task in enumerate(tasks):
        candidate_ids = [
            f"id-{i - 2}",
            f"id-{i - 3}",
            f"id-{i + 3}",
            f"id-{i}",
            f"id-{i - 1}",
            "dropped",
            None,
        ]
        predecessor_ids = [f"id-{i - 1}", *rng.sample(candidate_ids, rng.randrange(3))]
        rows.append(
            (
                f"id-{i}",
                *task,
                rng.choice([predecessor_ids] * 12 + [[], None, ["dropped"]]),
            )
        )
    return rows


def _generate_team_mapping(rng: Random) -> list[tuple]:
    name_formatters = [str] * 5 + [
        str.lower,
        " {} ".format,
        "{}\t".format,
        " {}".format,
    ]
    namespaces = [
        "PRD_MART.PLANNING",
        " prd_core.delivery ",
        "OLD.PLACE",
        "OLD.PLACE",
        " ",
        None,
    ]
    rows = [
        (
            _maybe_null(rng, rng.choice(name_formatters)(name)),
            rng.choice(namespaces),
            rng.choice(TEAM_LABELS),
        )
        for name in rng.choices(TASK_NAMES + EDGE_CASE_TASK_NAMES, k=35)
    ]
    return (
        rows
        + rows[:3]
        + [(TASK_NAMES[0], "OLD.PLACE", "logistics"), (TASK_NAMES[0], "", "planning")]
    )


def _generate_mapping_uploads(rng: Random) -> list[tuple]:
    rows = []
    for file_name in ["a.csv", "dir/b c%20=.csv", "_hidden.csv", "données.csv", ""]:
        for upload_time in sorted({_generate_timestamp(rng) for _ in range(6)}):
            valid_lines = [
                f"{name},X.Y,{rng.choice(TEAM_LABELS[:4])}"
                for name in rng.choices(TASK_NAMES[:4], k=4)
            ]
            lines = rng.choice([valid_lines + rng.sample(CSV_LINES, 9)] * 5 + [[""]])
            rows += [
                (file_name, upload_time, line_number, line)
                for line_number, line in enumerate(lines, 1)
            ]
    return rows


def _generate_failure_ledger(rng: Random, history: list[dict]) -> list[dict]:
    rows = []
    for row in rng.choices(
        [row for row in history if row["state"] in FAILURE_STATES], k=110
    ):
        load_delay = rng.choice(
            [-HOUR, 0 * HOUR, HOUR, 12 * HOUR, 12 * HOUR + MICROSECOND, 700 * HOUR]
        )
        entry = {
            **row,
            "id": rng.randrange(3),
            "task_name": row["name"],
            "sp_name": row["query_text"],
            "team": rng.choice(
                ["logistics", "planning", "planning", "finance", "t" * 201]
            ),
            "load_time": (row["completed_time"] or _generate_timestamp(rng))
            + load_delay,
        }
        rows.append(
            {
                name: _maybe_null(rng, entry.get(name))
                for name in schemas.FAILURE_LEDGER.names
            }
        )
    return rows + rows[:10]


def _generate_success_ledger(rng: Random) -> list[tuple]:
    rows = []
    for notice_id in rng.sample(range(-5, 200), 30):
        completed_time = rng.choice(MIDNIGHTS) + 2 * HOUR + 1500 * MICROSECOND
        load_time = (
            completed_time + rng.choice([-3, 5, 22, 22]) * HOUR - 1500 * MICROSECOND
        )
        workday_label = rng.choice(["WD1", "WD1", "WD2", "WD2", "wd1", "W" * 101])
        fields = [
            workday_label,
            completed_time,
            8,
            load_time,
            rng.choice(ROOT_TASK_IDS),
        ]
        rows.append((notice_id, *[_maybe_null(rng, value) for value in fields]))
    return rows


def _generate_outbox_files(rng: Random) -> list[tuple]:
    invalid_values = [None, 7, 1.5, True, {"a": 1}, ["x"], [None], ["x", 1], [], "text"]
    body_mutators = [str] * 14 + [
        " {}\n".format,
        "{} trailing".format,
        "{0}{0}".format,
        "{0},{0}".format,
        "{}]".format,
        "[{}]".format,
        lambda body: body[:-3],
        lambda body: body.replace('"', "'"),
        lambda body: rng.choice(["", "null", "{}", None]),
    ]
    local_timestamps = [
        "2024-12-03 23:00:00.000",
        "2024-11-03 01:30:00.250",
        "2024-03-10 02:30:00.000",
        "2024-10-06 02:15:00.000",
        "2024-02-30 10:00:00.000",
        "2024-12-03 23:00:00",
        "2024-12-03 23:00:00.000\n",
    ]
    rows = []
    for file_index in range(300):
        kind = rng.choice(["failure", "failure", "success", "other"])
        keys = (
            schemas.SUCCESS_MESSAGE if kind == "success" else schemas.FAILURE_MESSAGE
        ).names
        field_values = {
            "emails": rng.choices(
                ["a@example.com", " A@Example.com ", "É@example.com", " "], k=2
            ),
            "messageId": f"m{rng.randrange(40)}",
            "messageType": rng.choice(["WD1 Updated4", "WD2", " x", ""]),
            "dbName": "PRD_MART",
            "schemaName": "PLANNING",
            "taskName": rng.choice(TASK_NAMES[:2] + EDGE_CASE_TASK_NAMES[:3]),
            "timestamp": rng.choice(local_timestamps),
        }
        message = {
            key: field_values.get(key, rng.choice(ERROR_TEXTS[:3] + ["null"]))
            for key in keys
        }
        if rng.random() < 0.3:
            message[rng.choice([*keys, "emails", "Emails", "a.b", ""])] = rng.choice(
                invalid_values
            )
        if rng.random() < 0.05:
            del message[rng.choice(keys)]
        body = json.dumps(
            message, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        rows.append(
            (
                f"outbox/{file_index}.json",
                kind,
                _generate_timestamp(rng),
                rng.choice(body_mutators)(body),
            )
        )
    return rows
