"""Tests that storage writes are atomic, idempotent and never delete existing files."""

from __future__ import annotations

import gzip
import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.storage.files import exists
from runwatch.storage.ledgers import failure_ledger, success_ledger
from runwatch.storage.outbox import success_outbox
from runwatch.storage.scratch import (
    ScratchDir,
    new_workspace_path,
    get_checkpoint_dir,
    snapshot,
)
from runwatch.storage.tables import KeyedTable, PartitionedTable, StoredTable
from tests.builders import frame, utc, write_table
from tests.comparison import records, values
from tests.measures import work_of

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.STRING, value=schemas.LONG)
DATED_SCHEMA = schemas.build_schema(value=schemas.LONG, day=schemas.DATE)
MONDAY = date(2024, 12, 2)
TUESDAY = date(2024, 12, 3)


def build_failing_df(spark):
    value = F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error("executor lost")
    )
    return spark.range(0, 4, numPartitions=4).select(
        F.lit("k").alias("key"), value.alias("value")
    )


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert table.read().schema == KEY_VALUE_SCHEMA and table.read().count() == 0
    for label, value in [("first", 1), ("second", 2), ("first", 3)]:
        table.append(frame(spark, KEY_VALUE_SCHEMA, [("k", value)]), label)
    assert values(table.read(), "value") == [1, 2]
    assert values(table.read(lambda label: label == "second"), "value") == [2]


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            frame(spark, KEY_VALUE_SCHEMA, []), "../elsewhere"
        )


def test_failed_replace_preserves_existing_rows_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(frame(spark, KEY_VALUE_SCHEMA, [("k", 10)]), "old")
    old_files = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(SparkRuntimeException):
        table.replace(build_failing_df(spark), "new")
    assert values(table.read(), "value") == [10]

    table.replace(table.read().withColumn("value", F.col("value") + 1), "new")
    assert values(table.read(), "value") == [11]
    assert [path.rpartition(".")[2] for path in table.superseded()] == ["old"]
    assert old_files < set(tmp_path.rglob("*.parquet"))


def test_read_ignores_commits_without_success_marker(spark, tmp_path):
    writer = frame(spark, KEY_VALUE_SCHEMA, [("k", 1)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        str(tmp_path / "commit=000000001.append.load")
    )
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(frame(spark, KEY_VALUE_SCHEMA, [("k", 2)]), "load")
    assert values(table.read(), "value") == [2]


def test_partitioned_replace_overwrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), DATED_SCHEMA, "day")
    table.append(frame(spark, DATED_SCHEMA, [(1, MONDAY), (2, TUESDAY)]), "a")
    table.replace(frame(spark, DATED_SCHEMA, [(3, TUESDAY)]), "b")
    table.append(frame(spark, DATED_SCHEMA, [(4, TUESDAY)]), "c")
    assert values(table.read(), "value", "day") == [
        (1, MONDAY),
        (3, TUESDAY),
        (4, TUESDAY),
    ]
    assert values(table.read_partitions([MONDAY]), "value") == [1]
    assert len(table.superseded()) == 1


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_after=2)
    batches = [[("a", 1), (None, 1)], [("a", None), ("b", 2)], [(None, 3)], [("b", 0)]]
    for batch_id, rows in enumerate(batches):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, rows), f"batch-{batch_id}")
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, batches[0]), "batch-0")
    assert values(table.read(), "key", "value") == [("a", None), ("b", 0), (None, 3)]
    assert len(table.superseded()) == 3


def test_snapshot_is_unaffected_by_append_to_source(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(frame(spark, KEY_VALUE_SCHEMA, [("old", 1)]), "old")
    new_df = snapshot(
        frame(spark, KEY_VALUE_SCHEMA, [("old", 1), ("new", 2)]).join(
            table.read(), "key", "anti"
        )
    )
    table.append(new_df, "new")
    assert values(new_df, "key") == ["new"]


def test_workspace_paths_are_unique_and_under_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs://shared/application"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://shared"}
    )
    assert new_workspace_path(session).startswith("hdfs://shared/")
    assert new_workspace_path(session) != new_workspace_path(session)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_ledger_create_persists_schema(spark, tmp_path):
    success_ledger(spark, str(tmp_path)).create()
    stored_df = spark.read.parquet(str(tmp_path)).drop("commit")
    assert stored_df.schema == schemas.SUCCESS_LEDGER and stored_df.count() == 0


def test_ledger_rejects_plain_parquet_path(spark, tmp_path):
    write_table(tmp_path, "failure_ledger", [{"query_id": "q1"}])
    for path in (tmp_path, tmp_path / "failure_ledger.parquet"):
        with pytest.raises(ValueError, match="plain Parquet"):
            failure_ledger(spark, str(path))


def test_conform_truncates_timestamps_and_flags_first_oversized_column(spark, tmp_path):
    rows = [
        {
            "id": 1,
            "error_code": "x" * 10,
            "load_time": utc("2024-12-03 10:00:00.123999"),
        },
        {"id": 2, "error_code": "x" * 11, "query_id": "q" * 51},
    ]
    conformed_df = failure_ledger(spark, str(tmp_path)).conform(
        frame(spark, schemas.FAILURE_LEDGER, rows)
    )
    assert values(conformed_df, "id", "too_wide", "load_time") == [
        (1, None, utc("2024-12-03 10:00:00.123")),
        (2, "query_id", None),
    ]


def test_oversized_value_fails_entire_append_unless_width_check_is_disabled(
    spark, tmp_path
):
    valid = {"id": 1, "load_time": utc("2024-12-03 10:00:00.123999")}
    oversized = {"id": 2, "error_code": "x" * 11}
    ledger = failure_ledger(spark, str(tmp_path))
    with pytest.raises(
        SparkRuntimeException, match="too wide for the ledger: error_code"
    ):
        ledger.append(frame(spark, ledger.schema, [valid, oversized]), "both")
    ledger.append(frame(spark, ledger.schema, [valid]), "fitting")
    ledger.append(
        frame(spark, ledger.schema, [oversized]), "copied", check_widths=False
    )
    assert values(ledger.read(), "id", "load_time") == [
        (1, utc("2024-12-03 10:00:00.123")),
        (2, None),
    ]


def test_scratch_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    with ScratchDir(spark) as scratch:
        released_df = scratch.keep(source_df)
        active_df = scratch.keep(source_df)
        scratch.release(released_df)
        scratch.release(source_df)
        assert [
            exists(spark, df.inputFiles()[0])
            for df in (source_df, released_df, active_df)
        ] == [True, False, True]
    assert not exists(spark, active_df.inputFiles()[0]) and source_df.count() == 3


def test_outbox_supports_one_gzip_file_per_message(spark, tmp_path):
    messages = [
        {"taskName": 'Données\n"prêtes"', "emails": ["a@example.com"]},
        {"taskName": "Done"},
    ]
    outbox = success_outbox(spark, str(tmp_path), file_per_message=True)
    partition_cols = {"root_task_id": F.lit("007 é/%41"), "local_date": F.lit(MONDAY)}
    outbox.send(
        frame(spark, schemas.SUCCESS_MESSAGE, messages)
        .withColumns(partition_cols)
        .repartition(7),
        "batch",
    )

    written = [
        json.loads(gzip.decompress(file.read_bytes()))
        for file in tmp_path.rglob("*.json.gz")
    ]
    assert sorted(message["taskName"] for message in written) == [
        "Done",
        'Données\n"prêtes"',
    ]
    assert all(list(message) == schemas.SUCCESS_MESSAGE.names for message in written)
    assert sorted(map(str, records(outbox.read().drop(*partition_cols)))) == sorted(
        map(str, written)
    )
    assert values(outbox.read(), *partition_cols) == [("007 é/%41", MONDAY)] * 2


def test_write_error_aborts_entire_export(spark, tmp_path):
    fields = {
        name: F.col("value").cast("string")
        for name in [*schemas.SUCCESS_MESSAGE.names, "root_task_id"]
    }
    fields["local_date"] = F.lit(MONDAY)
    outbox = success_outbox(spark, str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        outbox.send(build_failing_df(spark).withColumns(fields), "batch")
    assert outbox.read().count() == 0
    assert not list(tmp_path.glob("*/root_task_id=*/*/*.json.gz"))


EDGE_CASE_GRAPH_IDS = ["007", "é /%41*+=:", "%2A", "..", "", None]


def build_outbox_messages(spark, graph_ids: list[str | None]):
    rows = [
        {
            "root_task_id": graph_id,
            "local_date": MONDAY if graph_id else None,
            "taskName": "é\n",
        }
        for graph_id in graph_ids
    ]
    schema = schemas.build_schema(
        schemas.SUCCESS_MESSAGE, root_task_id=schemas.STRING, local_date=schemas.DATE
    )
    return frame(spark, schema, rows)


def test_direct_write_matches_spark_output_without_using_committer(
    spark, tmp_path, mounted_path
):
    def read_contents(outbox_dir: str) -> list[tuple]:
        files = (tmp_path / outbox_dir).rglob("*.json.gz")
        return sorted(
            (f.parts[-4:-1], line)
            for f in files
            for line in gzip.decompress(f.read_bytes()).splitlines()
        )

    success_outbox(spark, f"{mounted_path}/by_spark").send(
        build_outbox_messages(spark, EDGE_CASE_GRAPH_IDS), "batch"
    )
    with work_of(spark) as metrics:
        success_outbox(spark, str(tmp_path / "by_tasks")).send(
            build_outbox_messages(spark, EDGE_CASE_GRAPH_IDS), "batch"
        )
    assert read_contents("by_tasks") == read_contents("by_spark") and len(
        read_contents("by_tasks")
    ) == len(EDGE_CASE_GRAPH_IDS)
    assert metrics.written == 0


def test_outbox_commits_nothing_if_any_message_write_fails(spark, tmp_path):
    outbox = success_outbox(spark, str(tmp_path))
    with pytest.raises(PythonException, match="File name too long"):
        outbox.send(build_outbox_messages(spark, ["a", "b", "z" * 300]), "batch")
    assert not list(tmp_path.glob("commit=*"))
    outbox.send(build_outbox_messages(spark, ["a", "b"]), "batch")
    assert values(outbox.read(), "root_task_id") == ["a", "b"]


def test_direct_read_matches_spark_reader_without_using_file_index(
    spark, tmp_path, mounted_path
):
    indexed = success_outbox(spark, f"{mounted_path}/outbox")
    direct = success_outbox(spark, str(tmp_path / "outbox"))
    indexed.send(build_outbox_messages(spark, EDGE_CASE_GRAPH_IDS), "first")
    direct.send(build_outbox_messages(spark, EDGE_CASE_GRAPH_IDS), "second")
    actual, expected = direct.read(), indexed.read()
    assert actual.dtypes == expected.dtypes and values(
        actual, *actual.columns
    ) == values(expected, *actual.columns)
    assert values(actual, "root_task_id") == sorted(
        graph_id or "" for graph_id in EDGE_CASE_GRAPH_IDS * 2
    )
    assert actual.inputFiles() == []
