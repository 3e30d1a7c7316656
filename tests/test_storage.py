"""Tests for persisted tables, staging tables and the CSV dialect."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketgauge.sources.csv_files import load_raw_csv, read_csv, write_csv
from marketgauge.sources.folders import Folder
from marketgauge.sources.growing_tables import AppendTable, KeyedTable, PartitionedTable
from marketgauge.sources.raw import read_raw
from marketgauge.sources.schemas import RAW_SCHEMAS
from marketgauge.sources.scratch import (
    CHECKPOINT_SETTING,
    Workspace,
    new_scratch_path,
    stage,
)
from marketgauge.sources.tables import Table
from marketgauge.sources.versions import (
    MANIFEST,
    VersionedFolder,
    find_versioned_tables,
)
from tests.comparison import assert_rows

KEY_VALUE_SCHEMA = "key bigint, value bigint"

# Synthetic strings chosen to exercise CSV edge cases.
EDGE_CASE_STRINGS = [
    'a, "quoted" word',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "old\rlines",
    "\n",
    "  outer spaces  ",
    " ",
    "\t",
    "# no comment",
    "nul\0byte",
    "\ufeffmark",
    "null",
    "00123",
    "ação 🙂\u2028",
    "long, " * 5000,
]


def test_failed_write_preserves_previous_version(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(frame([(1, 10)], KEY_VALUE_SCHEMA))
    failing_df = spark.range(10).select(
        F.when(F.col("id") == 9, F.raise_error("lost")).otherwise(0)
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert_rows(table.read(), [(1, 10)])

    table.replace(frame([(2, 20)], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [(2, 20)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "nested" / "table"))
    snapshot_df = table.replace(frame([(1, 10)], KEY_VALUE_SCHEMA))
    first_path = table.latest().path
    table.replace(frame([], KEY_VALUE_SCHEMA))
    assert_rows(snapshot_df, [(1, 10)])
    assert table.read().isEmpty()
    assert [
        tbl.superseded_paths() for tbl in find_versioned_tables(spark, str(tmp_path))
    ] == [[first_path]]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "missing")).read()


def test_replayed_append_is_idempotent(spark, frame, tmp_path):
    df = frame([(1, 10)], KEY_VALUE_SCHEMA)
    table = AppendTable(spark, str(tmp_path / "table"), df.schema)
    assert table.read().isEmpty()
    assert [table.append(df, batch_id) for batch_id in ("0", "1", "1")] == [
        True,
        True,
        False,
    ]
    assert_rows(table.read(), [(1, 10), (1, 10)])
    assert table.superseded_paths() == []


def test_tiered_compaction_does_not_lose_or_duplicate_rows(spark, frame, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), frame([], KEY_VALUE_SCHEMA).schema, max_changes=3
    )
    for batch in range(11):
        for _ in range(2):
            table.append(frame([(batch, None)], KEY_VALUE_SCHEMA), str(batch))
    assert_rows(
        Table(spark, str(tmp_path)).read(), [(batch, None) for batch in range(11)]
    )
    assert len(table.live_paths()) == 3


def test_upserts_survive_replays_and_compaction(spark, frame, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), frame([], KEY_VALUE_SCHEMA).schema, ["key"], max_changes=2
    )
    for batch in (0, 1, 2, 2, 3):
        table.upsert(
            frame([(None, batch), (batch, None)], KEY_VALUE_SCHEMA), str(batch)
        )
    for reader in table, Table(spark, str(tmp_path)):
        assert_rows(reader.read(), [(None, 3), *((batch, None) for batch in range(4))])
    assert (len(table.live_paths()), len(table.superseded_paths())) == (2, 3)


def test_commits_and_reads_do_not_list_version_directories(
    spark, frame, tmp_path, monkeypatch
):
    Table(spark, str(tmp_path)).replace(frame([(1, 10)], KEY_VALUE_SCHEMA))
    monkeypatch.delattr(Folder, "names")
    updates_df = frame([(2, 20)], KEY_VALUE_SCHEMA)
    KeyedTable(spark, str(tmp_path), updates_df.schema, ["key"]).upsert(updates_df)
    assert_rows(Table(spark, str(tmp_path)).read(), [(1, 10), (2, 20)])


@pytest.mark.parametrize("length", [0, 20])
def test_truncated_manifest_causes_no_data_loss(spark, frame, tmp_path, length):
    table = Table(spark, str(tmp_path))
    manifest = tmp_path / MANIFEST
    for value in 10, 20:
        table.replace(frame([(1, value)], KEY_VALUE_SCHEMA))
        manifest.write_bytes(manifest.read_bytes()[:length])
        assert_rows(table.read(), [(1, value)])


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    def write(path):
        Path(path).mkdir()

    existing_path = VersionedFolder(spark, str(tmp_path)).commit(write)
    writer = VersionedFolder(spark, str(tmp_path), keep_superseded=1)
    writer_paths = [writer.commit(write) for _ in range(4)]
    assert sorted(map(str, tmp_path.glob("version=*"))) == [
        existing_path,
        *writer_paths[2:],
    ]


def test_catalog_entry_reflects_every_replace_and_upsert(spark, frame, tmp_path):
    path = str(tmp_path / "it's a table")
    initial_df = frame([(1, 10), (None, 0)], KEY_VALUE_SCHEMA)
    spark.sql(f"CREATE DATABASE names LOCATION '{tmp_path / 'database'}'")
    Table(spark, path).replace(frame([], KEY_VALUE_SCHEMA))
    Table(spark, path).register("names", "pairs")
    Table(spark, path).replace(initial_df)
    assert_rows(spark.newSession().table("names.pairs"), initial_df.collect())
    for updates in [(None, 1), (2, 20)], [(2, None)]:
        KeyedTable(spark, path, initial_df.schema, ["key"]).upsert(
            frame(updates, KEY_VALUE_SCHEMA)
        )
    assert_rows(
        spark.newSession().table("names.pairs"), [(1, 10), (None, 1), (2, None)]
    )


def test_partition_overwrite_preserves_other_partitions(spark, frame, tmp_path):
    df = frame([(1, 10), (2, 20), (3, 30)], KEY_VALUE_SCHEMA)
    table = PartitionedTable(spark, str(tmp_path), df.schema, ["key"])
    table.replace_partitions(df)
    table.replace_partitions(frame([(2, 21), (4, 40)], KEY_VALUE_SCHEMA), also=[(3,)])
    assert_rows(table.read(), [(1, 10), (2, 21), (4, 40)])


def test_staging_tables_use_shared_checkpoint_dir(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: str(tmp_path))
    staged_df = stage(frame([(1, 10)], KEY_VALUE_SCHEMA), "pairs")
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or str(tmp_path)
    assert staged_df.inputFiles()
    assert all(
        checkpoint_dir.removeprefix("file:") in file for file in staged_df.inputFiles()
    )


def test_workspace_deletes_superseded_and_unretained_tables(spark, frame):
    def exists(files):
        return Path(files[0].removeprefix("file:")).exists()

    with Workspace(spark) as workspace:
        first_df = workspace.stage(frame([(1, 10)], KEY_VALUE_SCHEMA), "round")
        first_files = first_df.inputFiles()
        other_files = workspace.stage(first_df, "other").inputFiles()
        second_df = workspace.stage(
            first_df.withColumn("value", F.col("value") + 1), "round"
        )
        assert exists(other_files) and not exists(first_files)
        workspace.keep("round")
    assert not exists(other_files)
    assert_rows(second_df, [(1, 11)])


def test_staging_table_survives_executor_loss(spark):
    counts_df = (
        stage(spark.range(1000).repartition(4), "numbers")
        .groupBy(F.col("id") > 9)
        .count()
    )
    expected = counts_df.collect()

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    assert_rows(counts_df, expected)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "pairs")


def test_csv_round_trip_preserves_strings_timestamps_and_doubles(
    spark, frame, tmp_path
):
    rows = [
        (text, datetime(2022, 3, 13, 2, 30, 0, 1000 * n + 1), 1 / (n + 3), text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    rows.append((None, None, None, None))
    df = frame(rows, "first string, time timestamp_ntz, number double, last string")
    write_csv(df, str(tmp_path / "csv"))
    assert set(read_csv(spark, str(tmp_path / "csv"), df.schema).collect()) == set(rows)


@pytest.mark.parametrize(
    "content", ["key,value\n1,ten\n", "value,key\n1,10\n", "key,value\n1\n"]
)
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    Path(tmp_path, "part.csv").write_text(content)
    with pytest.raises(Exception, match="MALFORMED_RECORD|CSV header does not conform"):
        read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()


def test_loaded_csv_exports_match_source_except_for_empty_strings(
    spark, odd_dir, tmp_path
):
    export_dir = str(tmp_path / "exports")
    target_dir = str(tmp_path / "loaded")
    source_dfs = {name: read_raw(spark, odd_dir, name) for name in RAW_SCHEMAS}
    for name, rows in source_dfs.items():
        write_csv(rows, f"{export_dir}/{name}")
    load_raw_csv(spark, export_dir, target_dir)
    profile_df = load_raw_csv(spark, export_dir, target_dir)

    expected = []
    for name, source_df in source_dfs.items():
        rows = source_df.replace("", None).collect()
        assert_rows(read_raw(spark, target_dir, name), rows)
        for column, data_type in source_df.dtypes:
            non_nulls = [row[column] for row in rows if row[column] is not None]
            char_count = sum(map(len, non_nulls)) if data_type == "string" else None
            counts = (
                len(rows),
                len(rows) - len(non_nulls),
                len(set(non_nulls)),
                char_count,
            )
            expected.append((name, column, *counts))
    assert_rows(profile_df, expected)
