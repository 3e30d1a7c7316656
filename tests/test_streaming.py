"""Tests that arrival order, batch boundaries, crashes and restarts do not affect stream results."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from marketgauge import plain_sql
from marketgauge.jobs import GROUPS
from marketgauge.sources.folders import Folder
from marketgauge.sources.raw import read_raw
from marketgauge.sources.tables import Table
from marketgauge.streaming import ingest, monitors
from marketgauge.streaming.runner import STATE_SETTINGS, Pace, StreamJob
from tests.comparison import STATEMENTS, assert_matches_sql, assert_rows
from tests.marketplace import add_file, generate_edge_case_tables, write_tables

STREAMED_TABLES = {
    ingest.stream_order_items_once: ["raw_order_items"],
    ingest.stream_reviews_latest: ["raw_reviews"],
    ingest.stream_payments_by_order: ["raw_payments"],
    ingest.stream_sales_with_distance: ["raw_order_items"],
    monitors.stream_daily_orders: ["raw_orders"],
    monitors.stream_seller_review_alerts: ["raw_reviews"],
    monitors.stream_customer_rfm: ["raw_orders", "raw_order_items"],
    monitors.stream_late_order_reviews: ["raw_orders", "raw_reviews"],
}
FILE_BY_FILE = Pace(batch_files=1)


def write_initial_batch(source: Path, job) -> dict[str, list[tuple]]:
    """Write the source tables with a subset of the job's streamed rows and return the remainder."""
    tables = generate_edge_case_tables()
    write_tables(
        source, **tables | {name: tables[name][:300] for name in STREAMED_TABLES[job]}
    )
    return {name: tables[name][300:] for name in STREAMED_TABLES[job]}


def assert_complete(spark, job, source: Path, output: Path) -> DataFrame:
    result_df = job(spark, str(source), str(output), pace=FILE_BY_FILE)
    assert_matches_sql(
        result_df, str(source), plain_sql.load_statement(STATEMENTS[job.__name__])
    )
    sink_df = Table(
        spark, f"{output}/streams/{job.__name__.removeprefix('stream_')}/table"
    ).read()
    assert_rows(sink_df.select(result_df.columns), result_df.collect())
    return result_df


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("job", GROUPS["Streaming"])
def test_restart_ingests_only_new_files(spark, tmp_path, job):
    source = tmp_path / "source"
    output = tmp_path / "output"
    remaining_rows = write_initial_batch(source, job)
    initial_rows = assert_complete(spark, job, source, output).collect()
    for name, rows in remaining_rows.items():
        add_file(source, name, rows[:200])
        add_file(source, name, rows[200:])
    assert_rows(
        job(spark, str(source), str(output), pace=Pace(paused=True)), initial_rows
    )
    assert_complete(spark, job, source, output)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


@pytest.mark.parametrize("job", GROUPS["Streaming"])
def test_missing_or_reloaded_source_raises(spark, empty_dir, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="holds no raw_"):
        job(spark, str(tmp_path))
    for name in STREAMED_TABLES[job]:
        Table(spark, str(tmp_path / name)).replace(read_raw(spark, empty_dir, name))
    with pytest.raises(ValueError, match="cannot be read as a stream"):
        job(spark, str(tmp_path))


@pytest.mark.parametrize("job", GROUPS["Streaming"])
def test_plan_uses_only_aggregation_state_and_no_python_udfs(
    spark, empty_dir, monkeypatch, capsys, job
):
    monkeypatch.setattr(StreamJob, "_write_batches", lambda _, df, write: df.explain())
    job(spark, empty_dir)
    plan = capsys.readouterr().out
    assert "StreamingRelation" in plan
    assert not re.search(
        "Python|Arrow|Pandas|StreamingDeduplicate|SymmetricHashJoin", plan
    )


def test_output_is_readable_while_stream_ingests_new_files(spark, tmp_path):
    job = monitors.stream_daily_orders
    source = tmp_path / "source"
    output = tmp_path / "output"
    remaining_rows = write_initial_batch(source, job)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job, spark, str(source), str(output), pace=Pace("1 second")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(source, "raw_orders", remaining_rows["raw_orders"])
            query.processAllAvailable()
            daily_df = job(spark, str(source), str(output), pace=Pace(paused=True))
            assert_matches_sql(
                daily_df, str(source), plain_sql.load_statement("daily_orders")
            )
        finally:
            query.stop()


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize(
    "job",
    [
        ingest.stream_payments_by_order,
        ingest.stream_sales_with_distance,
        monitors.stream_seller_review_alerts,
        monitors.stream_customer_rfm,
        monitors.stream_late_order_reviews,
    ],
)
def test_writes_exactly_once_despite_crash_before_or_after_commit(
    spark, tmp_path, job, stored
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    for name, rows in write_initial_batch(source, job).items():
        add_file(source, name, rows)
    original_add_marker = Folder.add_marker

    def simulate_crash(folder, name):
        if stored:
            original_add_marker(folder, name)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "add_marker", simulate_crash)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(spark, str(source), str(output), pace=FILE_BY_FILE)
    assert_complete(spark, job, source, output)
