"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketgauge.session import build_session, overridden
from tests.marketplace import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            # The suite runs thousands of tiny jobs, which are fastest reusing a small memory pool.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Xmn600m -XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[Iterable[Sequence], str], DataFrame]:
    """Build a DataFrame from rows and a DDL schema, using Arrow to avoid a Python worker."""

    def create_df(rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))


@pytest.fixture
def plans_run(spark: SparkSession, configure, monkeypatch, capsys) -> Callable[[], str]:
    """Capture the physical plans for the test's write, collect, count and isEmpty calls so far."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    recorded_dfs, df_class = [], type(spark.range(0))

    def spy_on(action: Callable) -> Callable:
        return lambda df: recorded_dfs.append(df) or action(df)

    monkeypatch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
    for name in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))

    def get_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[-1]

    return lambda: "".join(map(get_plan, recorded_dfs))


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
