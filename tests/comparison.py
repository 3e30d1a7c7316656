"""Compare a job's result with expected rows or with a DuckDB statement over the same files."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from marketgauge import plain_sql
from marketgauge.jobs import JOBS
from marketgauge.sources.schemas import RAW_SCHEMAS

# Maps each job with an exact result to its reference SQL statement.
STATEMENTS = {name: name for name in JOBS if name in plain_sql.SQL_FILES} | {
    "build_core_layer": "core_layer_profile",
    "full_refresh": "refresh_totals",
    "export_score_tables": "all_scores",
    "validate_raw_tables": "raw_table_checks",
    "stream_order_items_once": "distinct_order_items",
    "stream_reviews_latest": "latest_review_answers",
    "stream_payments_by_order": "counted_payments_by_order",
    "stream_sales_with_distance": "sales_with_distance",
    "stream_daily_orders": "daily_orders",
    "stream_seller_review_alerts": "seller_review_weeks",
    "stream_customer_rfm": "customer_totals",
    "stream_late_order_reviews": "late_order_complaints",
}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``source_dir``."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def select(source_dir: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB, prepending any reference SQL it depends on as CTEs."""
    return (
        connect(source_dir)
        .execute(plain_sql.prepend_dependency_ctes(statement))
        .fetchall()
    )


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, source_dir: str, statement: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the SQL statement's result."""
    cursor = connect(source_dir).execute(statement)
    assert actual.columns == [column[0] for column in cursor.description]
    assert_rows(actual, cursor.fetchall())


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float fields first so rounding errors cannot misalign the compared rows."""
    exact_fields = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_fields, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
