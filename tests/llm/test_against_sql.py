"""Check corpus reports that have exact results against their reference SQL."""

import duckdb
import pytest

from marketgauge import plain_sql
from marketgauge.llm.queries import (
    benchmark_overlap,
    nearest_vectors,
    similar_documents,
)
from tests.comparison import assert_rows


@pytest.mark.parametrize(
    "report", [benchmark_overlap, nearest_vectors, similar_documents]
)
def test_report_matches_reference_sql(spark, small_dir, report):
    connection = duckdb.connect()
    for name in "documents", "benchmark", "embeddings":
        connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
    cursor = connection.execute(plain_sql.load_statement(report.__name__))
    actual_df = report(spark, small_dir)
    assert actual_df.columns == [column[0] for column in cursor.description]
    assert_rows(actual_df, cursor.fetchall())
