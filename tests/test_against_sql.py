"""Compare every exact-result job with its reference SQL on regular, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketgauge import plain_sql
from marketgauge.jobs import JOBS
from marketgauge.operators.joins import MAX_BROADCAST_ROWS_SETTING
from marketgauge.operators.skew import MIN_HOT_ROWS_SETTING
from marketgauge.plans.core import Core
from marketgauge.session import overridden
from tests.comparison import STATEMENTS, assert_matches_sql

# Results must not depend on these. The last setting marks frequent edge-case keys as hot keys.
ADVERSARIAL_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    MAX_BROADCAST_ROWS_SETTING: "10",
    MIN_HOT_ROWS_SETTING: "5",
}
SETTINGS = {"small_dir": {}, "odd_dir": ADVERSARIAL_SESSION_SETTINGS, "empty_dir": {}}


def compare(spark, job, source_dir):
    statement = plain_sql.load_statement(STATEMENTS[job])
    assert_matches_sql(JOBS[job](spark, source_dir), source_dir, statement)


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Run the selected jobs' comparisons concurrently, since each leaves most cores idle."""
    source_dir = request.getfixturevalue(request.param)
    dependent_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_jobs = sorted({test.callspec.params["job"] for test in dependent_tests})
    with overridden(spark, SETTINGS[request.param]), ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(compare, spark, job, source_dir) for job in selected_jobs
        }


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


def test_edge_case_tables_trigger_skew_handling(spark, odd_dir):
    with overridden(spark, ADVERSARIAL_SESSION_SETTINGS):
        assert Core(spark, odd_dir).hot_items("order_id") is not None
        assert Core(spark, odd_dir).hot_items("product_id") is not None
