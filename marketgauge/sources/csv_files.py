"""CSV readers and writers that share one dialect, so arbitrary text round-trips."""

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketgauge.concurrency import run_concurrently
from marketgauge.operators.profiling import profile_values
from marketgauge.sources.folders import Folder
from marketgauge.sources.schemas import RAW_SCHEMAS
from marketgauge.sources.tables import output_table

# RFC 4180: a quote inside a field is doubled, and backslashes and spaces are ordinary characters.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls are written as empty fields."""
    df.write.options(**CSV_OPTIONS).csv(path)


def replace_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Replace the export at ``<output_dir>/csv/<name>`` with ``df`` and return that path.

    The files are staged and then swapped in with two renames, so an interrupted write leaves the
    previous export intact. The previous export is archived in ``<output_dir>/csv_history/<name>``.
    """
    output = Folder(df.sparkSession, output_dir)
    target_path = f"csv/{name}"
    run_prefix = f"csv_history/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging_path = f"{run_prefix}-incoming"
    backup_path = f"{run_prefix}-replaced"
    write_csv(df, f"{output_dir}/{staging_path}")
    try:
        if output.holds(target_path):
            output.rename(target_path, backup_path)
        output.rename(staging_path, target_path)
    finally:
        if output.holds(backup_path) and not output.holds(target_path):
            output.rename(backup_path, target_path)
    return f"{output_dir}/{target_path}"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, failing fast on a header or field that does not match the schema.

    Empty fields are read as null. Fields may contain line breaks, so Spark cannot split a file
    across tasks: large exports should consist of many files. In a file with CRLF line endings,
    Spark's parser reads a CRLF inside a field as LF.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.options(multiLine=True, mode="FAILFAST", enforceSchema=False).csv(
        path
    )


def load_raw_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the nine CSV exports into raw tables, replacing any previous load.

    ``source_dir`` contains one directory named after each table. Once loaded, ``output_dir`` can
    be the source of any batch job. Returns row, null, distinct-value and character counts for every
    loaded column, for reconciliation with the source system.
    """

    def load_table(name: str) -> DataFrame:
        df = read_csv(spark, f"{source_dir}/{name}", RAW_SCHEMAS[name])
        return output_table(spark, output_dir, name).replace(df)

    return profile_values(run_concurrently(spark, load_table, RAW_SCHEMAS))
