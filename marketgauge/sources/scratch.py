"""Intermediate tables in the shared directory configured by ``spark.checkpoint.dir``.

Each Spark application creates its own subdirectory, which is deleted on exit. The setting is
optional only in local mode, which falls back to the system temp directory.
"""

import logging
import re
import tempfile
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketgauge.sources.compression import compressed_parquet_writer
from marketgauge.sources.folders import Folder

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = Lock()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the scratch directory and return a scan of that table.

    This truncates the lineage and survives executor loss. Unlike caching, it also lets each reader
    prune columns and gives Spark accurate size statistics for choosing broadcast joins.
    """
    return _materialize_to_parquet(
        df.sparkSession, df, new_scratch_path(df.sparkSession, name)
    )


class Workspace:
    """Context manager for intermediate tables that are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[str, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        for name in list(self._paths):
            self._remove(name)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df``, replacing this workspace's previous table of the same name.

        A loop therefore keeps at most two iterations on disk, however long it runs.
        """
        path = new_scratch_path(self._spark, name)
        staged_df = _materialize_to_parquet(self._spark, df, path)
        self._remove(name)
        self._paths[name] = path
        return staged_df

    def keep(self, name: str) -> None:
        """Exclude the named table from cleanup when the block exits."""
        del self._paths[name]

    def _remove(self, name: str) -> None:
        if name in self._paths:
            Folder(self._spark, self._paths.pop(name)).remove()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path, valid until the application exits."""
    return f"{get_application_folder(spark)}/{name}-{uuid4().hex}"


def get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's directory under the scratch root."""
    with _application_folders_lock:
        scratch_root = _get_scratch_root(spark)
        key = (spark.sparkContext.applicationId, scratch_root)
        if key not in _application_folders:
            name = f"marketgauge-{uuid4().hex}"
            Folder(spark, scratch_root).add_temporary_folder(name)
            _application_folders[key] = f"{scratch_root.rstrip('/')}/{name}"
        return _application_folders[key]


def _materialize_to_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    log.info("Computing the intermediate table %s", path)
    compressed_parquet_writer(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
