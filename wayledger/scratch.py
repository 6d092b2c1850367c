"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wayledger.paths import SharedPath
from wayledger.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TEMP_FOLDER: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)
_APPLICATION_FOLDERS: dict[tuple[str, str], SharedPath] = {}
_FOLDER_CREATION_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary folder if it is unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wayledger-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in scratch storage."""
    return (
        f"{_TEMP_FOLDER.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, even on failure. Use for repeated steps and sensitive data."""
    folder = _application_folder(spark) / uuid.uuid4().hex
    token = _TEMP_FOLDER.set(str(folder))
    try:
        yield
    finally:
        _TEMP_FOLDER.reset(token)
        folder.discard()


def materialize(
    rows: DataFrame, label: str, into: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to scratch storage and read them back in the `into` session (by default, their own).

    This truncates lineage like a checkpoint. Parquet also preserves column pruning and gives the optimizer
    accurate size statistics, so downstream joins only broadcast the result if it is actually small.
    """
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return (into or rows.sparkSession).read.schema(rows.schema).parquet(path)


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the folder for a job's tables: `output_dir` if set, otherwise a new scratch folder for a trial run."""
    return output_dir or scratch_folder(spark, "output")


def _application_folder(spark: SparkSession) -> SharedPath:
    """Get or create the application's scratch folder. Lazy DataFrames read from it, so it is deleted at shutdown."""
    with _FOLDER_CREATION_LOCK:
        root, app_id = key = shared_folder(spark), spark.sparkContext.applicationId
        if key not in _APPLICATION_FOLDERS:
            folder = (
                SharedPath(spark, root) / f"wayledger-{app_id}-{uuid.uuid4().hex[:8]}"
            )
            folder.make_temporary()
            _register_cleanup_on_stop(spark, folder)
            _APPLICATION_FOLDERS[key] = folder
        return _APPLICATION_FOLDERS[key]


def _register_cleanup_on_stop(spark: SparkSession, folder: SharedPath) -> None:
    """Wrap `SparkContext.stop` to delete `folder`, since PySpark has no application-end listener."""
    original_stop = spark.sparkContext.stop

    def stop_and_clean_up() -> None:
        original_stop()
        folder.discard()

    spark.sparkContext.stop = stop_and_clean_up
