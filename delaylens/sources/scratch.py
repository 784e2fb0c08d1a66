"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from delaylens.session import is_local
from delaylens.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.Lock()
_short_lived_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. It lasts as long as the application, unless short-lived."""
    return files.join_path(
        _short_lived_folder.get() or _application_folder(spark),
        f"{prefix}-{uuid.uuid4().hex}",
    )


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Like ``scratch_path``, but always application-scoped."""
    return files.join_path(_application_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written within this context on exit, so that it does not accumulate in long-running jobs."""
    with files.passing_folder(spark, _application_folder(spark)) as folder:
        token = _short_lived_folder.set(folder)
        try:
            yield
        finally:
            _short_lived_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so that it is computed only once.

    Unlike caching, this truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    shared_root = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_root)
    with _roots_lock:
        if key not in _roots:
            _roots[key] = files.make_temporary_folder(spark, shared_root)
        return _roots[key]


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return "file://" + tempfile.gettempdir()
