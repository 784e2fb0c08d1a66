"""Helpers for running Python functions over Arrow batches on executors, in size-bounded chunks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import delaylens
from delaylens.sources import files
from delaylens.sources.scratch import application_scratch_path

# Keep chunks small: an operator's intermediate arrays take roughly 20 times the size of the input text.
_CHUNK_BYTES = 4 * 2**20

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """Apply ``mapInArrow``, first shipping this package so that executors do not need it installed."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_texts(
    df: DataFrame, transform: Callable[[pa.RecordBatch], dict], schema
) -> DataFrame:
    """Apply ``transform`` to each chunk of rows. It must return the columns of ``schema`` as a dict keyed by name."""
    return map_batches(
        df,
        lambda batches: (
            pa.record_batch(transform(chunk)) for chunk in chunk_batches(batches)
        ),
        schema,
    )


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with a few megabytes of ``text``, preserving row order."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // _CHUNK_BYTES
        )
        _, offsets, lengths = np.unique(
            chunk_ids, return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, lengths)


def list_array(lengths: np.ndarray, values) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _ship_package(spark: SparkSession) -> None:
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        package_dir = Path(delaylens.__file__).parent
        # A package imported from an archive was submitted with --py-files and is already on the executors.
        if package_dir.is_dir():
            zip_path = application_scratch_path(spark, "library") + ".zip"
            files.write_bytes(spark, zip_path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(zip_path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
