"""Helpers for listing files and reading or writing small files through the session's Hadoop file systems."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_SUCCESS"
STALE_MARKER = "_WITHDRAWN"


class Entry(NamedTuple):
    name: str
    path: str
    is_folder: bool
    size: int
    modified: int


def join_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to this folder completed successfully."""
    return exists(spark, join_path(path, COMPLETION_MARKER))


def mark_stale(spark: SparkSession, path: str, reason: str) -> None:
    """Mark any existing output in this folder as stale. The next write clears the marker."""
    if is_folder(spark, path):
        write_text(spark, join_path(path, STALE_MARKER), reason)


def is_stale(spark: SparkSession, path: str) -> bool:
    return exists(spark, join_path(path, STALE_MARKER))


def list_folder(spark: SparkSession, folder: str) -> list[Entry]:
    """List a folder's entries sorted by name, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        raise FileNotFoundError(f"no such folder: {folder}")
    statuses = {
        status.getPath().getName(): status for status in fs.listStatus(hadoop_path)
    }
    visible_names = sorted(name for name in statuses if not name.startswith(("_", ".")))
    return [
        _entry_from_status(name, join_path(folder, name), statuses[name])
        for name in visible_names
    ]


def find_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def get_entry(spark: SparkSession, path: str) -> Entry:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such file: {path}")
    return _entry_from_status(
        hadoop_path.getName(), str(path), fs.getFileStatus(hadoop_path)
    )


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_head(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            (stream if codec is None else codec.createInputStream(stream)).readNBytes(
                num_bytes
            )
        )


def read_text(spark: SparkSession, path: str) -> str:
    return read_head(spark, path, 2**31 - 1).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def remove_part_files(spark: SparkSession, folder: str) -> None:
    """Delete the part files from a folder that the caller created in this run, keeping its marker files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        if status.getPath().getName().startswith("part-"):
            fs.delete(status.getPath(), False)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path, fs, hadoop_path = _make_new_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    path, fs, hadoop_path = _make_new_folder(spark, parent)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _make_new_folder(spark: SparkSession, parent: str):
    path = join_path(parent, f"delaylens-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path


def _entry_from_status(name: str, path: str, status) -> Entry:
    return Entry(
        name, path, status.isDirectory(), status.getLen(), status.getModificationTime()
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
