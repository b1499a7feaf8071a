"""Extract a table of `file_path` and `file_bytes` to a folder, which no Spark sink supports."""

import re
import sys
from collections.abc import Iterable, Iterator
from functools import cache, partial
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.sources.folders import Folder

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and root path for a fully qualified Hadoop-style folder URI."""
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", folder).groups(
        ""
    )
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path.rstrip('/'))}")


def _write_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and move it into place, so task retries are safe."""
    filesystem, root = _resolve_filesystem(folder)
    ensure_dir = cache(filesystem.create_dir)
    for batch in batches:
        for row in batch.to_pylist():
            target_path = f"{root}/{row['file_path']}"
            parent_dir = target_path.rpartition("/")[0]
            ensure_dir(parent_dir)
            temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(row["file_bytes"])
            filesystem.move(temp_path, target_path)
        yield batch.select(["file_path"])


def restore_folder(archive_df: DataFrame, folder: str) -> None:
    """Write each row as a file under `folder`, skipping unsafe paths to prevent path traversal."""
    folder = Folder(archive_df.sparkSession, folder).qualified()
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    valid_df = archive_df.filter(~F.col("file_path").rlike(r"(^|/)\.{0,2}(/|\z)"))
    written_df = valid_df.select("file_path", "file_bytes").mapInArrow(
        partial(_write_files, folder), "file_path string"
    )
    written_df.write.format("noop").mode("append").save()
