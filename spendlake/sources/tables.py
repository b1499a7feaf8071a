"""Versioned Parquet tables whose schema may gain columns but never change a column's type.

Each write goes to a new directory and is committed by publishing a small manifest that lists the
directories in the table. Only one writer per table is supported at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.functions.text import quoted
from spendlake.sources.catalog import (
    NULL_PARTITION,
    register_partitions,
    register_table,
)
from spendlake.sources.folders import Folder
from spendlake.sources.parquet import create_empty_df, parquet_writer, read_parquet

_STREAM_PREFIX = "stream:"

# Metadata to store with a version, or a callback that computes it from the newly written rows.
# If the callback raises, the write is not committed.
type Properties = Mapping[str, str] | Callable[[DataFrame], Mapping[str, str]] | None


class TypeChangeError(ValueError):
    """Raised when a batch changes the type of an existing column."""


class MissingTableError(LookupError):
    """Raised when the table or the requested version does not exist."""


def merge_schema(table_schema: StructType | None, batch: DataFrame) -> DataFrame:
    """Align a batch to the table schema, null-filling missing columns and placing new ones last."""
    if table_schema is None:
        return batch
    batch_types = dict(batch.dtypes)
    for column in table_schema:
        stored_type = column.dataType.simpleString()
        if batch_types.get(column.name, stored_type) != stored_type:
            raise TypeChangeError(
                f"Column {column.name} is stored as {stored_type} "
                f"and cannot become {batch_types[column.name]}"
            )
    if list(batch_types) == table_schema.names:
        return batch
    missing_columns = {
        column.name: F.lit(None).cast(column.dataType)
        for column in table_schema
        if column.name not in batch_types
    }
    merged_columns = dict.fromkeys([*table_schema.names, *batch_types])
    return batch.withColumns(missing_columns).selectExpr(*map(quoted, merged_columns))


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    `batches` lists the batches it contains, so a restarted job can skip completed writes.
    """

    number: int
    schema_json: dict
    folders: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)


def _format_manifest_name(version_number: int) -> str:
    return f"{version_number:010}.json"


def _get_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _exclude_partitions(folders: list[str], partitions: set[str]) -> list[str]:
    return [folder for folder in folders if _get_partition(folder) not in partitions]


def format_stream_batch_name(query_id: str, batch_id: int) -> str:
    """Build a micro-batch name. Tables track only a stream's last batch, as no other can replay."""
    return f"{_STREAM_PREFIX}{query_id}/{batch_id}"


def _record_batch(batches: list[str], batch: str | None) -> list[str]:
    if batch is None:
        return batches
    if batch.startswith(_STREAM_PREFIX):
        stream_id = batch.partition("/")[0]
        batches = [name for name in batches if not name.startswith(f"{stream_id}/")]
    return [*batches, batch]


class VersionedTable:
    """A Parquet table with atomic commits and time travel.

    Files are immutable, so a batch can safely be derived from the table it is written to.
    Writes that pass a `batch` name are idempotent: a batch the table already contains is skipped.
    Partition columns, if any, must be integers or dates.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = tuple(partition_by)
        self._notes = Folder(spark, f"{self.path}/_versions")

    def exists(self, version_number: int = 0) -> bool:
        return (self._notes / _format_manifest_name(version_number)).exists()

    def version(self, version_number: int) -> Version:
        if not self.exists(version_number):
            raise MissingTableError(f"{self.path} has no version {version_number}")
        return Version(
            **json.loads(self._notes.read_note(_format_manifest_name(version_number)))
        )

    def history(self) -> list[Version]:
        return [
            self.version(version_number)
            for version_number in range(self._count_versions())
        ]

    def latest(self) -> Version | None:
        count = self._count_versions()
        return self.version(count - 1) if count else None

    def current(self) -> Version:
        """Return the latest version, or raise `MissingTableError` if there is none."""
        if (latest := self.latest()) is None:
            raise MissingTableError(f"No table has been written to {self.path}")
        return latest

    def _count_versions(self) -> int:
        """Count versions by exponential search. Numbers are contiguous, so no listing is needed."""
        low, high = -1, 0
        while self.exists(high):
            low, high = high, 2 * high + 1
        return bisect_left(range(high), True, low + 1, key=lambda n: not self.exists(n))

    def _publish(
        self, previous: Version | None, schema: StructType, **manifest_fields
    ) -> Version:
        version_number = previous.number + 1 if previous else 0
        version = Version(
            version_number, schema.toNullable().jsonValue(), **manifest_fields
        )
        self._notes.publish_note(
            _format_manifest_name(version_number), json.dumps(asdict(version))
        )
        return version

    def overwrite(
        self, df: DataFrame, batch: str | None = None, properties: Properties = None
    ) -> Version:
        """Replace all rows."""
        previous = self.latest()
        if previous and previous.batches == [batch]:
            return previous
        return self._write(previous, df, [], [batch] if batch else [], properties)

    def append(
        self,
        df: DataFrame,
        batch: str | None = None,
        properties: Properties = None,
        replacing: Iterable[Sequence] = (),
    ) -> Version:
        """Append rows, dropping the existing partitions in `replacing` in the same commit."""
        previous = self.latest()
        if previous is None:
            return self.overwrite(df, batch, properties)
        if batch in previous.batches:
            return previous
        replaced_partitions = {self._partition_path(values) for values in replacing}
        retained_folders = _exclude_partitions(previous.folders, replaced_partitions)
        return self._write(
            previous,
            df,
            retained_folders,
            _record_batch(previous.batches, batch),
            properties,
        )

    def overwrite_partitions(self, df: DataFrame) -> Version:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Rebalancing gives small partitions one file each and splits large ones over many tasks.
        """
        previous = self.latest()
        df = merge_schema(previous and previous.schema, df)
        new_folders = self._write_folders(df.hint("rebalance", *self.partition_by))
        retained_folders = _exclude_partitions(
            previous.folders if previous else [], set(map(_get_partition, new_folders))
        )
        return self._publish(
            previous, df.schema, folders=retained_folders + new_folders
        )

    def restore(self, version_number: int | None) -> Version:
        """Recommit an earlier version, or an empty one for None. No rows are read or written."""
        current = self.current()
        if version_number is None:
            return self.overwrite(create_empty_df(self.spark, current.schema))
        target = self.version(version_number)
        return self._publish(
            current,
            target.schema,
            folders=target.folders,
            batches=target.batches,
            properties=target.properties,
        )

    def compact(self) -> Version:
        """Compact the small files left by repeated appends into a new version."""
        version = self.current()
        df = self.read(version.number).hint("rebalance", *self.partition_by)
        return self._write(version, df, [], version.batches, version.properties)

    def unneeded_folders(self, keep_versions: int = 1) -> list[str]:
        """List write directories unreferenced by the last `keep_versions` versions, for cleanup.

        This includes uncommitted writes from interrupted jobs, so call it only while no job is
        writing.
        """
        if keep_versions < 1:
            raise ValueError("At least the latest version must be kept")
        retained = map(self.version, range(self._count_versions())[-keep_versions:])
        referenced = {
            folder.partition("/")[0]
            for version in retained
            for folder in version.folders
        }
        write_folders = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}" for name in write_folders if name not in referenced
        ]

    def holds(self, batch: str | None) -> bool:
        latest = self.latest()
        return latest is not None and batch in latest.batches

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        version = (
            self.current() if version_number is None else self.version(version_number)
        )
        return self._read(version.schema, version.folders)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with `schema` if there is none."""
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def register(self, name: str) -> None:
        """Register the latest version in the catalog. Requires one directory per partition."""
        version = self.current()
        paths = {
            _get_partition(folder): f"{self.path}/{folder}"
            for folder in version.folders
        }
        if len(paths) != len(version.folders):
            raise ValueError(
                f"{self.path} holds several appends; compact it to register it"
            )
        if self.partition_by:
            register_partitions(
                self.spark, name, self.path, version.schema, self.partition_by, paths
            )
        else:
            register_table(self.spark, name, paths[""], version.schema)

    def _read(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = read_parquet(self.spark, schema, paths, self.path)
        return df.selectExpr(*map(quoted, schema.names))

    def _write(
        self,
        previous: Version | None,
        df: DataFrame,
        retained_folders: list[str],
        batches: list[str],
        properties: Properties,
    ) -> Version:
        df = merge_schema(previous and previous.schema, df)
        new_folders = self._write_folders(df)
        if callable(properties):
            properties = properties(self._read(df.schema, new_folders))
        return self._publish(
            previous,
            df.schema,
            folders=retained_folders + new_folders,
            batches=batches,
            properties=dict(properties or {}),
        )

    def _write_folders(self, df: DataFrame) -> list[str]:
        folders = [f"write_id=w{uuid4().hex}"]
        parquet_writer(df, self.partition_by).save(f"{self.path}/{folders[0]}")
        for _ in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in Folder(self.spark, f"{self.path}/{folder}").names()
            ]
        return folders

    def _partition_path(self, values: Sequence) -> str:
        return "/".join(
            f"{column}={NULL_PARTITION if value is None else value}"
            for column, value in zip(self.partition_by, values, strict=True)
        )
