"""Versioned tables with atomic commits, so a job can fail at any point and be safely rerun.

    <table>/data/write=<id>/[<partition column>=<value>/]part-*    immutable data files
    <table>/_versions/<number>.json                                manifest of active folders

Spark's overwrite mode deletes the old files before the new ones are complete. Instead, each change
is written to a new folder and then committed by adding a small manifest. Until that manifest
exists, readers see the previous version. Nothing is overwritten in place.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhaul.sources.folders import Folder, OwnedFolder
from tallyhaul.sources.formats import Csv, Parquet

_log = logging.getLogger(__name__)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Metadata committed with a version so that a job can resume after a restart.
Progress = Mapping[str, Any]


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the state before the first commit."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A versioned, file-based table that supports one writer at a time.

    Attributes:
        folder: root directory of the table.
        partition_by: date or numeric column to partition by.
        file_format: format of the data files.
        rebalance: shuffle before writing, so that a small partition becomes one file and a large
            one is split across tasks. Unnecessary if the input is already clustered by partition.
        keep_versions: retention for long-running writers such as streams. Files written by this
            instance are deleted once they have been unreferenced for this many versions.
    """

    folder: Folder
    partition_by: str | None = None
    file_format: Parquet | Csv = Parquet()
    rebalance: bool = True
    keep_versions: int | None = None
    # For each write by this instance, the last version that referenced each of its folders.
    _own: dict[OwnedFolder, dict[str, int]] = field(
        default_factory=dict, init=False, compare=False
    )

    def version(self) -> Version:
        """Return the current version."""
        number = self._latest_number()
        if number == 0:
            return Version()
        return Version(
            **(self.folder / "_versions").read_record(_version_file_name(number))
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest_number() > 0

    def progress(self, key: str, default: Any = None) -> Any:
        """Return the last committed progress value for `key`."""
        return self.version().progress.get(key, default)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions, as they appear in directory names."""
        return _get_partition_values(self.version().folders)

    def paths(self, partitions: Iterable[Any] | None = None) -> list[str]:
        """Return the current version's data directories, for use by external systems."""
        return self._paths(self.version(), partitions)

    def superseded_paths(self) -> list[str]:
        """Return the data directories unreferenced by the current version, for retention cleanup.

        Uncommitted output is included, so call this only when no write is in progress.
        """
        data_dir = self.folder / "data"
        active_folders = set(self.version().folders)
        write_dirs = {name.partition("/")[0] for name in active_folders}
        unused = [name for name in data_dir.names() if name not in write_dirs]
        for write_dir in write_dirs - active_folders:
            unused += [
                name
                for name in self._partitions_in(write_dir)
                if name not in active_folders
            ]
        return [(data_dir / name).path for name in sorted(unused)]

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later commits."""
        return self._read(self.version(), partitions)

    def replace(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the entire table with `rows`."""
        base = self.version()
        self._commit(base, rows.schema, self._write(rows), progress)

    def append(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        dropping: Sequence[Any] = (),
    ) -> None:
        """Drop the existing partitions in `dropping` and append `rows` in a single commit."""
        base = self._version_matching(rows)
        dropped = self._partition_names(dropping) if dropping else ()
        retained = [
            name for name in base.folders if _get_partition_name(name) not in dropped
        ]
        self._commit(base, rows.schema, retained + self._write(rows), progress)

    def compact(self, max_folders: int) -> None:
        """Compact each partition that spans more than `max_folders` folders into one."""
        folder_counts = Counter(map(_get_partition_name, self.version().folders))
        if fragmented := _get_partition_values(
            name for name, count in folder_counts.items() if count > max_folders
        ):
            self.replace_partitions(self.read(fragmented))

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Any] = (),
        progress: Progress | None = None,
    ) -> list[str]:
        """Overwrite the partitions present in `rows` and return their values.

        Any partition listed in `partitions` that receives no rows is dropped.
        """
        return self._replace_partitions(
            self._version_matching(rows), rows, partitions, progress
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Rewrite only the affected partitions with `merge_fn(existing_df, updates_df)`.

        `updates_df` is evaluated more than once, so materialize it if it is expensive to compute.
        """
        base = self._version_matching(updates_df)
        affected, existing_df = [], updates_df.limit(0)
        if base.folders:
            partitions_df = updates_df.select(
                col(self.partition_by).cast("string")
            ).distinct()
            affected = [value for (value,) in partitions_df.collect()]
            existing_df = self._read(base, affected)
        self._replace_partitions(
            base, merge_fn(existing_df, updates_df), affected, progress
        )

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        progress: Progress | None = None,
    ) -> None:
        """Upsert rows using null-safe key equality. A key must not move between partitions."""
        self.merge(updates_df, partial(overwritten, keys=keys), progress)

    def _latest_number(self) -> int:
        """Binary search the consecutive manifests for the latest, since streams create many."""
        versions_dir = self.folder / "_versions"
        low, high = 0, 1
        while versions_dir.has(_version_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if versions_dir.has(_version_file_name(mid)):
                low = mid
            else:
                high = mid
        return low

    def _version_matching(self, rows: DataFrame) -> Version:
        """Return the current version after validating that `rows` matches its schema."""
        base = self.version()
        if base.schema:
            expected = {
                f.name: f.dataType.simpleString()
                for f in StructType.fromJson(base.schema)
            }
            if expected != (actual := dict(rows.dtypes)):
                raise ValueError(
                    f"{self.folder.path} has the columns {expected}, not {actual}"
                )
        return base

    def _paths(self, version: Version, partitions: Iterable[Any] | None) -> list[str]:
        folders = version.folders
        if partitions is not None:
            requested = self._partition_names(partitions)
            folders = [
                name for name in folders if _get_partition_name(name) in requested
            ]
        return [(self.folder / "data" / name).path for name in folders]

    def _read(self, version: Version, partitions: Iterable[Any] | None) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(
                f"no table has been completed in {self.folder.path}"
            )
        spark = self.folder.spark
        schema = StructType.fromJson(version.schema)
        paths = self._paths(version, partitions)
        if not paths:
            return create_empty_df(spark, schema)
        reader = spark.read.option("basePath", (self.folder / "data").path)
        return self.file_format.read(reader, schema, paths).select(schema.names)

    def _replace_partitions(
        self,
        base: Version,
        rows: DataFrame,
        partitions: Iterable[Any],
        progress: Progress | None,
    ) -> list[str]:
        new_folders = self._write(rows)
        replaced = self._partition_names(partitions) | {
            _get_partition_name(name) for name in new_folders
        }
        retained = [
            name for name in base.folders if _get_partition_name(name) not in replaced
        ]
        self._commit(base, rows.schema, retained + new_folders, progress)
        return _get_partition_values(new_folders)

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = OwnedFolder(self.folder / "data", "write=w")
        new_folders = [write_dir.path.rpartition("/")[2]]
        if self.partition_by is None:
            self.file_format.writer(rows).save(write_dir.path)
        else:
            if self.rebalance:
                rows = rows.hint("rebalance", self.partition_by)
            self.file_format.writer(rows).partitionBy(self.partition_by).save(
                write_dir.path
            )
            new_folders = self._partitions_in(*new_folders)
        if self.keep_versions is not None:
            self._own[write_dir] = dict.fromkeys(new_folders, 0)
        return new_folders

    def _remove_own_unused(self, version: Version) -> None:
        active_folders = set(version.folders)
        for write_dir, last_referenced in list(self._own.items()):
            for name in list(last_referenced):
                if name in active_folders:
                    last_referenced[name] = version.number
                elif version.number - last_referenced[name] > self.keep_versions:
                    write_dir.remove(name.partition("/")[2] or ".")
                    del last_referenced[name]
            if not last_referenced:
                write_dir.remove()
                del self._own[write_dir]

    def _partitions_in(self, write_dir: str) -> list[str]:
        children = (self.folder / "data" / write_dir).names()
        return [f"{write_dir}/{child}" for child in children if "=" in child]

    def _commit(
        self,
        base: Version,
        schema: StructType,
        folders: list[str],
        progress: Progress | None,
    ) -> None:
        merged_progress = {**base.progress, **(progress or {})}
        if base.number and (folders, merged_progress) == (base.folders, base.progress):
            return
        version = Version(base.number + 1, schema.jsonValue(), folders, merged_progress)
        (self.folder / "_versions").add_record(
            _version_file_name(version.number), asdict(version)
        )
        _log.info("%s is at version %d", self.folder.path, version.number)
        self._remove_own_unused(version)

    def _partition_names(self, values: Iterable[Any]) -> set[str]:
        if self.partition_by is None:
            raise ValueError(f"{self.folder.path} has no partitions")
        return {
            f"{self.partition_by}={_NULL_PARTITION if v is None else v}" for v in values
        }


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _get_partition_name(folder: str) -> str:
    return folder.rpartition("/")[2]


def _get_partition_values(folders: Iterable[str]) -> list[str]:
    return sorted({_get_partition_name(name).partition("=")[2] for name in folders})


def overwritten(
    stored: DataFrame, changed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the result of upserting `changed` into `stored`, using null-safe key equality."""
    join_condition = [
        col(f"stored.{key}").eqNullSafe(col(f"changed.{key}")) for key in keys
    ]
    unchanged_df = stored.alias("stored").join(
        changed.alias("changed"), join_condition, "left_anti"
    )
    return changed.unionByName(unchanged_df)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(column.dataType).alias(column.name) for column in schema]
    return spark.range(0).select(columns).limit(0)


def publish(
    rows: DataFrame, folder: Folder, file_format: Parquet | Csv = Parquet()
) -> DataFrame:
    """Overwrite the table in `folder` with `rows` and read it back from storage."""
    table = StoredTable(folder, file_format=file_format)
    table.replace(rows)
    return table.read()
