"""Export folders for downstream systems. Each holds one export, readable without this library.

<output>/<name>/[<partition column>=<value>/]part-*.csv
<output>/<name>/_manifest.json          present only when the export is complete
<output>/_exports/<name>/...            staged and superseded exports
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhaul.sources.folders import Folder
from tallyhaul.sources.formats import Csv

MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class ExportFolder:
    """A CSV export at `<output>/<name>`, optionally partitioned by `partition_by`."""

    output: Folder
    name: str
    file_format: Csv
    partition_by: str | None = None

    def publish(
        self,
        df: DataFrame,
        metadata_fn: Callable[[DataFrame], dict[str, Any]] | None = None,
    ) -> DataFrame:
        """Replace any previous export with `df` and return a DataFrame over the published files.

        The data is staged first. `metadata_fn` receives the rows read back from staging and returns
        manifest entries. If it raises, the previous export is left unchanged.
        """
        prefix = f"_exports/{self.name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        staging_folder = self.output / f"{prefix}-new"
        if self.partition_by:
            writer = self.file_format.writer(df.hint("rebalance", self.partition_by))
            writer.partitionBy(self.partition_by).save(staging_folder.path)
        else:
            self.file_format.writer(df).save(staging_folder.path)
        metadata = (
            metadata_fn(self._read(staging_folder, df.schema)) if metadata_fn else {}
        )

        # Folder renames are not always atomic, so move the manifest out first and write it last.
        if self.is_complete():
            self.output.rename(f"{self.name}/{MANIFEST}", f"{prefix}-replaced.json")
        if self.output.has(self.name):
            self.output.rename(self.name, f"{prefix}-replaced")
        self.output.rename(f"{prefix}-new", self.name)
        self._folder.add_record(MANIFEST, {**metadata, "schema": df.schema.jsonValue()})
        return self._read(self._folder, df.schema)

    def is_complete(self) -> bool:
        """Return whether the export is complete, as indicated by its manifest."""
        return self._folder.has(MANIFEST)

    def manifest(self) -> dict[str, Any]:
        """Read the export's manifest."""
        return self._folder.read_record(MANIFEST)

    def read(self) -> DataFrame:
        """Read the export using the schema stored in its manifest."""
        return self._read(self._folder, StructType.fromJson(self.manifest()["schema"]))

    @property
    def _folder(self) -> Folder:
        return self.output / self.name

    def _read(self, folder: Folder, schema: StructType) -> DataFrame:
        return self.file_format.read(folder.spark.read, schema, [folder.path]).select(
            schema.names
        )
