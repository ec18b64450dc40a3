"""Catalog of input tables, each with a configurable location."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tallyhaul.sources.schemas import SCHEMAS, SchemaMismatch, find_schema_errors

CATALOG_PREFIX = "table:"

# A Parquet path, "table:<catalog>.<schema>.<name>" or a DataFrame.
Location = str | os.PathLike | DataFrame


def resolve_table_locations(
    folder: str | os.PathLike, **overrides: Location
) -> dict[str, Location]:
    """Map each table to its Parquet path under `folder`, applying any per-table overrides."""
    root = os.fspath(folder).rstrip("/")
    return {name: f"{root}/{name}.parquet" for name in SCHEMAS} | overrides


class Tables:
    """The input tables of one run, exposed as attributes: `tables.payments`.

    Each table is loaded lazily and its file listing is fixed on first access, so all steps of a job
    see the same snapshot even if new files arrive. With `checked`, its schema is validated first.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, Location],
        *,
        checked: bool = False,
    ) -> None:
        if unknown_tables := locations.keys() - SCHEMAS.keys():
            raise ValueError(
                f"unknown input tables: {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self._locations = dict(locations)
        self._checked = checked
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Tables:
        """Resolve a job's `source` argument to a `Tables` instance."""
        if isinstance(source, Tables):
            return source
        return cls(
            spark,
            source if isinstance(source, Mapping) else resolve_table_locations(source),
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no input table named {name!r}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table, selecting its declared columns in schema order."""
        if name not in self._opened:
            if self._checked:
                self.check(name)
            reader = self.spark.read.schema(SCHEMAS[name])
            self._opened[name] = self._open(name, reader).select(SCHEMAS[name].names)
        return self._opened[name]

    def check(self, *names: str) -> None:
        """Validate the stored schemas against the declared ones and report all errors at once.

        A plain read would not detect a missing Parquet column, because Spark fills it with nulls.
        """
        errors = [
            error
            for name in names
            for error in find_schema_errors(
                name, self._open(name, self.spark.read).schema
            )
        ]
        if errors:
            raise SchemaMismatch("; ".join(errors))

    def _open(self, name: str, reader: DataFrameReader) -> DataFrame:
        if name not in self._locations:
            raise ValueError(f"no location is configured for the table {name!r}")
        location = self._locations[name]
        if isinstance(location, DataFrame):
            return location
        location = os.fspath(location)
        if location.startswith(CATALOG_PREFIX):
            return self.spark.table(location.removeprefix(CATALOG_PREFIX))
        return reader.parquet(location)


# A folder with a <table>.parquet per table, a name-to-location mapping, or a `Tables` instance.
Source = str | os.PathLike | Mapping[str, Location] | Tables
