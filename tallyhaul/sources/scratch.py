"""Scratch space on the cluster's shared storage, for intermediate tables and dry runs."""

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.sources.folders import Folder, TemporaryFolder

# A job's output path. None means a dry run that writes to scratch space.
Output = str | os.PathLike | None


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a folder that is accessible to all executors and deleted on application exit.

    It is created under `spark.checkpoint.dir`, which may be unset only in local mode.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = f"file:{tempfile.gettempdir()}"
    return TemporaryFolder(Folder(spark, base_dir), f"tallyhaul-{purpose}")


def resolve_output_folder(spark: SparkSession, output: Output) -> Folder:
    """Return the requested output folder, or a scratch folder for a dry run."""
    return (
        create_scratch_folder(spark, "trial")
        if output is None
        else Folder(spark, os.fspath(output))
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage and, unlike caching, survives executor loss.
    """
    return _materialize_in_folder(
        create_scratch_folder(rows.sparkSession, "stage"), rows
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, reading them in the given session."""
    with create_scratch_folder(spark, "stage") as folder:
        yield _materialize_in_folder(folder, rows)


class StageMaterializer:
    """Materializes stages that each depend only on the previous one, keeping just the latest."""

    def __init__(self) -> None:
        self._last: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next stage, invalidating the DataFrame returned by the previous call."""
        folder = create_scratch_folder(rows.sparkSession, "stage")
        materialized_df = _materialize_in_folder(folder, rows)
        if self._last:
            self._last.release()
        self._last = folder
        return materialized_df


def _materialize_in_folder(folder: Folder, rows: DataFrame) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)
