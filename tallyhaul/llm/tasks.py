"""Utilities for running Python on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyhaul
from tallyhaul.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# One batch of task output: a dict of columns by name, or a list of row tuples in schema order.
BatchOutput = dict[str, object] | list[tuple]

_MAX_BATCH_SIZE = 2**20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[BatchOutput]], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty partition and convert its output to `schema`."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        for output in filter(None, func(chain([first_batch], batches))):
            if isinstance(output, list):
                output = dict(zip(arrow_schema.names, zip(*output), strict=True))
            yield pa.RecordBatch.from_pydict(output, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = _MAX_BATCH_SIZE
) -> Batches:
    """Split batches so that each has at most `limit` bytes or items in `column`, or just one row."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = np.append(
            0, np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def batch_by_size(
    items: Iterable, limit: int, size: Callable[[Any], int] = len
) -> Iterator[list]:
    """Group items into lists, yielding each as soon as its total size reaches `limit`."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*[column.to_pylist() for column in batch.columns])


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(tallyhaul.__file__).parent
    # If not a directory, it was imported from a spark-submit archive the executors already have.
    if package.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = create_scratch_folder(spark, "code")
        filename = f"tallyhaul-{uuid4().hex}.zip"
        folder.add_file(filename, zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / filename).path)
    _shipped_contexts.add(spark.sparkContext)
