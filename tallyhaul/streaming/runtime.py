"""Shared streaming utilities: file sources, trigger options and exactly-once batch writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhaul.sources.folders import Folder
from tallyhaul.sources.schemas import SCHEMAS
from tallyhaul.sources.scratch import materialized
from tallyhaul.sources.stored import StoredTable

# State store defaults. Values set on the session take precedence.
_STATE_SETTINGS = {
    # Several jobs keep state for every key they have seen, so use RocksDB to store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing makes frequent small batches cheap, but each restart must replay the log.
_LOG_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

# Number of commits for which a running stream retains its own superseded files before deleting
# them. This gives in-flight readers time to finish.
KEPT_VERSIONS = 100


@dataclass(frozen=True)
class Pace:
    """Trigger, rate limit and state options for a streaming query.

    Attributes:
        interval: processing-time trigger interval, such as "1 minute". If None, the query
            processes all available data and stops.
        files_per_batch: maximum files per input in each micro-batch. Defaults to no limit.
        state_partitions: number of state store partitions. Defaults to the session's shuffle
            partition count and cannot be changed after the first run.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


def read_input_stream(
    spark: SparkSession, inbox: str, table: str, pace: Pace
) -> DataFrame:
    """Read an input table as a Parquet file stream, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.parquet((Folder(spark, inbox) / table).path)


def with_batch_time(rows: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as `batch_time`. It is stable across retries."""
    return rows.withColumn("batch_time", current_timestamp())


def is_first_match_in_batch(condition: Column) -> Column:
    """Return whether a group first met `condition` in its latest batch, based on `batch_time`.

    In update mode, this distinguishes new groups from updated ones without reading the sink.
    """
    return F.min(when(condition, col("batch_time"))).eqNullSafe(F.max("batch_time"))


def has_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether a batch is already committed. Spark may replay the last one on restart."""
    return table.progress("batch", -1) >= batch_id


class BatchLog:
    """An append-only table that commits each micro-batch exactly once.

    Every thousandth batch is compacted with the previous 999 into one folder, so that readers of a
    long-running stream do not have to scan one folder per batch.
    """

    _BATCHES_PER_FOLDER = 1000

    def __init__(self, folder: Folder) -> None:
        self.table = StoredTable(
            folder, partition_by="batch_group", keep_versions=KEPT_VERSIONS
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless the batch is already committed."""
        if has_batch(self.table, batch_id):
            return
        batch_group, position = divmod(batch_id, self._BATCHES_PER_FOLDER)
        batch_df = rows.withColumn("batch_group", lit(batch_group))
        if position < self._BATCHES_PER_FOLDER - 1:
            self.table.append(batch_df, {"batch": batch_id})
        else:
            combined_df = self.table.read([batch_group]).unionByName(batch_df)
            self.table.replace_partitions(combined_df, progress={"batch": batch_id})

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.table.read().drop("batch_group")


def start_append_stream(rows: DataFrame, folder: Folder, pace: Pace) -> StreamingQuery:
    """Append a stream to a Parquet sink, where `spark.read.parquet` sees each row exactly once."""
    writer = rows.writeStream.format("parquet").option("path", folder.path)
    return _start_query(writer, folder, pace)


def start_upsert_stream(
    agg_df: DataFrame, table: StoredTable, keys: Sequence[str], pace: Pace
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting the updated groups."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not has_batch(table, batch_id):
            table.upsert(updates_df, keys, {"batch": batch_id})

    return start_foreach_update(agg_df, upsert_batch, table.folder, pace)


def start_foreach_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: Folder,
    pace: Pace,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply `transform` to each batch of a stateless stream and pass the result to `handler`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read the batch back outside the streaming session, so that AQE can split skewed keys.
        with materialized(folder.spark, transform(batch_df)) as materialized_df:
            handler(materialized_df, batch_id)

    return _start_query(rows.writeStream.foreachBatch(process_batch), folder, pace)


def start_foreach_update(
    agg_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: Folder,
    pace: Pace,
) -> StreamingQuery:
    """Call `handler` with the groups of a streaming aggregation updated by each batch."""

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so consume it fully and only once. Then
        # process its rows outside the streaming session, because that session has AQE disabled.
        with materialized(folder.spark, updates_df) as materialized_df:
            handler(materialized_df, batch_id)

    return _start_query(
        agg_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        pace,
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, folder: Folder, pace: Pace
) -> StreamingQuery:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    defaults = {**_STATE_SETTINGS, _LOG_CHANGES: "true" if pace.interval else "false"}
    settings = {
        key: folder.spark.conf.get(key, value) for key, value in defaults.items()
    }
    if pace.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(pace.state_partitions)
    # A query copies the session config when it starts.
    with _override_conf(folder.spark, settings):
        checkpoint_path = (folder / "_checkpoint").path
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
