"""Streaming job that maintains the hold list of duplicate payment keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, substring
from pyspark.sql.streaming import StreamingQuery

from tallyhaul.plans.payments import feed
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.stored import StoredTable
from tallyhaul.streaming import runtime
from tallyhaul.streaming.runtime import Pace, read_input_stream

_HOLD_LIST_PARTITIONS = 4096


class HoldList:
    """Tracks duplicate payment keys, regardless of the time between arrivals.

    Rows with malformed amounts are written to `quarantine` instead of failing the stream.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._table = StoredTable(
            Folder(spark, output) / "hold_list",
            "day_hash",
            keep_versions=runtime.KEPT_VERSIONS,
        )
        self._quarantine = Folder(spark, output) / "quarantine"

    def start(self, inbox: str, pace: Pace = Pace()) -> list[StreamingQuery]:
        """Start streaming `payments` from the inbox."""
        payments_df = read_input_stream(self._spark, inbox, "payments", pace)
        # Keys are prefixed with the payment date, so a batch of recent rows touches few partitions.
        day_hash = pmod(
            F.hash(substring("match_key", 1, 8)), lit(_HOLD_LIST_PARTITIONS)
        )
        duplicates_df = (
            payments_df.where(feed.is_eligible() & feed.match_key().isNotNull())
            .groupBy(feed.match_key().alias("match_key"))
            .agg(
                count("*").alias("copies"),
                F.min("loaded_at").alias("first_seen_at"),
                F.max("loaded_at").alias("last_seen_at"),
            )
            .where(col("copies") > 1)
            .withColumn("day_hash", day_hash)
        )
        return [
            runtime.start_upsert_stream(
                duplicates_df, self._table, ["match_key"], pace
            ),
            runtime.start_append_stream(
                feed.get_malformed_rows(payments_df), self._quarantine, pace
            ),
        ]

    def read(self) -> DataFrame:
        """Return each duplicate key with its row count and its first and last arrival times."""
        return self._table.read().drop("day_hash")

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their rejection reasons."""
        return self._spark.read.parquet(self._quarantine.path)
