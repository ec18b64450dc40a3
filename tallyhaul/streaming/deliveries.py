"""Streaming jobs for dispatches, stops and charges: subtotals, exceptions and the charge journal.

None of these jobs uses a watermark, so late data is never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhaul.defaults import INVOICED_INSTANCE
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import sum_by_normalized_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.plans.billing.exceptions import count_exceptions_per_dispatch
from tallyhaul.plans.billing.feeds import group_by_charge, is_late
from tallyhaul.plans.billing.matching import (
    in_weeks,
    count_truck_listings,
    weight_by_matches,
)
from tallyhaul.sources.blocks import IdBlockTable
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.schemas import SCHEMAS
from tallyhaul.sources.scratch import materialize
from tallyhaul.sources.stored import StoredTable, overwritten
from tallyhaul.streaming import runtime
from tallyhaul.streaming.runtime import BatchLog, Pace, read_input_stream, has_batch

_SUBTOTAL_COLUMNS = ("delivery_subtotal", "truck_count", "late_count")


class LiveSubtotals:
    """Maintains weekly delivery subtotals and late dispatch counts per location.

    `source` provides the trucks and branches, which are read once at startup. Each micro-batch is
    pre-aggregated by truck and week before the join, so a frequent truck name does not cause skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        *,
        instance: int = INVOICED_INSTANCE
    ) -> None:
        self._spark = spark
        self._source = source
        self._table = StoredTable(
            Folder(spark, output) / "subtotals",
            "week_end",
            keep_versions=runtime.KEPT_VERSIONS,
        )
        self._instance = instance

    def start(self, inbox: str, pace: Pace = Pace()) -> list[StreamingQuery]:
        """Start streaming `dispatches` from the inbox."""
        tables = Tables.of(self._spark, self._source)
        dispatches_df = read_input_stream(self._spark, inbox, "dispatches", pace)
        instance_df = in_weeks(
            dispatches_df.where(col("instance_id") == self._instance)
        )
        locations_df = tables.branches.select("branch_id", "location")
        listings_df = materialize(
            count_truck_listings(
                tables.trucks, locations_df, normalize_text("truck_name")
            )
        )
        process_batch = partial(self._add, listings_df)
        return [
            runtime.start_foreach_batch(
                instance_df,
                process_batch,
                self._table.folder,
                pace,
                _aggregate_per_truck,
            )
        ]

    def read(self) -> DataFrame:
        """Return the current subtotals by week and location."""
        return self._table.read()

    def _add(
        self, listings_df: DataFrame, truck_totals_df: DataFrame, batch_id: int
    ) -> None:
        if has_batch(self._table, batch_id):
            return
        partials_df = truck_totals_df.join(listings_df, "truck_key").select(
            "week_end",
            "location",
            *[weight_by_matches(name).alias(name) for name in _SUBTOTAL_COLUMNS]
        )
        if self._table.exists():
            weeks = (
                truck_totals_df.select(col("week_end").cast("string"))
                .distinct()
                .collect()
            )
            partials_df = partials_df.unionByName(
                self._table.read([week for (week,) in weeks])
            )
        sum_columns = {name: name for name in _SUBTOTAL_COLUMNS}
        subtotals_df = sum_by_normalized_name(
            partials_df, ["week_end"], ["location"], sum_columns
        )
        self._table.replace_partitions(subtotals_df, progress={"batch": batch_id})


def _aggregate_per_truck(dispatches: DataFrame) -> DataFrame:
    return dispatches.groupBy(
        "week_end", normalize_text("truck_name").alias("truck_key")
    ).agg(
        F.sum("client_total").alias("delivery_subtotal"),
        count("*").alias("truck_count"),
        count_if(is_late()).alias("late_count"),
    )


class ExceptionBoard:
    """Maintains a table of dispatches with failed stops or dock delays.

    `source` provides the charge rates.
    """

    def __init__(self, spark: SparkSession, source: Source, output: str) -> None:
        self._spark = spark
        self._source = source
        folder = Folder(spark, output) / "exceptions"
        self._board = IdBlockTable(folder, "dispatch_id", runtime.KEPT_VERSIONS)

    def start(self, inbox: str, pace: Pace = Pace()) -> list[StreamingQuery]:
        """Start streaming `stops` and `charges` from the inbox."""
        stops_df = read_input_stream(self._spark, inbox, "stops", pace)
        charges_df = read_input_stream(self._spark, inbox, "charges", pace)
        rates_df = Tables.of(self._spark, self._source).charge_rates
        exceptions_df = count_exceptions_per_dispatch(stops_df, charges_df, rates_df)
        return [
            runtime.start_foreach_update(
                exceptions_df, self._upsert, self._board.table.folder, pace
            )
        ]

    def read(self) -> DataFrame:
        """Return the current exception counts per dispatch."""
        return self._board.read()

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if not has_batch(self._board.table, batch_id):
            upsert_by_id = partial(overwritten, keys=["dispatch_id"])
            self._board.merge(
                updates_df, updates_df.count(), upsert_by_id, {"batch": batch_id}
            )


class ChargeJournal:
    """Deduplicates charges by first arrival and enriches them with type and billing location.

    Charges must arrive in `loaded_at` order. Those with an unknown rate, type or branch are
    quarantined in the `unknown_charges` table. `source` provides the charge rates and branches.
    """

    def __init__(self, spark: SparkSession, source: Source, output: str) -> None:
        self._spark = spark
        self._source = source
        self._journal = BatchLog(Folder(spark, output) / "journal")
        self._quarantine = BatchLog(Folder(spark, output) / "unknown_charges")

    def start(self, inbox: str, pace: Pace = Pace()) -> list[StreamingQuery]:
        """Start streaming `charges` from the inbox."""
        charges_df = runtime.with_batch_time(
            read_input_stream(self._spark, inbox, "charges", pace)
        )
        # dropDuplicates would keep an arbitrary duplicate within a batch, not the earliest.
        deduplicated_df = group_by_charge(charges_df).agg(
            F.min("loaded_at").alias("loaded_at"),
            runtime.is_first_match_in_batch(lit(True)).alias("is_new"),
        )
        new_df = deduplicated_df.where("is_new")
        process_batch = partial(self._enter, Tables.of(self._spark, self._source))
        return [
            runtime.start_foreach_update(
                new_df, process_batch, self._journal.table.folder, pace
            )
        ]

    def read(self) -> DataFrame:
        """Return the charges recorded in the journal."""
        return self._journal.read()

    def quarantined(self) -> DataFrame:
        """Return the quarantined charges with their rejection reasons."""
        return self._quarantine.read()

    def _enter(self, tables: Tables, charges_df: DataFrame, batch_id: int) -> None:
        rates_df = tables.charge_rates.withColumn("has_rate", lit(True))
        branches_df = tables.branches.withColumn("has_branch", lit(True))
        with_rates_df = lookup_join(charges_df, rates_df, "rate_id", "left")
        enriched_df = lookup_join(with_rates_df, branches_df, "branch_id", "left")
        reason = (
            when(col("has_rate").isNull(), "unknown rate")
            .when(col("type_name").isNull(), "unknown type")
            .when(col("has_branch").isNull(), "unknown branch")
        )
        columns = SCHEMAS["charges"].names
        label_columns = [
            normalize_text(name).alias(name) for name in ("type_name", "location")
        ]
        valid_df = enriched_df.where(reason.isNull()).select(*columns, *label_columns)
        invalid_df = enriched_df.where(reason.isNotNull()).select(
            *columns, reason.alias("reason")
        )
        self._journal.add(valid_df, batch_id)
        self._quarantine.add(invalid_df, batch_id)
