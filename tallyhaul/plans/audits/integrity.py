"""Referential integrity checks across the source tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StringType

from tallyhaul.functions.aggregates import coalesce_zero
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.plans.billing.feeds import DISPATCH_LEVEL, STOP_LEVEL, filter_by_level
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class ForeignKey:
    """A child column that references a parent table, optionally limited to one charge level."""

    child: str
    column: str
    parent: str
    charge_level: str | None = None

    @property
    def name(self) -> str:
        """The foreign key's label in reports."""
        return f"{self.child}.{self.column}"

    def key(self) -> Column:
        """Return the join key for either table, normalized as it is in the reports."""
        is_text = SCHEMAS[self.child][self.column].dataType == StringType()
        return normalize_text(self.column) if is_text else col(self.column)


FOREIGN_KEYS = (
    ForeignKey("payments", "source_account", "accounts"),
    ForeignKey("dispatches", "truck_name", "trucks"),
    ForeignKey("dispatches", "business_uid", "businesses"),
    ForeignKey("trucks", "branch_id", "branches"),
    ForeignKey("stops", "dispatch_id", "dispatches"),
    ForeignKey("charges", "rate_id", "charge_rates"),
    ForeignKey("charges", "dispatch_id", "dispatches", DISPATCH_LEVEL),
    ForeignKey("charges", "stop_id", "stops", STOP_LEVEL),
    ForeignKey("charge_rates", "branch_id", "branches"),
    ForeignKey("compensation", "business_uid", "businesses"),
    ForeignKey("insurance", "business_code", "businesses"),
)


def count_rows_by_key(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Count child and parent rows per `key`. The counts determine the join's cardinality."""
    child_df = tables.read(foreign_key.child)
    if foreign_key.charge_level:
        child_df = filter_by_level(child_df, foreign_key.charge_level)
    join_key = foreign_key.key().alias("key")
    keys_df = child_df.select(join_key, lit(True).alias("is_child")).union(
        tables.read(foreign_key.parent).select(join_key, lit(False))
    )
    return keys_df.groupBy("key").agg(
        count_if("is_child").alias("children"),
        count_if(~col("is_child")).alias("parents"),
    )


def reference_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that each join in the reports drops, keeps and duplicates.

    An inner join silently drops amounts with an orphaned key, and double-counts those whose key
    matches multiple rows.
    """
    tables = Tables.of(spark, source)
    has_key = col("key").isNotNull()
    child_count = col("children")
    parent_count = col("parents")
    metrics = {
        "child_rows": child_count,
        "null_keys": when(~has_key, child_count),
        "unmatched": when(has_key & (parent_count == 0), child_count),
        "matched_once": when(has_key & (parent_count == 1), child_count),
        "matched_many": when(has_key & (parent_count > 1), child_count),
        "joined_rows": when(has_key, child_count * parent_count),
    }
    totals = [coalesce_zero(F.sum(expr)).alias(name) for name, expr in metrics.items()]
    return union_by_name(
        *[
            count_rows_by_key(tables, fk).agg(lit(fk.name).alias("link"), *totals)
            for fk in FOREIGN_KEYS
        ]
    )
