"""Line items for the seven weekly contractor charge types, built from three sources."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, struct

from tallyhaul.defaults import INVOICED_INSTANCE
from tallyhaul.functions.money import MONEY
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import sum_by_normalized_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.periods import ALL_WEEKS, Weeks
from tallyhaul.plans.billing.matching import (
    join_truck_branches,
    in_weeks,
    name_instance_key,
)
from tallyhaul.sources.catalog import Source, Tables


@dataclass(frozen=True)
class Booking:
    """The statement label and ledger account mapping for a charge type."""

    kind: str
    item: str
    ar_account: str
    accounting_class: str = "Contractor Expense Passthrough"


# The chart of accounts for contractor charges.
BOOKINGS = {
    "payback": Booking("Debt Payback", "Debt Payback", "Debt Payback"),
    "vehicle_deposit": Booking(
        "Vehicle Security Deposit",
        "Vehicle Security Deposit",
        "Vehicle Security Deposit",
    ),
    "bond_deposit": Booking(
        "Contractor Performance Bond", "CMS - IC Exp-CPB", "IC Deposits:CPB"
    ),
    "admin_fee": Booking("Admin Fee", "Admin Fee", "Administration Fee"),
    "truck_amount": Booking("Vehicle Expense", "Vehicle Expense", "Vehicle Expense"),
    "tablets": Booking(
        "Tablets",
        "IC Exp-Tablets",
        "IC Receivables:Tablets",
        "Corporate Office:Information Technology",
    ),
    "insurance": Booking(
        "Workers Compensation",
        "CMS - IC Exp-Insurance-WC",
        "IC Receivables:Insurance-WC",
    ),
}

# Charge types stored as columns of the compensation table.
WITHHOLDING_COLUMNS = (
    "payback",
    "vehicle_deposit",
    "bond_deposit",
    "admin_fee",
    "truck_amount",
)


@dataclass(frozen=True)
class TabletFee:
    """Configuration for contractor tablet fees.

    Attributes:
        rate: the fee per route.
        exempt_instance: the client system whose routes are exempt from the fee.
        exact_truck: join routes to trucks on name and instance separately, not concatenated.
    """

    rate: Decimal = Decimal(5)
    exempt_instance: int = INVOICED_INSTANCE
    exact_truck: bool = False

    def truck_key(self) -> Column:
        """Return the join key between routes and trucks."""
        if self.exact_truck:
            return struct(
                normalize_text("truck_name").alias("truck_name"), "instance_id"
            )
        return name_instance_key()


def booking_field(field_name: str) -> Column:
    """Map the `charge` column to the given field of its `Booking`."""
    pairs = [
        (charge, getattr(booking, field_name)) for charge, booking in BOOKINGS.items()
    ]
    return create_map(*[lit(text) for pair in pairs for text in pair])[col("charge")]


def get_withholdings(tables: Tables, weeks: Weeks) -> DataFrame:
    """Return compensation rows in `weeks` for known contractors, with their `business_code`."""
    compensation_df = tables.compensation.where(weeks.hold("week_end"))
    return lookup_join(compensation_df, tables.businesses, "business_uid")


def build_withholding_lines(tables: Tables, weeks: Weeks) -> DataFrame:
    """Unpivot each compensation row into five `charge`/`price` lines, keeping nulls and zeros."""
    df = get_withholdings(tables, weeks)
    return df.unpivot(
        ["week_end", "business_code"], list(WITHHOLDING_COLUMNS), "charge", "price"
    )


def build_tablet_lines(tables: Tables, weeks: Weeks, fee: TabletFee) -> DataFrame:
    """Build one line per week, contractor and truck location, priced by `route_count`."""
    routes = in_weeks(
        tables.dispatches.where(col("instance_id") != fee.exempt_instance), weeks
    )
    route_counts = (
        join_truck_branches(routes, tables.trucks, tables.branches, fee.truck_key())
        .groupBy("week_end", "location", "business_uid")
        .agg(F.sum("matches").alias("route_count"))
    )
    lines = sum_by_normalized_name(
        lookup_join(route_counts, tables.businesses, "business_uid"),
        ["week_end"],
        ["location", "business_code"],
        {"route_count": "route_count"},
    )
    return lines.withColumn("price", (col("route_count") * lit(fee.rate)).cast(MONEY))


def build_premium_lines(tables: Tables, weeks: Weeks) -> DataFrame:
    """Explode each insurance invoice into one weekly premium per week of its accounting month."""
    exploded_df = tables.insurance.select(
        explode("week_ends").alias("week_end"),
        "invoice_month",
        "business_code",
        col("weekly_amount").alias("price"),
    )
    return exploded_df.where(weeks.hold("week_end"))


def compensation_lines(
    spark: SparkSession, source: Source, *, weeks: Weeks = ALL_WEEKS
) -> DataFrame:
    """Return five labelled charge lines for each weekly compensation row of a known contractor.

    Accounting expects all five, so null and zero amounts are included.
    """
    lines = build_withholding_lines(Tables.of(spark, source), weeks)
    return lines.select(
        "week_end", "business_code", booking_field("kind").alias("kind"), "price"
    )


def tablet_fee_lines(
    spark: SparkSession,
    source: Source,
    *,
    weeks: Weeks = ALL_WEEKS,
    fee: TabletFee = TabletFee()
) -> DataFrame:
    """Return each contractor's weekly tablet fees, with the location and route count per line.

    The import file omits the location, so this shows why a contractor can have several lines.
    """
    return build_tablet_lines(Tables.of(spark, source), weeks, fee)


def insurance_lines(
    spark: SparkSession, source: Source, *, weeks: Weeks = ALL_WEEKS
) -> DataFrame:
    """Return one line per monthly insurance invoice and week of its accounting month.

    Each week is charged the stored weekly amount, whether or not the contractor is known.
    """
    return build_premium_lines(Tables.of(spark, source), weeks)
