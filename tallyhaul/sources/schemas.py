"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhaul.functions.money import MONEY

_ID = LongType()
_TEXT = StringType()
_DATE = DateType()
_ARRIVAL = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    # A loan servicer's feed. Ids can be null or duplicated; amounts and dates can be malformed.
    "payments": _table(
        transaction_id=_ID,
        source_account=_TEXT,
        date_text=_TEXT,
        amount_text=_TEXT,
        interest_text=_TEXT,
        current_text=_TEXT,
        reversal_flag=_TEXT,
        reversal_code=_TEXT,
        txn_code=_TEXT,
        memo=_TEXT,
        loaded_at=_ARRIVAL,
    ),
    # The lender's ledger, for all dealers.
    "postings": _table(
        reference_number=_TEXT,
        dealer_number=_TEXT,
        reversal_indicator=_TEXT,
        posted_amount=MONEY,
        loaded_at=_ARRIVAL,
    ),
    # Maps the servicer's loan numbers to the lender's accounts. Not always one-to-one.
    "accounts": _table(source_account=_TEXT, account_number=_TEXT),
    # The lender's responses to uploaded records. One may supersede another or match no upload.
    "upload_acknowledgements": _table(
        reference=_ID,
        run_number=IntegerType(),
        accepted=BooleanType(),
        reason=_TEXT,
        loaded_at=_ARRIVAL,
    ),
    # Depots, one row per branch_id. Several can share a location.
    "branches": _table(
        branch_id=_ID, location=_TEXT, division_id=_ID, division_name=_TEXT
    ),
    # The charge type and billing branch of each rate, one row per rate_id.
    "charge_rates": _table(rate_id=_ID, type_id=_ID, type_name=_TEXT, branch_id=_ID),
    # Contractors, one row per business_uid. Accounting identifies them by business_code.
    "businesses": _table(business_uid=_ID, business_code=_TEXT),
    # Trucks by client system (instance). Names are not unique across instances.
    "trucks": _table(truck_name=_TEXT, instance_id=_ID, branch_id=_ID),
    # One truck's run on one day. Corrections arrive as new rows with the same dispatch_id.
    "dispatches": _table(
        dispatch_id=_ID,
        service_date=_DATE,
        truck_name=_TEXT,
        instance_id=_ID,
        business_uid=_ID,
        miles=DecimalType(9, 1),
        client_total=MONEY,
        client_guarantee=MONEY,
        loaded_at=_ARRIVAL,
    ),
    # The deliveries of a dispatch.
    "stops": _table(
        stop_id=_ID,
        dispatch_id=_ID,
        failure_reason=IntegerType(),
        driver_note=_TEXT,
        loaded_at=_ARRIVAL,
    ),
    # Extra charges on a dispatch or a stop, and invoice adjustments. No primary key.
    "charges": _table(
        rate_id=_ID,
        charge_level=_TEXT,
        dispatch_id=_ID,
        stop_id=_ID,
        client_rate=MONEY,
        adjustment_date=_DATE,
        is_invoiced=BooleanType(),
        loaded_at=_ARRIVAL,
    ),
    # Weekly contractor withholdings.
    "compensation": _table(
        business_uid=_ID,
        week_end=_DATE,
        payback=MONEY,
        vehicle_deposit=MONEY,
        bond_deposit=MONEY,
        admin_fee=MONEY,
        truck_amount=MONEY,
    ),
    # Monthly insurance invoices, with the week-ending Saturdays of each accounting month.
    "insurance": _table(
        business_code=_TEXT,
        invoice_month=IntegerType(),
        weekly_amount=MONEY,
        week_ends=ArrayType(_DATE),
    ),
}

# The price per dispatch by branch and mileage band, effective from start_date.
RATE_CARD_SCHEMA = _table(branch_id=_ID, band=_TEXT, start_date=_DATE, price=MONEY)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def find_schema_errors(table: str, actual_schema: StructType) -> list[str]:
    """List missing columns and type mismatches in `actual_schema`. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != expected:
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected}"
            )
    return errors
