"""Test helpers for building small input tables and comparing results regardless of row order."""

import contextlib
import io
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhaul.defaults import DEALER
from tallyhaul.sources.schemas import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def write_rows(path, table_name, rows):
    """Write rows to one Parquet file. Each row is a dict or a tuple of the leading columns."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    typed_records = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in record.items()
        }
        for record in records
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_records, schema), path)


def write_tables(folder, **rows):
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        write_rows(
            Path(folder) / f"{table_name}.parquet", table_name, rows.pop(table_name, [])
        )
    assert not rows, f"unknown tables: {sorted(rows)}"
    return str(folder)


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples, rounding floats to 9 decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(folder, query):
    """Run a DuckDB query on a directory's tables and return (column types by name, rows)."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return dict(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df, folder, query):
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    column_types, rows = run_sql(folder, query)
    assert_result(
        df, ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()), *rows
    )


def assert_result(df, schema, *rows):
    """Assert that a DataFrame matches the DDL schema and has exactly these rows, in any order."""
    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    actual = to_multiset(df)
    expected = to_multiset(rows)
    assert (actual - expected, expected - actual) == (Counter(), Counter())


def plan_of(rows):
    """Return a DataFrame's physical plan as text. After an action, this is the final AQE plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


def measure_rows_read(spark, job):
    """Run a job and return its rows and the total number of rows its stages read from files."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        rows = job().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = {
        stage
        for info in job_infos
        for stage in info.stageIds
        if tracker.getStageInfo(stage)
    }
    return rows, sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)


def payment(transaction_id, **fields):
    """Build a valid payment row with an amount of 10; `fields` overrides the defaults."""
    return {
        "transaction_id": transaction_id,
        "source_account": f"L{transaction_id}",
        "date_text": "20171101",
        "amount_text": "10",
        "interest_text": "1",
        "current_text": "9",
        "reversal_flag": "",
        "reversal_code": "",
        "txn_code": "PY",
        "loaded_at": datetime(2017, 11, 1),
        **fields,
    }


def make_posting(reference, **fields):
    """Build an unreversed posting of 10 for the feed's dealer; `fields` overrides the defaults."""
    return {
        "reference_number": str(reference),
        "dealer_number": DEALER,
        "reversal_indicator": "",
        "posted_amount": 10,
        "loaded_at": datetime(2017, 11, 2),
        **fields,
    }


def read_csv_lines(folder):
    """Read a directory's CSV files recursively; return the shared header and sorted data lines."""
    lines_per_file = [
        file.read_text().splitlines() for file in Path(folder).rglob("*.csv")
    ]
    (header,) = {lines[0] for lines in lines_per_file}
    return header, sorted(line for lines in lines_per_file for line in lines[1:])
