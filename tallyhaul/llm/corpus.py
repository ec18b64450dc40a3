"""Corpus table access and helpers shared by all document operators.

A document is a row with an integer `doc_id` and a `text`. Null text is treated as empty. Operators
select only the columns they need, so other columns may have any name.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

DOCUMENT_KEY_TYPE = "struct<doc_id: long, variant: long>"


def read_table(spark: SparkSession, folder: str | os.PathLike, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a folder."""
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{name}.parquet")


def coalesce_empty(column: str) -> Column:
    """Replace nulls in a text column with the empty string, keeping the column name."""
    return coalesce(col(column), lit("")).alias(column)


def encode_utf8(column: str) -> Column:
    """Cast a text column to binary, keeping the column name. Nulls become empty bytes."""
    return coalesce_empty(column).cast("binary").alias(column)


def sanitize_text(column: str) -> Column:
    """Apply `coalesce_empty` and replace invalid UTF-8, which Python would reject, with U+FFFD."""
    return make_valid_utf8(coalesce_empty(column)).alias(column)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and a sanitized `text` that is safe to pass to Python workers."""
    return documents.select(col("doc_id").cast("long"), sanitize_text("text"))


def document_key() -> Column:
    """Build `document`, a non-null key that distinguishes different texts with the same id."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(coalesce_empty("text"))
    return struct(doc_id.alias("doc_id"), text_hash.alias("variant")).alias("document")


def filter_documents_by_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the full rows whose `document_key` appears in the `document` column of `keys_df`.

    Rows with the same id and text are deduplicated deterministically.
    """
    # Any mismatch in join key types, even in nullability, would cause an extra shuffle.
    key = document_key().cast(DOCUMENT_KEY_TYPE).alias("document")
    keyed = documents.select(key, struct("*").alias("row"))
    tiebreaker = col("row").withField("text", col("row.text").isNull()).cast("string")
    # Spark also applies the row number limit before the shuffle, and the join reuses that shuffle.
    window = Window.partitionBy("document").orderBy(tiebreaker)
    deduped = keyed.withColumn("repeat", row_number().over(window)).where(
        col("repeat") == 1
    )
    return deduped.join(keys_df.select("document"), "document", "left_semi").select(
        "row.*"
    )
