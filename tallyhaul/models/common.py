"""Shared helpers for preparing dispatch features and reporting model metrics."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import get_latest_records
from tallyhaul.operators.joins import lookup_join
from tallyhaul.sources.catalog import Tables
from tallyhaul.sources.folders import Folder

_log = logging.getLogger(__name__)


def current_runs(tables: Tables) -> DataFrame:
    """Return the latest record for each dated dispatch, with its truck's categorical `branch`.

    Negative miles become null. A truck listed at multiple branches gets the lowest branch ID.
    """
    truck_name = normalize_text("truck_name").alias("truck_name")
    branches_df = tables.trucks.groupBy(truck_name, "instance_id").agg(
        F.min("branch_id").alias("branch_id")
    )
    runs_df = get_latest_records(
        tables.dispatches.drop("client_guarantee"), "dispatch_id"
    )
    dated_df = runs_df.where(col("service_date").isNotNull()).withColumn(
        "truck_name", truck_name
    )
    return lookup_join(
        dated_df, branches_df, ["truck_name", "instance_id"], "left"
    ).select(
        "dispatch_id",
        "service_date",
        "business_uid",
        "client_total",
        when(col("miles") >= 0, col("miles").cast("double")).alias("miles"),
        as_label(col("branch_id")).alias("branch"),
    )


def as_label(column: Column) -> Column:
    """Cast a column to a categorical string, mapping null to "unknown"."""
    return coalesce(column.cast("string"), lit("unknown"))


def new_model_directory(output: Folder, model_name: str) -> Folder:
    """Return a timestamped folder for a training run, so earlier models are not overwritten."""
    return output / model_name / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def has_training_data(train_df: DataFrame, folder: Folder) -> bool:
    """Return whether the training set has any rows, logging a warning if it is empty."""
    if train_df.isEmpty():
        _log.warning(
            "%s: the training period is empty, so the scores mean nothing", folder.path
        )
        return False
    return True


def report_metrics(folder: Folder, metric_name: str, metrics_df: DataFrame) -> None:
    """Log a single row of metrics and write it to `evaluation.json`."""
    evaluation = {"measure": metric_name, **metrics_df.first().asDict()}
    folder.add_record("evaluation.json", evaluation)
    _log.info("%s: %s", folder.path, evaluation)
