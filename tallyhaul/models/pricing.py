"""Estimate the typical price of a dispatch, for quoting long runs and detecting pricing errors.

Prices are flat within a mileage band, increase with mileage beyond the last band, and scale by
branch. This is modeled as a linear regression on log price.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from tallyhaul.defaults import TRAINED_THROUGH
from tallyhaul.functions.aggregates import coalesce_zero
from tallyhaul.models.common import (
    as_label,
    has_training_data,
    current_runs,
    new_model_directory,
    report_metrics,
)
from tallyhaul.plans.billing.mileage import BAND_EDGES
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.scratch import Output, materialize, resolve_output_folder
from tallyhaul.sources.stored import publish

# A run whose price differs from the initial fit by more than this factor is treated as an outlier
# (incorrect price or mileage) and gets this weight in the refit.
_OUTLIER_FACTOR = 3
_OUTLIER_WEIGHT = 1e-6

# Cap predictions at the limit of a money column. A model fitted to a few anomalous runs could
# otherwise overflow to infinity.
_MAX_PRICE = 1e15


@dataclass(frozen=True)
class PriceModel:
    """A linear regression of log `client_total` on a run's branch, miles and `stops`."""

    regression: LinearRegressionModel

    @classmethod
    def fit(cls, runs_df: DataFrame) -> PriceModel:
        """Fit on all runs, then refit with outliers downweighted. Prices must be positive."""
        # The normal equation solver needs only one pass. Light regularization avoids singularity.
        estimator = LinearRegression(solver="normal", weightCol="weight", regParam=1e-4)
        train_df = _with_features(runs_df).withColumn("label", log("client_total"))
        # Extreme mileages have high leverage and could skew the initial fit enough to escape
        # outlier detection, so initial weights decrease with mileage beyond the last band.
        initial_weight = 1 / (1 + col("beyond_bands") ** 6)
        initial_model = estimator.fit(train_df.withColumn("weight", initial_weight))
        is_outlier = F.abs(col("label") - col("prediction")) > math.log(_OUTLIER_FACTOR)
        weight = when(is_outlier, _OUTLIER_WEIGHT).otherwise(1.0).alias("weight")
        return cls(
            estimator.fit(
                initial_model.transform(train_df).select("features", "label", weight)
            )
        )

    @classmethod
    def load(cls, folder: Folder) -> PriceModel:
        """Load a saved model from a folder."""
        return cls(LinearRegressionModel.load((folder / "regression").path))

    def save(self, folder: Folder) -> None:
        """Save the model to a folder, which must not already contain one."""
        self.regression.save((folder / "regression").path)

    def score(self, runs_df: DataFrame) -> DataFrame:
        """Add `expected_total`, which never decreases as mileage grows beyond the last band."""
        scored_df = self.regression.transform(_with_features(runs_df))
        negative_slope_term = min(float(self.regression.coefficients[0]), 0.0) * col(
            "beyond_bands"
        )
        price = least(exp(col("prediction") - negative_slope_term), lit(_MAX_PRICE))
        return scored_df.select(*runs_df.columns, price.alias("expected_total"))


def _with_features(runs_df: DataFrame) -> DataFrame:
    """Add the `features` vector. Its first element is also available as `beyond_bands`."""
    miles, last_edge = col("miles"), BAND_EDGES[-1]
    features_df = runs_df.withColumns(
        {
            "band": as_label(sum((miles >= edge).cast("int") for edge in BAND_EDGES)),
            "beyond_bands": log(greatest(miles, lit(last_edge)) / last_edge),
            "log_stops": log1p(coalesce_zero("stops")),
        }
    )
    hasher = FeatureHasher(
        inputCols=["branch", "band"], outputCol="labels", numFeatures=2**10
    )
    assembler = VectorAssembler(
        inputCols=["beyond_bands", "log_stops", "labels"], outputCol="features"
    )
    return assembler.transform(hasher.transform(features_df))


def dispatch_price_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    trained_through: date = TRAINED_THROUGH,
) -> DataFrame:
    """Train on dispatches up to `trained_through`, then score later ones with the saved model.

    Median absolute error is reported against a baseline that always predicts the training median.
    If the training set is empty, no model is saved and every predicted price is 0.
    """
    tables = Tables.of(spark, source)
    folder = new_model_directory(resolve_output_folder(spark, output), "dispatch_price")
    stop_counts_df = tables.stops.groupBy("dispatch_id").agg(
        count_distinct("stop_id").alias("stops")
    )
    runs_df = materialize(
        current_runs(tables).join(stop_counts_df, "dispatch_id", "left")
    )
    price = col("client_total").cast("double")
    train_df = runs_df.where((col("service_date") <= trained_through) & (price > 0))
    holdout_df = runs_df.where(col("service_date") > trained_through)

    if has_training_data(train_df, folder):
        PriceModel.fit(train_df).save(folder)
        predictions_df = PriceModel.load(folder).score(holdout_df)
    else:
        predictions_df = holdout_df.withColumn("expected_total", lit(0.0))
    output_df = predictions_df.select("dispatch_id", "client_total", "expected_total")
    scored_df = publish(output_df, folder / "scores")

    training_median = train_df.agg(percentile_approx(price, 0.5)).first()[0]
    metrics_df = scored_df.where(price > 0).agg(
        count("*").alias("rows"),
        percentile_approx(F.abs(price - col("expected_total")), 0.5).alias("model"),
        percentile_approx(F.abs(price - training_median), 0.5).alias("baseline"),
    )
    report_metrics(folder, "median absolute error", metrics_df)
    return scored_df
