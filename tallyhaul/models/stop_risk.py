"""Predict the probability that a stop fails because delivery is refused or nobody is home.

A logistic regression models branch, weekday and mileage. These features have low cardinality, so it
is fitted on counts per combination and its iterations never scan individual stops. There are too
many contractors for a coefficient each, so each gets an odds multiplier joined from a lookup table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, dayofweek, lit

from tallyhaul.defaults import TRAINED_THROUGH
from tallyhaul.models.common import (
    as_label,
    has_training_data,
    current_runs,
    new_model_directory,
    report_metrics,
)
from tallyhaul.operators.joins import lookup_join
from tallyhaul.plans.billing.exceptions import deduplicate_stops
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.scratch import Output, materialize, resolve_output_folder
from tallyhaul.sources.stored import publish

_FEATURES = ["branch", "weekday", "has_miles", "length"]
_TYPICAL_MILES = 200

# Priors that shrink small-sample estimates toward no effect: the precision of each coefficient's
# prior, and the pseudocount added to each contractor's observed and expected failures.
_COEFFICIENT_PRIOR = 8.0
_CONTRACTOR_PRIOR = 3.0


@dataclass(frozen=True)
class StopRiskModel:
    """A logistic regression plus a lookup table of `odds_factor` by `business_uid`."""

    regression: PipelineModel
    contractors: DataFrame

    @classmethod
    def fit(cls, runs_df: DataFrame) -> StopRiskModel:
        """Fit the model on runs with `stops` and `failures` counts."""
        failures = F.sum("failures").alias("failures")
        successes = F.sum(col("stops") - col("failures")).alias("successes")
        outcome_counts_df = materialize(
            _with_features(runs_df)
            .groupBy(_FEATURES)
            .agg(failures, successes)
            .unpivot(_FEATURES, ["failures", "successes"], "outcome", "weight")
            .withColumn("label", (col("outcome") == "failures").cast("double"))
        )
        stop_count = outcome_counts_df.agg(F.sum("weight")).first()[0]
        hasher = FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=2**14
        )
        estimator = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=_COEFFICIENT_PRIOR / stop_count,
            standardization=False,
            tol=1e-4,
        )
        regression = Pipeline(stages=[hasher, estimator]).fit(outcome_counts_df)

        observed = F.sum("failures") + _CONTRACTOR_PRIOR
        expected = F.sum(col("stops") * col("base_risk")) + _CONTRACTOR_PRIOR
        by_contractor = _with_base_risk(regression, runs_df).groupBy("business_uid")
        return cls(
            regression, by_contractor.agg((observed / expected).alias("odds_factor"))
        )

    @classmethod
    def load(cls, folder: Folder) -> StopRiskModel:
        """Load a saved model from a folder."""
        contractors_df = folder.spark.read.parquet((folder / "contractors").path)
        return cls(PipelineModel.load((folder / "regression").path), contractors_df)

    def save(self, folder: Folder) -> None:
        """Save the model to a folder, which must not already contain one."""
        self.regression.save((folder / "regression").path)
        self.contractors.write.parquet((folder / "contractors").path)

    def score(self, runs_df: DataFrame) -> DataFrame:
        """Return the per-stop failure probability, `risk`, for each run's `dispatch_id`."""
        base_risk_df = _with_base_risk(self.regression, runs_df)
        joined_df = lookup_join(base_risk_df, self.contractors, "business_uid", "left")
        unnormalized_risk = col("base_risk") * coalesce("odds_factor", lit(1.0))
        risk = unnormalized_risk / (unnormalized_risk + (1 - col("base_risk")))
        return joined_df.select("dispatch_id", risk.alias("risk"))


def _with_features(runs_df: DataFrame) -> DataFrame:
    # Scale mileage to [-4, 4] so extreme placeholder values cannot dominate the fit. Missing
    # mileage is imputed with the typical value, around which buckets are about 25 miles wide.
    miles = coalesce("miles", lit(_TYPICAL_MILES))
    scaled_miles = F.round(16 * (miles - _TYPICAL_MILES) / (miles + _TYPICAL_MILES)) / 4
    return runs_df.withColumns(
        {
            "weekday": as_label(dayofweek("service_date")),
            "has_miles": col("miles").isNotNull(),
            "length": scaled_miles,
        }
    )


def _with_base_risk(regression: PipelineModel, runs_df: DataFrame) -> DataFrame:
    scored_df = regression.transform(_with_features(runs_df))
    return scored_df.select(
        *runs_df.columns, vector_to_array(col("probability"))[1].alias("base_risk")
    )


def failed_stop_risk_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    trained_through: date = TRAINED_THROUGH,
) -> DataFrame:
    """Train on stops up to `trained_through`, then score later ones with the saved model.

    Mean squared error is reported against a baseline that always predicts the training failure
    rate. If the training set is empty, no model is saved and every risk is 0.5.
    """
    tables = Tables.of(spark, source)
    folder = new_model_directory(resolve_output_folder(spark, output), "stop_risk")
    runs_df = materialize(current_runs(tables))
    stops_df = materialize(deduplicate_stops(tables.stops))
    is_training = col("service_date") <= trained_through
    stop_counts_df = stops_df.groupBy("dispatch_id").agg(
        count("*").alias("stops"), count_if("failed").alias("failures")
    )
    train_df = materialize(
        runs_df.where(is_training).join(stop_counts_df, "dispatch_id")
    )

    if has_training_data(train_df, folder):
        StopRiskModel.fit(train_df).save(folder)
        risks_df = StopRiskModel.load(folder).score(runs_df.where(~is_training))
    else:
        risks_df = runs_df.where(~is_training).select(
            "dispatch_id", lit(0.5).alias("risk")
        )
    holdout_df = lookup_join(stops_df, risks_df, "dispatch_id")
    scored_df = publish(
        holdout_df.select("stop_id", "dispatch_id", "failed", "risk"), folder / "scores"
    )

    training_failure_rate = train_df.agg(F.sum("failures") / F.sum("stops")).first()[0]
    outcome = col("failed").cast("double")
    metrics_df = scored_df.agg(
        count("*").alias("rows"),
        avg((outcome - col("risk")) ** 2).alias("model"),
        avg((outcome - training_failure_rate) ** 2).alias("baseline"),
    )
    report_metrics(folder, "mean squared error", metrics_df)
    return scored_df
