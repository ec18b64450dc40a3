"""Cluster contractors into segments by their average weekly withholdings."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, lit

from tallyhaul.functions.aggregates import coalesce_zero
from tallyhaul.plans.settlements.lines import WITHHOLDING_COLUMNS
from tallyhaul.session import run_concurrently
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.scratch import Output, materialize, resolve_output_folder
from tallyhaul.sources.stored import publish

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def contractor_segments(
    spark: SparkSession, source: Source, output: Output = None, *, segments: int = 4
) -> DataFrame:
    """Write each contractor's segment assignment, and each segment's size and mean withholdings.

    Segments are numbered from 1 in the order of their smallest `business_uid`.
    """
    profiles_df = materialize(
        Tables.of(spark, source)
        .compensation.where(col("business_uid").isNotNull())
        .groupBy("business_uid")
        .agg(
            count("*").alias("compensation_rows"),
            *[
                coalesce_zero(avg(name)).cast("double").alias(name)
                for name in WITHHOLDING_COLUMNS
            ],
        )
    )
    segmented_df = _with_segment(profiles_df, segments)
    summary_df = segmented_df.groupBy("segment").agg(
        count("*").alias("contractors"),
        *[avg(name).alias(name) for name in WITHHOLDING_COLUMNS],
    )
    folder = resolve_output_folder(spark, output)
    publish(summary_df, folder / "segments")
    assignments_df = segmented_df.select("business_uid", "compensation_rows", "segment")
    return publish(assignments_df, folder / "contractors")


def _with_segment(profiles_df: DataFrame, segments: int) -> DataFrame:
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", lit(1))
    amounts_df = VectorAssembler(
        inputCols=list(WITHHOLDING_COLUMNS), outputCol="amounts"
    ).transform(profiles_df)
    scaler = StandardScaler(inputCol="amounts", outputCol="features", withMean=True)
    scaled_df = scaler.fit(amounts_df).transform(amounts_df)
    # The block solver fails when there are fewer distinct profiles than segments.
    fit_jobs = [
        partial(KMeans(k=segments, seed=seed, solver="row").fit, scaled_df)
        for seed in _SEEDS
    ]
    models = run_concurrently(profiles_df.sparkSession, *fit_jobs)
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        scaled_df
    )

    min_uid_rows = (
        clustered_df.groupBy("prediction")
        .agg(F.min("business_uid").alias("first"))
        .collect()
    )
    cluster_order = [
        row.prediction for row in sorted(min_uid_rows, key=lambda row: row.first)
    ]
    segment_id = array_position(lit(cluster_order), col("prediction")).cast("int")
    return clustered_df.select(*profiles_df.columns, segment_id.alias("segment"))
