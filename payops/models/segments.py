"""Behavioural segmentation of payers using k-means clustering."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.defaults import RUN_DATE
from payops.functions.timestamps import get_next_day, truncate_to_day, start_of_day
from payops.jobs import job
from payops.models.logistic import round_to_step
from payops.records.orders import read_payins
from payops.sources.scratch import materialize, materialize_and_count
from payops.sources.tables import Source, open_tables

# Grid cell width in standard deviations. Centroids are fitted to the per-cell counts, so the cost
# of an iteration does not depend on the number of payers.
GRID_STEP = 0.125


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = df.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]


def _fit_best_kmeans(
    cell_counts: DataFrame, num_clusters: int, starts: int
) -> KMeansModel:
    grid = cell_counts.withColumn("features", array_to_vector("cell"))

    @inheritable_thread_target(grid.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, weightCol="count", seed=seed, maxIter=50, tol=0.005
        ).fit(grid)

    # Fit concurrently: a single fit runs many small Spark jobs and leaves most of the cluster idle.
    with ThreadPoolExecutor(starts) as pool:
        return min(
            pool.map(fit, range(starts)), key=lambda model: model.summary.trainingCost
        )


@job
def payer_behaviour_segments(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    segments: int = 5,
    starts: int = 3,
) -> DataFrame:
    """Segment payers by invoice count, success rate, issued rate and recency.

    Runs k-means with ``starts`` random initialisations and keeps the lowest-cost model.
    """
    payins = read_payins(open_tables(spark, source), "payer_id")
    payers = materialize(
        payins.filter(F.col("created_at") < start_of_day(get_next_day(run_date)))
        .groupBy("payer_id")
        .agg(
            F.count("*").alias("invoices"),
            (F.count_if("is_success") / F.count("*")).alias("success_rate"),
            (F.count_if("is_issued") / F.count("*")).alias("issued_rate"),
            F.datediff(F.lit(run_date), F.max(truncate_to_day("created_at"))).alias(
                "days_since_last"
            ),
        )
    )
    features = [F.log("invoices"), F.col("success_rate"), F.col("issued_rate")]
    scaled_features = _standardise(payers, [*features, F.log1p("days_since_last")])
    cell = F.array(*(round_to_step(col, GRID_STEP) for col in scaled_features)).alias(
        "cell"
    )
    cell_counts, num_cells = materialize_and_count(payers.groupBy(cell).count())
    if num_cells < 2:
        return payers.withColumn("segment", F.lit(0))
    with_features = payers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    predictions = _fit_best_kmeans(cell_counts, segments, starts).transform(
        with_features
    )
    return predictions.select(*payers.columns, F.col("prediction").alias("segment"))
