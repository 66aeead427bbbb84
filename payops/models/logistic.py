"""Logistic regression on discretised features, with a cost nearly independent of the row count.

Every feature is categorical or binned. Examples are counted per feature combination in one pass,
and the regression then iterates over those weighted combinations only.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payops.operators.skew import HotKeys
from payops.sources.scratch import materialize

NUM_HASHED_FEATURES = 2**14

# L2 regularisation strength, which shrinks the coefficients of rare categories towards zero.
PENALTY = 10.0

# Training stops once the relative improvement in the objective falls below the tolerance. Reaching
# the iteration limit without converging raises an error.
TOLERANCE = 1e-4
FAIL_AFTER_ITERATIONS = 2000

# Pseudocount added to each outcome class to smooth a payer's log-odds.
PRIOR_OUTCOMES = 3


def round_to_step(value: Column, step: float) -> Column:
    """Round ``value`` to the nearest multiple of ``step``."""
    return F.rint(value / step) * step


def with_payer_log_odds(rows: DataFrame, outcome: Column) -> DataFrame:
    """Add ``payer_record``, the smoothed log-odds of a 0/1 outcome over the payer's earlier days.

    Null outcomes are treated as unknown and ignored. A row's own ``day`` is excluded, so the
    feature is consistent between training and scoring. ``rows`` should be a scan or a materialised
    DataFrame.
    """
    keys = ["payer_id", "day"]
    daily_counts = rows.groupBy(*keys).agg(
        F.count_if(outcome == 1).alias("ones"), F.count_if(outcome == 0).alias("zeros")
    )
    cumulative_window = Window.partitionBy("payer_id").orderBy("day")
    positives, negatives = (
        F.sum(name).over(cumulative_window) - F.col(name) + PRIOR_OUTCOMES
        for name in ("ones", "zeros")
    )
    log_odds = daily_counts.select(
        *keys, round_to_step(F.log(positives / negatives), 0.25).alias("payer_record")
    )
    return HotKeys.of(rows, keys).join(rows, log_odds, "left")


def fit_logistic(
    examples: DataFrame, categories: Sequence[str], measures: Sequence[str]
) -> PipelineModel:
    """Fit a logistic regression for ``label``. Null or unseen feature values have no effect."""
    features = [*categories, *measures]
    counts = examples.groupBy(*features, "label").agg(F.count("*").alias("weight"))
    # One featureless example per label keeps the fit well defined if a label never occurs.
    priors = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"), F.lit(1).alias("weight")
    )
    train_df = materialize(counts.unionByName(priors, allowMissingColumns=True))
    (total_weight,) = train_df.agg(F.sum("weight")).first()
    hasher = FeatureHasher(
        inputCols=features,
        categoricalCols=list(categories),
        numFeatures=NUM_HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="weight",
        probabilityCol="chances",
        regParam=PENALTY / total_weight,
        standardization=False,
        maxIter=FAIL_AFTER_ITERATIONS,
        tol=TOLERANCE,
    )
    model = Pipeline(stages=[hasher, regression]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= FAIL_AFTER_ITERATIONS:
        raise ArithmeticError(
            f"the fit did not converge in {FAIL_AFTER_ITERATIONS} iterations"
        )
    return model


def with_probability(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``probability``, the predicted probability that ``label`` is 1."""
    probability = vector_to_array(F.col("chances"))[1].alias("probability")
    return model.transform(rows).select(*rows.columns, probability)
