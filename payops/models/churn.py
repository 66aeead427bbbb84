"""Payer churn prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.defaults import CHURN_DATE
from payops.functions.measures import total
from payops.functions.timestamps import truncate_to_day
from payops.jobs import job
from payops.models.logistic import fit_logistic, round_to_step, with_probability
from payops.records.orders import read_payins
from payops.sources.scratch import materialize
from payops.sources.tables import Source, open_tables

_FEATURE_COLUMNS = ["idle_days", "known_days", "recent_visits", "earlier_visits"]


def _build_snapshots(visits: DataFrame, as_of: date, horizon_days: int) -> DataFrame:
    """Build features and churn labels for payers active in the horizon before each snapshot date.

    Snapshot dates are ``horizons_ago`` horizons before ``as_of``, going back as far as a payer has
    visits. Features are log-scaled and, to avoid leakage, use only data from before that date.
    """
    days_ago = F.datediff(F.lit(as_of), "day")
    # Each payer has at most one row per calendar day.
    active_horizons = F.collect_set(
        F.when(days_ago > 0, F.floor((days_ago - 1) / horizon_days))
    )
    visits = visits.withColumn(
        "seen_in", active_horizons.over(Window.partitionBy("payer_id"))
    )
    visits = visits.withColumn("horizons_ago", F.explode("seen_in"))
    age_days = days_ago - F.col("horizons_ago") * horizon_days
    is_recent = age_days.between(1, horizon_days)
    feature_exprs = [
        F.min(F.when(is_recent, age_days)),
        F.max(age_days),
        F.count_if(is_recent),
        F.count_if(age_days.between(horizon_days + 1, 3 * horizon_days)),
    ]
    return visits.groupBy("payer_id", "horizons_ago").agg(
        total(F.when(is_recent, F.col("count"))).alias("recent_invoices"),
        (~F.bool_or(age_days.between(1 - horizon_days, 0))).cast("int").alias("label"),
        *(
            round_to_step(F.log1p(expr), 0.25).alias(name)
            for name, expr in zip(_FEATURE_COLUMNS, feature_exprs, strict=True)
        ),
    )


@job
def payer_churn_model(
    spark: SparkSession,
    source: Source,
    as_of: date = CHURN_DATE,
    horizon_days: int = 30,
    snapshots: int | None = None,
) -> DataFrame:
    """Predict which recently active payers will make no attempt in the horizon starting ``as_of``.

    The model is trained on historical snapshots, one horizon apart, whose labels were known by
    ``as_of``. All are used unless ``snapshots`` limits training to that many of the most recent.
    Later invoices are used only for ``label``, the actual outcome for evaluating the prediction.
    """
    payins = read_payins(open_tables(spark, source), "payer_id", "created_at")
    visits = payins.groupBy(
        "payer_id", truncate_to_day("created_at").alias("day")
    ).count()
    payer_snapshots = materialize(_build_snapshots(visits, as_of, horizon_days))
    horizons_ago = F.col("horizons_ago")
    training_set = payer_snapshots.filter(
        horizons_ago > 0 if snapshots is None else horizons_ago.between(1, snapshots)
    )
    model = fit_logistic(training_set, categories=[], measures=_FEATURE_COLUMNS)
    scored = with_probability(payer_snapshots.filter(horizons_ago == 0), model)
    return scored.select("payer_id", "recent_invoices", "label", "probability")
