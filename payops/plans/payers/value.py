"""Payer value reports: top payers and recency, frequency, monetary (RFM) scores."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.defaults import RUN_DATE
from payops.functions.measures import MONEY_TYPE, safe_divide
from payops.functions.timestamps import get_next_day, truncate_to_day, start_of_day
from payops.jobs import job
from payops.operators.quantiles import compute_distribution, quantile
from payops.operators.ranking import get_top_n_per_group
from payops.operators.skew import summary_join
from payops.records.orders import read_payins, amount_success, successes
from payops.sources.scratch import materialize
from payops.sources.tables import Source, open_tables

NUM_TIERS = 5


@job
def top_payers_by_amount(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the top payers by amount paid in per client and currency, with their turnover share."""
    group_keys = ["client_id", "currency_id"]
    payins = read_payins(open_tables(spark, source), "payer_id", *group_keys)
    successful_payins = payins.filter(F.col("is_success") & (F.col("amount") > 0))
    payer_totals = successful_payins.groupBy(*group_keys, "payer_id").agg(
        successes(), amount_success()
    )
    turnovers = successful_payins.groupBy(*group_keys).agg(
        F.sum("amount").alias("turnover")
    )
    top_payers = get_top_n_per_group(
        payer_totals, group_keys, [F.desc("amount_success"), F.asc("payer_id")], top
    )
    cumulative_amount = F.sum("amount_success").over(
        Window.partitionBy(*group_keys).orderBy("position")
    )
    return top_payers.join(turnovers, group_keys).select(
        *group_keys,
        "position",
        "payer_id",
        "successes",
        "amount_success",
        safe_divide("amount_success", "turnover").alias("share"),
        safe_divide(cumulative_amount, "turnover").alias("cumulative_share"),
    )


@job
def payer_value_tiers(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute RFM scores from 1 to 5 per currency for each payer with a successful payin.

    A score is 1 plus the number of exact quintile thresholds exceeded, so ties get the same score.
    """
    payins = read_payins(open_tables(spark, source), "payer_id", "currency_id")
    days_since_last = F.datediff(F.lit(run_date), F.max(truncate_to_day("created_at")))
    payers = materialize(
        payins.filter(
            F.col("is_success")
            & (F.col("created_at") < start_of_day(get_next_day(run_date)))
        )
        .groupBy("currency_id", "payer_id")
        .agg(days_since_last.alias("days_since_last"), successes(), amount_success())
    )
    metrics = {
        "recency_score": -F.col("days_since_last"),
        "frequency_score": F.col("successes"),
        "amount_score": F.col("amount_success"),
    }
    metric_values = payers.unpivot(
        "currency_id",
        [metric.cast(MONEY_TYPE).alias(score) for score, metric in metrics.items()],
        "score",
        "merit",
    )
    tiers = range(1, NUM_TIERS)
    thresholds = {
        f"{score}_bar_{tier}": quantile(
            F.when(F.col("score") == score, F.col("merit")), Fraction(tier, NUM_TIERS)
        )
        for score in metrics
        for tier in tiers
    }
    quintiles = (
        compute_distribution(metric_values, ["currency_id", "score"], "merit")
        .groupBy("currency_id")
        .agg(*(threshold.alias(name) for name, threshold in thresholds.items()))
    )
    scores = [
        sum(
            ((metric > F.col(f"{score}_bar_{tier}")).cast("int") for tier in tiers), 1
        ).alias(score)
        for score, metric in metrics.items()
    ]
    return summary_join(payers, quintiles, ["currency_id"]).select(
        *payers.columns, *scores
    )
