"""Anomaly detection for payer behaviour.

Each feature is scored by its empirical tail probability, and the scores are summed (Li et al.,
"ECOD: Unsupervised outlier detection using empirical cumulative distribution functions", 2022).
Only the upper tail is used, since high values are the suspicious ones. The method needs no tuning,
and every score can be explained to an analyst investigating the payer.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null, null_as_false, total
from payops.functions.timestamps import truncate_to_day
from payops.jobs import job
from payops.operators.ordered import with_global_row_number
from payops.operators.skew import summary_join
from payops.records.appeals import get_latest_appeals
from payops.records.orders import read_orders, is_payin
from payops.records.tickets import latest_tickets
from payops.sources.scratch import materialize
from payops.sources.tables import Source, Tables, open_tables

# Smoothing term added to each ratio's denominator so that one bad order is not an extreme value.
PRIOR_ORDERS = 5

# Features are binned in 1% increments of (1 + value), which gives at most a few thousand bins.
BINS_PER_LOG_UNIT = 100


def _get_disputed_orders(tables: Tables) -> DataFrame:
    """Return disputed order ids, with ``is_rejected`` set if the ticket or appeal was rejected."""
    tickets = latest_tickets(tables.read("ticket"), "is_rejected")
    appeals = get_latest_appeals(tables.read("appeal")).select(
        "order_id", all_not_null("decline_reason_id")
    )
    disputes = tickets.select("order_id", "is_rejected").union(appeals)
    return disputes.groupBy("order_id").agg(
        F.bool_or("is_rejected").alias("is_rejected")
    )


def _get_orders_with_relative_size(tables: Tables) -> DataFrame:
    """Return orders that have a payer, with ``size`` relative to the currency's geometric mean."""
    geometric_mean = F.exp(F.avg(F.log("amount"))).alias("typical")
    currency_means = (
        read_orders(tables, payers=False).groupBy("currency_id").agg(geometric_mean)
    )
    orders = read_orders(tables).filter(F.col("payer_id") != "")
    orders_with_mean = summary_join(orders, currency_means, ["currency_id"], "left")
    return orders_with_mean.withColumn("size", F.abs("amount") / F.col("typical"))


def _build_payer_features(tables: Tables) -> DataFrame:
    """Return one row per payer with the ``orders`` count followed by the feature columns."""
    paid_size = F.when(F.col("is_success"), F.col("size"))
    daily_stats = (
        _get_orders_with_relative_size(tables)
        .join(_get_disputed_orders(tables), "order_id", "left")
        .groupBy("payer_id", truncate_to_day("created_at").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_payin()).alias("attempts"),
            F.count_if("is_failure").alias("failures"),
            F.count("is_rejected").alias("disputed"),
            F.count_if("is_rejected").alias("rejected"),
            F.max("size").alias("size"),
            total(F.when(is_payin(), paid_size)).alias("paid_in"),
            total(F.when(~is_payin(), paid_size)).alias("paid_out"),
        )
    )

    def smoothed_ratio(numerator: str, denominator: str) -> Column:
        return F.sum(numerator) / (F.sum(denominator) + PRIOR_ORDERS)

    features = daily_stats.groupBy("payer_id").agg(
        F.sum("orders").alias("orders"),
        F.max(F.when(all_not_null("day"), F.col("attempts"))).alias(
            "peak_daily_attempts"
        ),
        smoothed_ratio("failures", "attempts").alias("failure_share"),
        F.max("size").alias("largest_order"),
        smoothed_ratio("paid_out", "paid_in").alias("payout_ratio"),
        smoothed_ratio("disputed", "orders").alias("dispute_share"),
        smoothed_ratio("rejected", "orders").alias("lost_dispute_share"),
    )
    return features.fillna(0)


def _to_log_bin(feature: str) -> Column:
    return F.floor(F.log1p(feature) * BINS_PER_LOG_UNIT)


def _compute_tail_surprisal(payers: DataFrame, feature_cols: list[str]) -> DataFrame:
    """For each feature and bin, compute the negative log fraction of payers at or above it."""
    binned = payers.unpivot(
        [],
        [_to_log_bin(feature).alias(feature) for feature in feature_cols],
        "trait",
        "step",
    )
    feature_window = Window.partitionBy("trait")
    inverse_tail_prob = F.sum("count").over(feature_window) / F.sum("count").over(
        feature_window.orderBy(F.desc("step"))
    )
    counts = binned.groupBy("trait", "step").count()
    return materialize(
        counts.select("trait", "step", F.log(inverse_tail_prob).alias("surprise"))
    )


@job
def payer_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all payers by how anomalous their attempts, amounts, payouts and disputes are.

    ``main_reason`` is the feature that contributes most to the score. Amounts are normalised by
    their currency's geometric mean order amount so that they are comparable across currencies.
    """
    payers = materialize(_build_payer_features(open_tables(spark, source)))
    feature_cols = payers.columns[2:]
    surprisals = _compute_tail_surprisal(payers, feature_cols)
    scored = payers
    for feature in feature_cols:
        surprisal_lookup = (
            surprisals.filter(F.col("trait") == feature)
            .drop("trait")
            .toDF("step", f"_{feature}")
        )
        scored = scored.withColumn("step", _to_log_bin(feature)).join(
            F.broadcast(surprisal_lookup), "step"
        )

    contributions = [
        F.struct(F.col(f"_{c}").alias("surprise"), F.lit(c).alias("trait"))
        for c in feature_cols
    ]
    score = sum(F.col(f"_{feature}") for feature in feature_cols)
    scored = scored.withColumns(
        {
            "anomaly_score": score,
            "main_reason": F.when(
                null_as_false(score > 0), F.greatest(*contributions)["trait"]
            ),
            "_normality": -score,
            # Most payers are normal and tie on score. Unlike the string id, a numeric
            # tie-breaker lets a large group of ties be split into ranges.
            "_lot": F.xxhash64("payer_id"),
        }
    )
    ranked = with_global_row_number(
        materialize(scored), ["_normality", "_lot", "payer_id"], "anomaly_rank"
    )
    return ranked.select(
        "anomaly_rank",
        "payer_id",
        "anomaly_score",
        "main_reason",
        "orders",
        *feature_cols,
    )
