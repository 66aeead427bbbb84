"""Support agent performance metrics and audit sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null, safe_divide
from payops.functions.timestamps import truncate_to_month
from payops.jobs import job
from payops.operators.ranking import get_top_n_per_group
from payops.records.tickets import is_closed_by_agent, outcome, tickets
from payops.sources.tables import Source, open_tables


def _read_agent_closed_tickets(spark: SparkSession, source: Source) -> DataFrame:
    return tickets(
        open_tables(spark, source).read("ticket").filter(is_closed_by_agent())
    )


@job
def support_agent_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each agent's monthly workload and rejection rate with that of the other agents."""
    closed_tickets = _read_agent_closed_tickets(spark, source).filter(
        all_not_null("created_at")
    )
    month = truncate_to_month("created_at").alias("month")
    agent_metrics = (
        closed_tickets.select(
            "ticket_id", month, "assigned_to", "order_id", "is_rejected"
        )
        .distinct()
        .groupBy("month", "assigned_to")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if("is_rejected").alias("rejected"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    others_rejected, others_tickets = (
        F.sum(column).over(Window.partitionBy("month")) - F.col(column)
        for column in ("rejected", "tickets")
    )
    return agent_metrics.withColumns(
        {
            "reject_rate": safe_divide("rejected", "tickets"),
            "others_reject_rate": safe_divide(others_rejected, others_tickets),
        }
    )


@job
def ticket_audit_sample(
    spark: SparkSession, source: Source, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a random sample of closed tickets, stratified by agent and outcome, for a quality audit.

    Tickets with the lowest hash of seed and id are selected, so the sample is deterministic
    regardless of row order. ``weight`` is the number of tickets each sampled ticket represents.
    """
    stratum_keys = ["assigned_to", "failed_flg"]
    closed_tickets = _read_agent_closed_tickets(spark, source).withColumn(
        "failed_flg", outcome()
    )
    population = closed_tickets.select("ticket_id", *stratum_keys).distinct()
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    sort_keys = [F.xxhash64(F.lit(seed), "ticket_id"), F.col("ticket_id")]
    weight = safe_divide("stratum_size", F.least("stratum_size", F.lit(per_stratum)))
    return (
        get_top_n_per_group(population, stratum_keys, sort_keys, per_stratum)
        .join(stratum_sizes, stratum_keys)
        .select("ticket_id", *stratum_keys, "stratum_size", weight.alias("weight"))
    )
