"""Detection of potential duplicate payer ids that the reports treat as distinct."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null
from payops.jobs import job
from payops.operators.skew import salted_lookup_join
from payops.records.orders import read_orders
from payops.sources.scratch import materialize
from payops.sources.tables import Source, open_tables


@job
def payer_id_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find payer ids that differ only in case, surrounding spaces or numeric zero-padding.

    The reports match ids exactly, so they aggregate each variant separately. ``usual_id`` is the
    variant with the most orders, with ties broken by the lexicographically smallest id.
    """
    normalized_id = F.regexp_replace(
        F.lower(F.trim("payer_id")), r"\A0+(?=[0-9]+\z)", ""
    )
    variants = materialize(
        read_orders(open_tables(spark, source))
        .filter(all_not_null("payer_id"))
        .groupBy("payer_id")
        .agg(F.count("*").alias("orders"))
        .withColumn("plain_id", normalized_id)
    )
    variant_groups = variants.groupBy("plain_id").agg(
        F.min_by("payer_id", F.struct(-F.col("orders"), "payer_id")).alias("usual_id"),
        F.count("*").alias("spellings"),
    )
    duplicate_groups = variant_groups.filter(F.col("spellings") > 1)
    return salted_lookup_join(variants, duplicate_groups, ["plain_id"]).drop("plain_id")
