"""Payer overlap between clients."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.functions.measures import safe_divide
from payops.jobs import job
from payops.operators.gram import compute_gram_matrix
from payops.records.orders import read_payins
from payops.sources.tables import Source, open_tables


@job
def client_payer_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count the successful payers shared by each client pair and compute the Jaccard similarity.

    The counts are the Gram matrix of the payer-client incidence matrix; its diagonal holds each
    client's total payer count.
    """
    payins = read_payins(open_tables(spark, source), "client_id")
    successful_payins = payins.filter(F.col("is_success") & (F.col("payer_id") != ""))
    payer_client_pairs = successful_payins.select("payer_id", "client_id").distinct()
    overlap_counts = compute_gram_matrix(
        payer_client_pairs, "payer_id", "client_id", F.lit(1)
    ).select(
        F.col("a").alias("client_a"),
        F.col("b").alias("client_b"),
        F.col("product").cast("bigint").alias("shared_payers"),
    )
    is_diagonal = F.col("client_a") == F.col("client_b")
    client_payer_count = F.max(F.when(is_diagonal, F.col("shared_payers")))
    union_size = F.col("payers_a") + F.col("payers_b") - F.col("shared_payers")
    return (
        overlap_counts.withColumn(
            "payers_a", client_payer_count.over(Window.partitionBy("client_a"))
        )
        .withColumn("payers_b", client_payer_count.over(Window.partitionBy("client_b")))
        .filter(~is_diagonal)
        .withColumn("jaccard", safe_divide("shared_payers", union_size))
    )
