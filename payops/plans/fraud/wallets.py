"""Graph analysis of payers linked by payouts to the same wallet.

Payers and wallets form a bipartite graph, so the edge count grows linearly rather than
quadratically with the number of payers per wallet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.jobs import job
from payops.operators.graph import connected_components, find_nearest_sources
from payops.operators.skew import salted_lookup_join
from payops.plans.fraud.receipts import get_payins_with_appeals
from payops.records.appeals import FORGED_RECEIPT
from payops.records.orders import payouts
from payops.sources.scratch import materialize
from payops.sources.tables import Source, Tables, open_tables

# Node ids are prefixed with their type so that payer and wallet ids cannot collide.
_PAYER, _WALLET = "p", "w"


def _encode_node(node_type: str, column: str) -> Column:
    return F.concat(F.lit(node_type), column)


def _decode_node_id(column: str) -> Column:
    return F.substr(column, F.lit(2))


def _get_payer_wallet_pairs(tables: Tables) -> DataFrame:
    pairs = payouts(tables.read("withdraw")).select("payer_id", "wallet")
    return materialize(
        pairs.filter((F.col("payer_id") != "") & (F.col("wallet") != "")).distinct()
    )


def _aggregate_wallets(pairs: DataFrame) -> DataFrame:
    """Return each wallet's payer count (``users``) and minimum payer id (``holder``)."""
    return pairs.groupBy("wallet").agg(
        F.count("*").alias("users"), F.min("payer_id").alias("holder")
    )


def _filter_shared_wallets(pairs: DataFrame) -> DataFrame:
    """Keep payer-wallet pairs for shared wallets; the many single-payer wallets add no links."""
    return salted_lookup_join(
        pairs, _aggregate_wallets(pairs).filter(F.col("users") > 1), ["wallet"]
    )


@job
def linked_payer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group payers into connected components, linked directly or transitively by shared wallets.

    ``group_id`` is the minimum payer id in the group. Each unlinked payer forms its own group.
    """
    pairs = _get_payer_wallet_pairs(open_tables(spark, source))
    edges = (
        _filter_shared_wallets(pairs)
        .select("payer_id", "holder")
        .toDF("node", "neighbour")
    )
    components = connected_components(edges).toDF("payer_id", "component")

    # A wallet's payers all share a group, so attribute it to ``holder`` to avoid double counting.
    wallet_counts = _aggregate_wallets(pairs).select(
        F.col("holder").alias("payer_id"), F.lit(1).alias("wallets")
    )
    members = materialize(
        pairs.select("payer_id", F.lit(0).alias("wallets"))
        .unionByName(wallet_counts)
        .groupBy("payer_id")
        .agg(F.sum("wallets").alias("wallets"))
        .join(components, "payer_id", "left")
        .withColumn("component", F.coalesce("component", "payer_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("payer_id").alias("group_id"),
        F.count("*").alias("group_payers"),
        F.sum("wallets").alias("group_wallets"),
    )
    return salted_lookup_join(members.drop("wallets"), groups, ["component"]).drop(
        "component"
    )


@job
def forged_receipt_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each payer's distance, in shared-wallet hops, to the nearest receipt forger.

    Forgers have 0 hops. Payers with no path to a forger are excluded.
    """
    tables = open_tables(spark, source)
    forgers = (
        get_payins_with_appeals(tables)
        .filter((F.col("reason") == FORGED_RECEIPT) & (F.col("payer_id") != ""))
        .select(_encode_node(_PAYER, "payer_id").alias("node"))
        .distinct()
    )
    edges = _filter_shared_wallets(_get_payer_wallet_pairs(tables)).select(
        _encode_node(_PAYER, "payer_id").alias("node"),
        _encode_node(_WALLET, "wallet").alias("neighbour"),
    )
    reachable_payers = find_nearest_sources(edges, forgers).filter(
        F.col("node").startswith(_PAYER)
    )
    return reachable_payers.select(
        _decode_node_id("node").alias("payer_id"),
        (F.col("distance") / 2).cast("int").alias("hops"),
        _decode_node_id("source").alias("nearest_source"),
    )
