"""Engine success rates adjusted for each engine's payer mix.

An invoice's outcome is modelled as the overall mean plus a payer effect plus an engine effect,
fitted by ridge regression. Given the engine effects, each payer's effect has a closed form.
Substituting it back leaves one equation per engine, whose terms are sums over payers:

    (invoices + penalty) * effect - sum over payers of weight * (their weights . effects) = surplus

where a payer's weight for an engine is their invoice count on that engine divided by
sqrt(payer_invoices + penalty). The sums are computed in one pass over the payers, and the system is
solved with the conjugate gradient method.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.functions.measures import safe_divide
from payops.jobs import job
from payops.operators.gram import compute_gram_matrix
from payops.operators.linear import conjugate_gradients
from payops.records.orders import read_payins, successes
from payops.sources.scratch import materialize
from payops.sources.tables import Source, Tables, open_tables


def _aggregate_by_payer_and_engine(tables: Tables, penalty: float) -> DataFrame:
    """Return one row per payer and engine, with its ``weight`` and the payer's totals."""
    counts = (
        read_payins(tables, "payer_id", "engine_id")
        .filter(F.col("is_success") | F.col("is_failure"))
        .groupBy("payer_id", "engine_id")
        .agg(F.count("*").alias("invoices"), successes())
    )
    # Window partitions are bounded: a payer has at most one row per engine.
    payer_window = Window.partitionBy("payer_id")
    return counts.withColumns(
        {
            f"payer_{name}": F.sum(name).over(payer_window)
            for name in ("invoices", "successes")
        }
    ).withColumn(
        "weight", F.col("invoices") / F.sqrt(F.col("payer_invoices") + penalty)
    )


def _solve_effects(
    pair_stats: DataFrame, engines: DataFrame, penalty: float
) -> DataFrame:
    """Solve for the engine effects, preconditioning by engine volume for fast convergence."""
    with_scale = engines.withColumn("scale", F.sqrt(F.col("invoices") + penalty))
    gram = compute_gram_matrix(pair_stats, "payer_id", "engine_id", F.col("weight"))
    for side in "ab":
        joined = gram.join(
            with_scale.select(F.col("engine_id").alias(side), "scale"), side
        )
        gram = joined.select(
            "a", "b", (F.col("product") / F.col("scale")).alias("product")
        )
    gram = materialize(gram)
    lower_triangle = gram.filter("a != b").select("b", "a", "product")
    # Each engine's equation has at most one term per engine.
    terms = gram.union(lower_triangle).toDF("equation", "engine_id", "product")

    def matvec(effects: DataFrame) -> DataFrame:
        products = terms.join(effects, "engine_id").selectExpr(
            "equation", "-product * effect"
        )
        return effects.union(products).groupBy("engine_id").agg(F.sum("effect"))

    rhs = with_scale.selectExpr("engine_id", "surplus / scale AS effect")
    solution = with_scale.join(conjugate_gradients(matvec, rhs), "engine_id")
    return solution.withColumn("effect", F.col("effect") / F.col("scale"))


@job
def engine_adjusted_success(
    spark: SparkSession, source: Source, penalty: float = 5.0
) -> DataFrame:
    """Compute each engine's payin success rate, adjusted for its payer mix.

    ``penalty`` is the L2 regularisation strength, which shrinks effects with little data towards 0.
    """
    pair_stats = materialize(
        _aggregate_by_payer_and_engine(open_tables(spark, source), penalty)
    )
    share_of_payer = F.col("invoices") / (F.col("payer_invoices") + penalty)
    engines = materialize(
        pair_stats.groupBy("engine_id").agg(
            F.sum("invoices").alias("invoices"),
            F.count("*").alias("payers"),
            F.sum("successes").alias("successes"),
            *(
                F.sum(F.col(name) - share_of_payer * F.col(f"payer_{name}")).alias(
                    f"net_{name}"
                )
                for name in ("invoices", "successes")
            ),
        )
    )
    (mean,) = engines.agg(safe_divide(F.sum("successes"), F.sum("invoices"))).first()
    engines = engines.withColumn(
        "surplus", F.col("net_successes") - F.col("net_invoices") * mean
    )
    return _solve_effects(pair_stats, engines, penalty).select(
        "engine_id",
        "invoices",
        "payers",
        safe_divide("successes", "invoices").alias("raw_rate"),
        (F.col("effect") + mean).alias("adjusted_rate"),
    )
