"""Payin and appeal outcome models. Each trains on rows before a cutoff date and scores the rest."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.defaults import APPEAL_SCORING_START, PAYIN_SCORING_START
from payops.functions.measures import all_not_null
from payops.functions.timestamps import truncate_to_day, seconds_between
from payops.jobs import job
from payops.models.logistic import (
    fit_logistic,
    round_to_step,
    with_payer_log_odds,
    with_probability,
)
from payops.models.stored import load_latest_model, save_model
from payops.records.appeals import get_latest_appeals
from payops.records.orders import read_payins
from payops.sources import files
from payops.sources.scratch import materialize, resolve_output_folder
from payops.sources.tables import Source, open_tables

PAYIN_MODEL_NAME = "payin_success_model"


def _amount_magnitude_feature() -> Column:
    """Cross the log-scale amount bucket with the currency, since scales differ by currency."""
    return F.concat_ws(":", "currency_id", F.floor(F.log("amount"))).alias("size")


@job
def payin_success_model(
    spark: SparkSession,
    source: Source,
    score_from: date = PAYIN_SCORING_START,
    learn: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Train and save a model of whether an issued invoice is paid, then score later invoices.

    Features are the engine, client, amount, hour and the payer's history through the previous day.
    If ``learn`` is false, invoices are scored with the latest model saved by an earlier run.
    """
    settled = read_payins(open_tables(spark, source), "engine_id", "created_at").filter(
        F.col("is_success") | F.col("is_failure")
    )
    features = settled.select(
        "order_id",
        "payer_id",
        "engine_id",
        "client_id",
        _amount_magnitude_feature(),
        round_to_step(F.hour("created_at") - 1, 3).alias("time_of_day"),
        truncate_to_day("created_at").alias("day"),
        F.col("is_success").cast("int").alias("label"),
    )
    examples = materialize(
        with_payer_log_odds(features, F.col("label")).drop("payer_id")
    )
    is_train = F.col("day") < score_from
    model_folder = files.join_path(
        resolve_output_folder(spark, output), PAYIN_MODEL_NAME
    )
    if learn:
        categorical_cols = ["engine_id", "client_id", "size", "time_of_day"]
        model = fit_logistic(
            examples.filter(is_train), categorical_cols, ["payer_record"]
        )
        save_model(spark, model_folder, model)
    scored = with_probability(
        examples.filter(~is_train), load_latest_model(spark, model_folder)
    )
    return scored.select("order_id", "label", "probability")


@job
def appeal_rejection_model(
    spark: SparkSession, source: Source, score_from: date = APPEAL_SCORING_START
) -> DataFrame:
    """Train a model of whether a payin appeal is declined, then score later appeals for triage.

    Features are the invoice attributes, the filing delay and the payer's appeal outcomes in the
    training period. Outcomes of scored appeals are excluded to prevent label leakage.
    """
    tables = open_tables(spark, source)
    appeals = get_latest_appeals(tables.read("appeal"), "created_at").filter(
        all_not_null("created_at")
    )
    delay_minutes = seconds_between(F.col("created_at"), F.col("filed_at")) / 60
    features = (
        appeals.withColumnRenamed("created_at", "filed_at")
        .join(read_payins(tables), "order_id")
        .select(
            "appeal_id",
            "order_id",
            "payer_id",
            "client_id",
            "status_id",
            "is_issued",
            round_to_step(F.log(F.greatest(delay_minutes, F.lit(1))), 1).alias(
                "filing_delay"
            ),
            truncate_to_day("filed_at").alias("day"),
            all_not_null("decline_reason_id").cast("int").alias("label"),
        )
    )
    is_train = F.col("day") < score_from
    examples = with_payer_log_odds(
        materialize(features), F.when(is_train, F.col("label"))
    )
    model = fit_logistic(
        examples.filter(is_train),
        categories=["client_id", "status_id", "is_issued"],
        measures=["filing_delay", "payer_record"],
    )
    scored = with_probability(examples.filter(~is_train), model)
    return scored.select("appeal_id", "order_id", "label", "probability")
