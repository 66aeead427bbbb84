"""The daily client report: orders, amounts and appeals per client, currency and order type.

The report's legacy definition also counts status 2 as a success for payouts, where it actually
means 'processing'. Pass ``payout_success=4`` to count paid payouts instead.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.defaults import STUDY_END, STUDY_START
from payops.functions.measures import MONEY_TYPE, all_not_null, sum_money, total
from payops.functions.periods import Period
from payops.functions.timestamps import truncate_to_day
from payops.jobs import job
from payops.records.appeals import REPORTED_REASONS, get_latest_appeals, with_reason
from payops.records.orders import (
    PAYIN_SUCCESS,
    PAYOUT_PROCESSING,
    read_orders,
    is_payin,
    with_names,
)
from payops.sources import files
from payops.sources.csv_files import read_csv, replace_csv
from payops.sources.scratch import resolve_output_folder
from payops.sources.tables import Source, Tables, open_tables

EXPORT_NAME = "client_daily_appeals"

# The export uses the reason text as the CSV header of each reason column.
REASON_HEADERS = {
    f"reason_{n}": reason for n, reason in enumerate(REPORTED_REASONS, start=1)
}


def _orders_by_day(tables: Tables, period: Period) -> DataFrame:
    """Read the period's orders, applying its end-of-day cutoff to every day."""
    orders = read_orders(tables, period, payers=False)
    return orders.filter(period.tiles_cover("created_at", tile_days=1))


def build_daily_report(
    tables: Tables, period: Period, payout_success: int = PAYOUT_PROCESSING
) -> DataFrame:
    """Build the report for every ``processing_day`` in the period in a single pass."""
    orders = _orders_by_day(tables, period)
    orders_with_appeals = orders.join(
        get_latest_appeals(tables.read("appeal")), "order_id", "left"
    )
    success_status = F.when(is_payin(), PAYIN_SUCCESS).otherwise(payout_success)
    is_success = F.col("status_id") == success_status
    metrics = {
        "orders_count": F.count("*"),
        "count_get_engine": F.count_if("is_issued"),
        "orders_count_success": F.count_if(is_success),
        "amount_success": F.sum(F.when(is_success, F.col("amount"))).cast(MONEY_TYPE),
        "amount": F.sum("amount").cast(MONEY_TYPE),
        "count_appeal": F.count("appeal_id"),
        "count_reject_appeals": F.count("reason"),
        **{
            name: F.count_if(F.col("reason") == text)
            for name, text in REASON_HEADERS.items()
        },
    }
    client_keys = ["client_id", "client_name", "currency"]
    return (
        with_reason(with_names(orders_with_appeals, tables), tables)
        .groupBy(
            *client_keys,
            "order_type",
            truncate_to_day("created_at").alias("processing_day"),
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(*client_keys, *metrics, "order_type", "processing_day")
    )


@job
def client_daily_appeals_export(
    spark: SparkSession,
    source: Source,
    start: date | str = STUDY_START,
    end: date | str = STUDY_END,
    payout_success: int = PAYOUT_PROCESSING,
    whole_days: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Export the daily client report as CSV and return the exported rows.

    An out-of-range day in either date is clamped to the last day of the month. The previous export
    is overwritten only after the new rows are computed.
    """
    period = Period.parse(start, end, whole_days)
    report = build_daily_report(open_tables(spark, source), period, payout_success)
    report_with_date = report.withColumn(
        "processing_date", F.col("processing_day").cast("string")
    )
    csv_rows = report_with_date.drop("processing_day").withColumnsRenamed(
        REASON_HEADERS
    )
    folder = resolve_output_folder(spark, output)
    replace_csv(csv_rows, folder, EXPORT_NAME)
    exported = read_csv(spark, files.join_path(folder, EXPORT_NAME), csv_rows.schema)
    return exported.withColumnsRenamed(
        {text: name for name, text in REASON_HEADERS.items()}
    )


@job
def client_period_rollup(
    spark: SparkSession,
    source: Source,
    start: date | str = STUDY_START,
    end: date | str = STUDY_END,
    payout_success: int = PAYOUT_PROCESSING,
    output: str | None = None,
) -> DataFrame:
    """Export the daily client report, read it back and aggregate it over the period.

    Rows with a null currency name are excluded.
    """
    daily_report = client_daily_appeals_export(
        spark, source, start, end, payout_success, output=output
    )
    return (
        daily_report.filter(all_not_null("currency"))
        .groupBy("client_id", "currency", "order_type")
        .agg(
            *(
                total(column).alias(column)
                for column in ("orders_count", "orders_count_success")
            ),
            *(
                sum_money(column).alias(column)
                for column in ("amount_success", "amount")
            ),
            *(
                total(column).alias(column)
                for column in ("count_appeal", *REASON_HEADERS)
            ),
        )
    )


@job
def payout_success_gap(
    spark: SparkSession,
    source: Source,
    start: date | str = STUDY_START,
    end: date | str = STUDY_END,
) -> DataFrame:
    """Measure the discrepancy between each client's reported and actual successful payouts.

    The daily report counts payouts that are still processing as successful. Comparing them with
    paid payouts shows the impact of changing that definition before the change is made.
    """
    tables = open_tables(spark, source)
    is_reported = F.col("status_id") == PAYOUT_PROCESSING
    is_paid = F.col("is_success")
    orders = _orders_by_day(tables, Period.parse(start, end))
    return (
        with_names(orders.filter(~is_payin() & (is_reported | is_paid)), tables)
        .groupBy("client_id", "client_name", "currency")
        .agg(
            F.count_if(is_reported).alias("reported_successes"),
            F.count_if(is_paid).alias("paid_payouts"),
            sum_money("amount", where=is_reported).alias("reported_amount"),
            sum_money("amount", where=is_paid).alias("paid_amount"),
        )
        .withColumn(
            "understated_by",
            (F.col("paid_amount") - F.col("reported_amount")).cast(MONEY_TYPE),
        )
    )
