"""Parse manually entered analyst report requests and compute their order totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null
from payops.functions.periods import INTERVAL_DAYS, get_interval_end, parse_date_column
from payops.functions.timestamps import truncate_to_day, end_of_day
from payops.jobs import job
from payops.operators.skew import salted_lookup_join, summary_join
from payops.records.orders import read_orders, client_names, is_payin
from payops.sources.scratch import materialize
from payops.sources.tables import Source, Tables, open_tables

_PAYER_CLIENT_KEYS = ["payer_id", "client_name"]
_COUNT_COLUMNS = ["payins", "payouts", "success_orders"]


def _read_requests(tables: Tables) -> DataFrame:
    start, end = F.col("start_day"), F.col("end_day")
    state = (
        F.when(start <= end, "ok").when(start > end, "reversed").otherwise("invalid")
    )
    parsed_requests = tables.read("report_request").select(
        F.col("id").alias("request_id"),
        *_PAYER_CLIENT_KEYS,
        parse_date_column(F.col("start_date")).alias("start_day"),
        parse_date_column(F.col("end_date")).alias("end_day"),
    )
    return parsed_requests.withColumn("period_state", state)


def _daily_counts(tables: Tables, requested_keys: DataFrame) -> DataFrame:
    """Count orders per requested payer-client pair and day.

    Orders after the ``end_of_day`` cutoff are grouped separately, because an interval ending on
    that day excludes them.
    """
    orders = read_orders(tables).join(client_names(tables), "client_id")
    day = truncate_to_day("created_at")
    is_past_end = F.col("created_at") > end_of_day(day)
    return (
        summary_join(
            orders.filter(all_not_null(*_PAYER_CLIENT_KEYS, "created_at")),
            requested_keys,
            _PAYER_CLIENT_KEYS,
            "left_semi",
        )
        .groupBy(
            *_PAYER_CLIENT_KEYS, day.alias("day"), is_past_end.alias("is_past_end")
        )
        .agg(
            F.count_if(is_payin()).alias("payins"),
            F.count_if(~is_payin()).alias("payouts"),
            F.count_if("is_success").alias("success_orders"),
        )
    )


@job
def report_period_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Parse request dates and flag invalid or reversed periods.

    Out-of-range days resolve to the last day of the month. ``tiles`` is the number of 7-day
    intervals in the period.
    """
    interval_count = F.floor(F.datediff("end_day", "start_day") / INTERVAL_DAYS) + 1
    return (
        _read_requests(open_tables(spark, source))
        .drop(*_PAYER_CLIENT_KEYS)
        .withColumn(
            "tiles", F.when(F.col("period_state") == "ok", interval_count).otherwise(0)
        )
    )


@job
def requested_weekly_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per 7-day interval for the payer and client of every valid request.

    Orders are filtered to the requested payers and pre-aggregated by day. Each interval is then
    joined to the seven days from its start, so a request needs one row per interval regardless of
    the payer's order volume.
    """
    tables = open_tables(spark, source)
    requests = materialize(_read_requests(tables)).filter(F.col("period_state") == "ok")
    start, end = F.col("start_day"), F.col("end_day")
    offsets = F.sequence(F.lit(0), F.datediff(end, start), F.lit(INTERVAL_DAYS))
    intervals = (
        requests.withColumn("offset", F.explode(offsets))
        .withColumn("window_start", F.date_add(start, "offset"))
        .withColumn("window_end", get_interval_end(F.col("window_start"), end))
    )
    weeks = (
        _daily_counts(tables, requests.select(*_PAYER_CLIENT_KEYS).distinct())
        .withColumn("offset", F.explode(F.lit(list(range(INTERVAL_DAYS)))))
        .groupBy(*_PAYER_CLIENT_KEYS, F.date_sub("day", "offset").alias("window_start"))
        .agg(
            F.collect_list(F.struct("day", "is_past_end", *_COUNT_COLUMNS)).alias(
                "days"
            )
        )
    )

    def is_in_interval(counts: Column) -> Column:
        return F.date_add(counts["day"], counts["is_past_end"].cast("int")) <= F.col(
            "window_end"
        )

    days = F.coalesce(F.filter("days", is_in_interval), F.array())
    zero = F.lit(0).cast("bigint")
    totals = [
        F.aggregate(days[name], zero, lambda acc, x: acc + x).alias(name)
        for name in _COUNT_COLUMNS
    ]
    joined = salted_lookup_join(
        intervals, weeks, [*_PAYER_CLIENT_KEYS, "window_start"], "left"
    )
    return joined.select("request_id", "window_start", "window_end", *totals)
