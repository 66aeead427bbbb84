"""All-time payer totals, updated incrementally from batches of new orders."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.jobs import job
from payops.records.orders import (
    PAYER_GROUP_KEYS,
    order_rollup_aggregates,
    filter_reportable_orders,
    order_aggregates,
    payins,
    payouts,
    union_orders,
)
from payops.sources.scratch import materialize, resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

PAYER_TOTALS_TABLE = "payer_totals"

# Half-open interval [start, end) as ISO 8601 strings, which sort chronologically.
TimeRange = Sequence[str]


def _is_within(time_range: TimeRange) -> Column:
    start, end = (F.lit(bound).cast("timestamp_ntz") for bound in time_range)
    return (F.col("created_at") >= start) & (F.col("created_at") < end)


def _compute_batch_totals(
    tables: Tables, batch_range: TimeRange, processed_ranges: Sequence[TimeRange]
) -> DataFrame:
    since, before = map(date.fromisoformat, batch_range)
    invoice, withdraw = (
        tables.read(name, since, before) for name in ("invoice", "withdraw")
    )
    orders = union_orders(payins(invoice), payouts(withdraw)).filter(
        _is_within(batch_range)
    )
    for processed_range in processed_ranges:
        orders = orders.filter(~_is_within(processed_range))
    return (
        filter_reportable_orders(orders, tables)
        .groupBy(*PAYER_GROUP_KEYS)
        .agg(*order_aggregates())
    )


def _find_overlapping_ranges(
    target: TimeRange, ranges: Iterable[TimeRange]
) -> list[TimeRange]:
    return [other for other in ranges if target[0] < other[1] and other[0] < target[1]]


@job
def payer_totals_incremental(
    spark: SparkSession,
    source: Source,
    since: date | None = None,
    before: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Add orders created in ``[since, before)`` to the stored payer totals.

    Earlier orders are not reread, and only groups with new orders are upserted. Processed batches
    are tracked in the table metadata: duplicates are skipped and overlaps raise ``ValueError``.
    A batch without ``before`` records a high-water mark at its latest order, from which a rerun or
    any later batch resumes. Late-arriving orders in an already processed range are never counted,
    so load a day only once it is complete.
    """
    table = StoredTable(
        spark,
        resolve_output_folder(spark, output),
        PAYER_TOTALS_TABLE,
        key=PAYER_GROUP_KEYS,
    )
    batch_range = start, end = [
        (since or date.min).isoformat(),
        (before or date.max).isoformat(),
    ]
    completed_ranges = table.marks.get("deliveries", [])
    watermarks = table.marks.get("reached", {})
    if batch_range in completed_ranges:
        log.info("the orders from %s until %s are already counted", start, end)
        return table.read()
    if _find_overlapping_ranges(batch_range, completed_ranges) and (
        before or start not in watermarks
    ):
        raise ValueError(
            f"some of the orders from {start} until {end} are already counted"
        )

    processed_ranges = _find_overlapping_ranges(
        batch_range, [*completed_ranges, *watermarks.items()]
    )
    totals = materialize(
        _compute_batch_totals(open_tables(spark, source), batch_range, processed_ranges)
    )
    if before:
        completed_ranges.append(batch_range)
    elif latest_order_at := totals.agg(F.max("last_order_date")).first()[0]:
        watermarks[start] = (latest_order_at + timedelta(microseconds=1)).isoformat()
    if table.version:
        existing = table.read().join(totals, PAYER_GROUP_KEYS, "left_semi")
        totals = (
            existing.unionByName(totals)
            .groupBy(*PAYER_GROUP_KEYS)
            .agg(*order_rollup_aggregates())
        )
    table.merge(totals, marks={"deliveries": completed_ranges, "reached": watermarks})
    return table.read()
