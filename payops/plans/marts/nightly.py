"""Nightly pipeline that refreshes the active payers table, then the downstream dashboard."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.defaults import RUN_DATE
from payops.jobs import job
from payops.plans.marts.active_payers import TOP_PAYERS, built_for, top_payers_refresh
from payops.plans.marts.dashboard import PAYER_INFO, payer_info_refresh
from payops.sources.scratch import resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import Source

log = logging.getLogger(__name__)

_STEPS = {TOP_PAYERS: top_payers_refresh, PAYER_INFO: payer_info_refresh}


@job
def payer_marts_run(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    stop_after: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build top_payers, then info_about_payers, and return row and payer counts for each.

    Tables that are up to date for the run date are skipped, so rerunning resumes a run that failed
    or was stopped by ``stop_after``. Any failure aborts the run.
    """
    if stop_after is not None and stop_after not in _STEPS:
        raise ValueError(f"stop_after must be one of {', '.join(_STEPS)}")
    folder = resolve_output_folder(spark, output)
    counts, is_current = [], True
    for name, refresh in _STEPS.items():
        table = StoredTable(spark, folder, name)
        # Rebuilding a table forces a rebuild of all downstream tables.
        is_current = is_current and built_for(table) == run_date
        if is_current:
            log.info("%s is already built for %s", name, run_date)
        else:
            refresh(spark, source, run_date, output=folder)
        counts.append(
            table.read().select(
                F.lit(name).alias("table_name"),
                F.lit(run_date).alias("run_date"),
                F.count("*").alias("row_count"),
                F.count_distinct("payer_id").alias("payer_count"),
            )
        )
        if name == stop_after:
            break
    return reduce(DataFrame.unionByName, counts)
