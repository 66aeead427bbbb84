"""Tests for the nightly load of payer tables into the catalog and a warehouse."""

import pytest
from payops.sources.catalog import replace_table
from tests.compare import values
from tests.tables import ticket

TABLE_NAMES = {"payers_table": "nightly_payers", "dashboard_table": "nightly_dashboard"}


def test_replace_table_rejects_schema_or_format_mismatch(spark):
    replace_table(spark.range(3), "three_numbers")
    with pytest.raises(ValueError, match="other columns"):
        replace_table(spark.range(1).toDF("other"), "three_numbers")
    spark.range(1).write.saveAsTable("one_number", format="json")
    with pytest.raises(ValueError, match="plain Parquet"):
        replace_table(spark.range(2), "one_number")
    assert values(spark.table("three_numbers"), "id") == [0, 1, 2]
