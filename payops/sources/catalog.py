"""Atomic overwrites of catalog tables, for consumers that read with plain Spark."""

from uuid import uuid4

from pyspark.sql import DataFrame

from payops.sources import files


def _check_replaceable(df: DataFrame, name: str) -> None:
    spark = df.sparkSession
    metadata_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    metadata = {row.col_name: row.data_type for row in metadata_rows}
    is_partitioned_or_bucketed = (
        "# Partition Information" in metadata or "Num Buckets" in metadata
    )
    if metadata.get("Provider", "").lower() != "parquet" or is_partitioned_or_bucketed:
        raise ValueError(f"{name} is not a plain Parquet table")
    if spark.table(name).dtypes != df.dtypes:
        raise ValueError(f"{name} has other columns than {df.schema.simpleString()}")


def replace_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Create or overwrite a catalog table with ``df`` and return the resulting table.

    Data is written to a new folder under ``folder`` (the warehouse by default) before the table
    location is updated. A failure leaves the previous data intact. Old files are never deleted.
    """
    spark = df.sparkSession
    if exists := spark.catalog.tableExists(name):
        _check_replaceable(df, name)
    folder = folder or spark.conf.get("spark.sql.warehouse.dir")
    path = files.qualify_path(
        spark, files.join_path(folder, f"{name}.deliveries", uuid4().hex)
    )
    df.write.parquet(path)
    if exists:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            {"name": name, "path": path},
        )
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, "parquet", df.schema)
    return spark.table(name)
