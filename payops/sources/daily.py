"""Date-partitioned Parquet tables of daily metrics, with per-partition overwrites."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payops.sources import files
from payops.sources.swaps import PathSwap


class DailyTable:
    """The Parquet table ``name`` in ``folder``, partitioned by ``day_column``."""

    def __init__(self, spark: SparkSession, folder: str, name: str, day_column: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.day_column = day_column

    def exists(self) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, files.join_path(self.folder, self.name))

    def read(self, schema: StructType) -> DataFrame:
        """Read all partitions."""
        paths = [files.join_path(self.folder, self.name)] if self.exists() else []
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def replace_days(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``days``."""
        swap = PathSwap(self.spark, self.folder)
        # Daily metrics are small, so write one file per day and parallelize across days.
        repartitioned_df = df.repartition(
            self.spark.sparkContext.defaultParallelism, self.day_column
        )
        with swap.drafts() as staging_folder:
            staging_path = files.join_path(staging_folder, self.name)
            repartitioned_df.write.partitionBy(self.day_column).parquet(staging_path)
            if not self.exists():
                swap.put(staging_path, self.name)
                return
            prefix = f"{self.day_column}="
            staged_partitions = {
                entry
                for entry in files.list_folder(self.spark, staging_path)
                if entry.startswith(prefix)
            }
            for partition in sorted(staged_partitions):
                swap.put(
                    files.join_path(staging_path, partition),
                    files.join_path(self.name, partition),
                )
            for partition in sorted(
                {f"{prefix}{day}" for day in days} - staged_partitions
            ):
                swap.set_aside(files.join_path(self.name, partition))
