"""CSV exports that round-trip losslessly.

Files are RFC 4180 in UTF-8 with a header. Null is an empty field and an empty string is ``""``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payops.sources import files
from payops.sources.swaps import PathSwap

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark reads both empty fields and ``nullValue`` as null. The default ``nullValue`` is the empty
# string, which would turn ``""`` into null too, so use a sentinel that is never written.
_UNUSED_NULL_MARKER = "\0null\0"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV files to a new folder."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def replace_csv(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite the export ``name`` in ``folder``, keeping the previous export on failure."""
    swap = PathSwap(df.sparkSession, folder)
    with swap.drafts() as staging_folder:
        staging_path = files.join_path(staging_folder, name)
        write_csv(df, staging_path)
        swap.put(staging_path, name)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export. The job fails if a header or value does not match the schema."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        folder,
        schema=schema,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )
