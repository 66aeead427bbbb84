"""Model storage in versioned folders, so retraining never overwrites the model in use."""

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from payops.sources import files


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    return [int(name) for name in files.list_folder(spark, folder) if name.isdigit()]


def save_model(spark: SparkSession, folder: str, model: PipelineModel) -> None:
    """Save the model as the next version, publishing it only once it is fully written."""
    staging_path = files.join_path(folder, f"draft-{uuid4().hex}")
    model.save(staging_path)
    files.move(
        spark,
        staging_path,
        files.join_path(folder, str(max(_list_versions(spark, folder), default=0) + 1)),
    )


def load_latest_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version from ``folder``."""
    versions = _list_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no model has been stored in {folder}")
    return PipelineModel.load(files.join_path(folder, str(max(versions))))
