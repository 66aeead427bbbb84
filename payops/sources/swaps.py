"""Replace outputs that other tools read from a fixed path, archiving the previous contents."""

from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import SparkSession

from payops.sources import files

SUPERSEDED_FOLDER = "superseded"


class PathSwap:
    """A single swap of paths within ``folder``. Old contents are archived under ``superseded/``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.archive = files.join_path(folder, SUPERSEDED_FOLDER, uuid4().hex)

    def drafts(self) -> AbstractContextManager[str]:
        """Provide a temporary staging folder for writing the full output before the swap."""
        return files.passing_folder(self.spark, self.folder, "_drafts-")

    def set_aside(self, name: str) -> bool:
        """Archive ``name`` if it exists, and return whether it existed."""
        path = files.join_path(self.folder, name)
        if existed := files.exists(self.spark, path):
            files.move(self.spark, path, files.join_path(self.archive, name))
        return existed

    def put(self, staging_path: str, name: str) -> None:
        """Replace ``name`` with the staged output, rolling back on failure."""
        path = files.join_path(self.folder, name)
        existed = self.set_aside(name)
        try:
            files.move(self.spark, staging_path, path)
        except BaseException:
            if existed:
                files.move(self.spark, files.join_path(self.archive, name), path)
            raise
