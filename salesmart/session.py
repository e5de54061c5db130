"""Session helpers: the shared scratch folder, lineage cuts and folders in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Folders written by materialize() inside the innermost short_lived() block.
_short_lived: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; it must be set on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the scratch folder."""
    return f"{scratch_root(spark)}/salesmart-{uuid.uuid4().hex}/{label}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the scratch folder and read it back.

    Cuts the lineage of an intermediate that several later jobs read, so a
    lost executor costs a re-read of this table, not a re-run of the plan
    that made it.
    """
    path = new_scratch_path(df.sparkSession, label)
    if (folders := _short_lived.get()) is not None:
        folders.append(path.rpartition("/")[0])
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes in this block when it ends."""
    folders: list[str] = []
    token = _short_lived.set(folders)
    try:
        yield
    finally:
        _short_lived.reset(token)
        for folder in folders:
            remove_folder(spark, folder)


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder of shared storage; none if it does not exist."""
    files, path = _file_system(spark, folder)
    return sorted(entry.getPath().getName() for entry in files.listStatus(path)) if files.exists(path) else []


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    files, path = _file_system(spark, folder)
    files.delete(path, True)
