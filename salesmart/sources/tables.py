"""Star tables and reports stored as Parquet under one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import STAR_TABLES
from salesmart.sources.report import read_report


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five star tables of a folder, by name."""
    return {name: read_table(spark, folder, name) for name in STAR_TABLES}


def read_order_report(spark: SparkSession, folder: str, name: str = "order_report") -> DataFrame:
    """The raw report extract of a folder, with its file-order position."""
    return read_report(spark, table_path(folder, name))
