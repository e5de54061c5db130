"""Shared fixtures: one local Spark session and small report builders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from salesmart.schemas import RAW_COLUMNS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("salesmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="salesmart-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def make_report(spark, rows: list[dict]):
    """A raw report DataFrame with all 24 text columns; absent fields are null.

    Row order in the list is the file order.
    """
    from pyspark.sql import functions as F

    from salesmart.sources.report import POSITION

    data = [tuple(r.get(c) for c in RAW_COLUMNS) + (i,) for i, r in enumerate(rows)]
    schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS) + f", {POSITION} long"
    return spark.createDataFrame(data, schema).withColumn(POSITION, F.col(POSITION))


# Golden report: 14 invented lines whose cleaning and report results were
# worked out by hand.  Columns not listed are empty.
GOLDEN_HEADER = ["index", "order_id", "order_date", "status", "sku", "category", "qty",
                 "amount", "currency", "ship_state", "ship_service_level", "b2b"]
GOLDEN_ROWS = [
    ["0", "O1", "04-01-22", "Shipped", "A", "Set", "1", "100.00", "INR", "N", "Standard", "False"],
    ["1", "O1", "04-01-22", "Pending", "A", "Set", "1", "100.0", "INR", "N", "Standard", "False"],
    ["2", "O2", "04-15-22", "Shipped", " A ", "Set", "2", "300.00", "INR", "S", "Expedited", "True"],
    ["3", "O3", "04-20-22", "Cancelled", "A", "Set", "1", None, None, "N", "Standard", "False"],
    ["4", "O4", "05-02-22", "Shipped", "A", "Set", "1", None, "INR", "N", "Standard", "False"],
    ["5", "O5", "05-03-22", "Shipped", "A", "Dress", "1", "500.00", "INR", "S", "Expedited", "False"],
    ["6", "O6", "05-04-22", "Shipped", "B", "Set", "2", None, "INR", None, "Standard", "False"],
    ["7", "O7", "05-05-22", "Shipped", "C", "Scarf", "1", "abc", "INR", "E", "Standard", "False"],
    ["8", "O8", "05-06-22", "Shipped - Cancel Requested", "D", "Top", "1", "80.00", "USD", "E", "Standard", "False"],
    ["9", "O9", "05-07-22", None, "D", "Top", "1", "60.00", "INR", "W", "Standard", "False"],
    ["10", "O10", "04-08-22", "Shipped", "D", "Top", "0", "40.00", "INR", "W", "Standard", "False"],
    ["11", "O11", "01-01-22", "Shipped", "E", "Top", "2", "0.25", "INR", "C", "Expedited", "yes"],
    ["12", "O12", "05-09-22", "Shipped", None, "Top", "1", None, "INR", "N", "Standard", "False"],
    ["13", "O13", "05-10-22", "Shipped", None, "Top", "2.7", "900.00", "INR", "N", "Standard", "False"],
]


def golden_rows() -> list[dict]:
    return [dict(zip(GOLDEN_HEADER, r)) for r in GOLDEN_ROWS]


@pytest.fixture()
def golden(spark):
    return make_report(spark, golden_rows())
