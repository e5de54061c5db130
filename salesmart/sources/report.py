"""Readers for raw order-line reports.

A report is read with every column as text plus ``_pos``, the line's position
in the extract (file order).  Position is taken at the scan, before any
shuffle, so "first" and "last" line mean the same thing however Spark
partitions the work:

* Parquet: file path, then the row index inside the file.
* CSV: file path, start of the file split and a per-task increasing id; each
  split is read by exactly one task in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import EXPORT_HEADERS, NA_TOKENS, RAW_COLUMNS
from salesmart.functions.text import null_if_in

POSITION = "_pos"


class MissingColumnsError(ValueError):
    """The report lacks required columns; ``missing`` names all of them."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("report is missing columns: " + ", ".join(missing))


def _rename_export_headers(df: DataFrame) -> DataFrame:
    renames = {c: EXPORT_HEADERS[c] for c in df.columns if c in EXPORT_HEADERS and EXPORT_HEADERS[c] != c}
    return df.withColumnsRenamed(renames) if renames else df


def check_columns(df: DataFrame, required: list[str] = RAW_COLUMNS) -> DataFrame:
    """Raise MissingColumnsError naming every required column that is absent."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df


def _parquet_position() -> Column:
    """File path, then row in the file; the same type for one file and for many."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def read_report(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
                multiline: bool = False) -> DataFrame:
    """Read a raw report as text columns plus its file-order position ``_pos``.

    Export headers such as 'Order ID' are renamed to the stored names, and all
    24 report columns must be present (every missing one is named in the
    error).  Extra columns pass through.  Values are not trimmed and no token
    is turned into null.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "parquet":
        df = spark.read.parquet(*paths)
        pos = _parquet_position()
    elif fmt == "csv":
        df = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", multiline).option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(paths))
        pos = F.struct(F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("row"))
    else:
        raise ValueError(f"unsupported report format: {fmt}")
    df = check_columns(_rename_export_headers(df))
    extras = [c for c in df.columns if c not in RAW_COLUMNS]
    cols = [F.col(f"`{c}`").cast("string").alias(c) for c in RAW_COLUMNS]
    return df.select(*cols, *[F.col(f"`{c}`") for c in extras], pos.alias(POSITION))


def read_raw_text(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """The report exactly as stored: no trimming and no missing-value tokens."""
    return read_report(spark, path, fmt)


def apply_na_tokens(raw: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Turn exact (untrimmed) missing-value tokens into null, as a typed CSV reader does."""
    return raw.withColumns({c: null_if_in(F.col(c), NA_TOKENS) for c in columns})


def sales_report_view(raw: DataFrame) -> DataFrame:
    """The report as a typed reader sees it: tokens nulled, row id and date columns renamed."""
    return apply_na_tokens(raw).withColumnsRenamed(
        {"index": "source_row_id_text", "order_date": "order_date_text"})


def read_sales_report(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read a report, check its 24 columns, null the missing-value tokens and rename two columns."""
    return sales_report_view(read_report(spark, path, fmt))
