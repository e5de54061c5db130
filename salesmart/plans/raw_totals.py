"""Quick totals over the raw report text, before any cleaning.

These count every stored row (repeats and cancelled lines included) and use
only rows whose text passes the strict checks of ``operators.filters``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.numbers import parse_number
from salesmart.functions.text import strip_space
from salesmart.operators.filters import amount_ok, units_ok
from salesmart.sources.report import POSITION

# Amounts are summed exactly within bands of magnitude: the least absolute
# value of a band, and a decimal type that holds its values and their sum.
SUM_BANDS = [(1e10, "decimal(38,6)"), (1e-8, "decimal(38,18)"), (0.0, "decimal(38,37)")]
# From here on, sums of floating-point values are used.
BEYOND_BANDS = 1e22


def raw_amount_total(raw: DataFrame) -> DataFrame:
    """Total and count of parseable amounts; total is null when nothing counts.

    Every band's sum is exact, so the total does not depend on how rows are
    partitioned, and neither very small nor very large amounts change how the
    others are added.
    """
    counted = raw.filter(amount_ok()).select(parse_number("amount").alias("x"), strip_space("amount").alias("text"))
    size, upper = F.abs("x"), BEYOND_BANDS
    sums = [F.sum(F.when(size >= upper, F.col("x")))]
    for least, exact in SUM_BANDS:
        sums.append(F.sum(F.when((size >= least) & (size < upper), F.col("text").try_cast(exact))).cast("double"))
        upper = least
    total = reduce(Column.__add__, [F.coalesce(s, F.lit(0.0)) for s in sums])
    return counted.agg(F.when(F.count(F.lit(1)) > 0, total).alias("total"), F.count(F.lit(1)).cast("long").alias("records"))


def unparseable_amount_count(raw: DataFrame) -> DataFrame:
    """Amount texts present but not numbers, and amounts null or empty."""
    present = F.col("amount").isNotNull() & (F.col("amount") != "")
    return raw.agg(F.count_if(present & ~amount_ok()).cast("long").alias("unparseable"),
                   F.count_if(~present).cast("long").alias("missing"))


def raw_top_units(raw: DataFrame, n: int = 5) -> DataFrame:
    """SKU texts (exact, untrimmed) with the most units from all-digit quantities.

    Ties go to the SKU counted first in file order.
    """
    counted = raw.filter(units_ok()).select("sku", F.col("qty").cast("decimal(38,0)").alias("q"), POSITION)
    per_sku = counted.groupBy("sku").agg(F.sum("q").alias("units"), F.min(POSITION).alias("_first"))
    return (per_sku.orderBy(F.col("units").desc(), "_first").limit(n)
            .select("sku", F.col("units").cast("long").alias("units")))


EXPORT_COLUMNS = {"order_id": "Order ID", "sku": "SKU", "amount": "Amount", "qty": "Qty"}


def export_columns(raw: DataFrame, path: str, columns: dict[str, str] = EXPORT_COLUMNS) -> None:
    """Write the chosen columns as CSV under their headers; every value is quoted and otherwise untouched."""
    (raw.select(*[F.col(c).alias(header) for c, header in columns.items()])
     .write.option("header", True).option("quoteAll", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_export(spark: SparkSession, path: str, columns: dict[str, str] = EXPORT_COLUMNS) -> DataFrame:
    """An export read back as text; CSV does not tell null from empty text, so both are null."""
    stored = spark.read.schema(", ".join(f"`{c}` string" for c in columns)).option("header", True).option("multiLine", True)
    rows = stored.option("escape", '"').option("enforceSchema", True).csv(path)
    return rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


def raw_report_quick_stats(raw: DataFrame, exported: DataFrame, n: int = 5) -> DataFrame:
    """Amount total, top SKUs by units and lines of the export in one long table: (stat, key, value)."""
    def stat(df: DataFrame, name: str, value: str, key: str | None = None) -> DataFrame:
        return df.select(F.lit(name).alias("stat"), (F.col(key) if key else F.lit(None).cast("string")).alias("key"),
                         F.col(value).cast("double").alias("value"))

    total = raw_amount_total(raw)
    return (stat(total, "amount_total", "total").unionByName(stat(total, "amount_records", "records"))
            .unionByName(stat(raw_top_units(raw, n), "top_units", "units", "sku"))
            .unionByName(stat(exported.agg(F.count(F.lit(1)).alias("lines")), "exported_lines", "lines")))
