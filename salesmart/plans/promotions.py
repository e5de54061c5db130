"""How much of each category's sales every promotion accompanies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.text import strip_space
from salesmart.plans.reports import money_ratio
from salesmart.schemas import FILL_LABELS


def promotion_revenue(sales: DataFrame) -> DataFrame:
    """Lines, units, revenue and share of the category's revenue per category and promotion code.

    ``sales`` are clean lines, whose ``promotion_ids`` lists codes between
    commas.  A line counts in full for each of its different codes, so the
    shares of a category can add up to more than 100; a line without a code
    counts for the label of missing promotions.

    Beside its codes every line is counted once under a null code, which gives
    the category totals in the same aggregation.
    """
    codes = F.array_distinct(F.filter(F.transform(F.split("promotion_ids", ","), strip_space), lambda code: code != ""))
    given = F.when(F.size(codes) > 0, codes).otherwise(F.array(F.lit(FILL_LABELS["promotion_ids"])))
    counted = sales.select("category", "qty", "amount",
                           F.explode(F.concat(given, F.array(F.lit(None).cast("string")))).alias("promotion"))
    sums = counted.groupBy("category", "promotion").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"), F.sum("amount").cast("decimal(22,2)").alias("revenue"))
    whole = F.max(F.when(F.col("promotion").isNull(), F.col("revenue"))).over(Window.partitionBy("category"))
    return (sums.withColumn("share_pct", money_ratio((F.col("revenue") * 100).cast("decimal(24,2)"), whole))
            .filter("promotion is not null"))
