"""Dashboard figures and alerts over effective sales.

All windows here run over monthly aggregates (one row per month, or per
month and category), never over fact rows, so their size follows the
calendar, not the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.filters import is_effective
from salesmart.plans.star import Star


def _month_index(mes: str = "mes"):
    """Months since year 0 of a 'YYYY-MM' text, for calendar-month arithmetic."""
    return F.substring(mes, 1, 4).cast("int") * 12 + F.substring(mes, 6, 2).cast("int") - 1


def _mes_of_index(idx):
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def effective_sums(star: Star, category: bool = False) -> DataFrame:
    sums = star.sums(calendar=True, product=["category"] if category else None, positive=True)
    return sums.filter(is_effective())


def monthly_category_sales(star: Star) -> DataFrame:
    """Effective revenue, units and lines per month and category."""
    return effective_sums(star, category=True).groupBy("mes", "category").agg(
        F.sum("amount").cast("decimal(22,2)").alias("revenue"), F.sum("quantity").alias("units"), F.sum("lines").alias("lines"))


def revenue_cube_month_category(star: Star) -> DataFrame:
    """Revenue and lines per (month, category), per month, per category and in total.

    ``level`` is the grouping id: 0 pair, 1 month subtotal, 2 category
    subtotal, 3 grand total.  The subtotals are built from the pairs' sums.
    """
    return (monthly_category_sales(star).cube("mes", "category")
            .agg(F.grouping_id("mes", "category").cast("int").alias("level"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.sum("lines").alias("lines"))
            .select("mes", "category", "level", "revenue", "lines")
            .orderBy("level", "mes", "category"))


def leading_category_by_month(star: Star) -> DataFrame:
    """Per month, the category with the most effective revenue (ties: smallest name) and its share."""
    per = monthly_category_sales(star)
    w = Window.partitionBy("mes").orderBy(F.col("revenue").desc(), "category")
    ranked = per.select("*", F.row_number().over(w).alias("_r"),
                        F.sum("revenue").over(Window.partitionBy("mes")).alias("_month_total"))
    share = F.round(F.try_divide(F.col("revenue") * 100, F.when(F.col("_month_total") != 0, F.col("_month_total"))), 2)
    return (ranked.filter(F.col("_r") == 1)
            .select("mes", "category", "revenue", share.cast("decimal(24,2)").alias("share_pct"))
            .orderBy("mes"))


def monthly_revenue(star: Star) -> DataFrame:
    return (effective_sums(star).groupBy("mes")
            .agg(F.sum("amount").cast("decimal(22,2)").alias("revenue")))


def peak_revenue_month(star: Star) -> DataFrame:
    """The month with the highest effective revenue (ties: earliest)."""
    return monthly_revenue(star).orderBy(F.col("revenue").desc(), "mes").limit(1)


def _dense_months(monthly: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last month of ``monthly``, revenue 0 when absent."""
    bounds = monthly.agg(F.min(_month_index()).alias("lo"), F.max(_month_index()).alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi")).alias("idx"))
    keyed = monthly.withColumn("idx", _month_index())
    return (months.join(keyed, "idx", "left")
            .select("idx", _mes_of_index(F.col("idx")).alias("mes"),
                    F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue")))


def monthly_revenue_drop_alert(star: Star, threshold: float = 30.0) -> DataFrame:
    """Months whose effective revenue fell more than ``threshold`` percent against the previous month."""
    dense = _dense_months(monthly_revenue(star))
    prev = F.lag("revenue").over(Window.orderBy("idx"))
    with_prev = dense.withColumn("prev_revenue", prev).filter(F.col("prev_revenue").isNotNull())
    change = F.round(F.try_divide((F.col("revenue") - F.col("prev_revenue")) * 100,
                                  F.when(F.col("prev_revenue") != 0, F.col("prev_revenue"))), 2)
    out = with_prev.select("mes", "revenue", F.col("prev_revenue").cast("decimal(22,2)"),
                           change.cast("decimal(30,2)").alias("change_pct"))
    return (out.withColumn("alert", F.coalesce(F.col("change_pct") < -threshold, F.lit(False)))
            .orderBy("mes"))


def leading_category_slowdown(star: Star) -> DataFrame:
    """Months whose leading category grew less than it did the month before.

    Growth is revenue over the previous calendar month's revenue minus one;
    missing months count 0.
    """
    months = Window.partitionBy("category").orderBy("idx")

    def earlier(by: int):
        return F.coalesce(F.max("revenue").over(months.rangeBetween(-by, -by)), F.lit(0))

    leader = F.row_number().over(Window.partitionBy("mes").orderBy(F.col("revenue").desc(), "category"))
    j = (monthly_category_sales(star).withColumn("idx", _month_index())
         .select("mes", "category", F.col("revenue").alias("r0"), earlier(1).alias("r1"), earlier(2).alias("r2"),
                 leader.alias("_place")).filter(F.col("_place") == 1))
    growth = (F.try_divide(F.col("r0"), F.when(F.col("r1") != 0, F.col("r1"))) - 1).cast("double")
    prev_growth = (F.try_divide(F.col("r1"), F.when(F.col("r2") != 0, F.col("r2"))) - 1).cast("double")
    out = j.select("mes", "category", growth.alias("growth"), prev_growth.alias("prev_growth"))
    return (out.filter(F.col("growth").isNotNull() & F.col("prev_growth").isNotNull())
            .withColumn("alert", F.col("growth") < F.col("prev_growth")).orderBy("mes"))


def cancellation_spike_alert(star: Star, sigmas: float = 2.0, months: int = 3) -> DataFrame:
    """Months whose cancelled-line share exceeds the mean plus ``sigmas`` deviations of the months before.

    The baseline needs all ``months`` previous calendar months to have facts.
    """
    cancelled = F.when(F.lower("status").startswith("cancelled"), F.col("lines"))
    monthly = (star.sums(calendar=True).groupBy("mes")
               .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum(cancelled), F.lit(0)).alias("cancelled"))
               .withColumn("rate", F.col("cancelled") / F.col("lines"))
               .withColumn("idx", _month_index()))
    w = Window.orderBy("idx").rowsBetween(-months, -1)
    framed = monthly.select(
        "*",
        F.avg("rate").over(w).alias("_mean"),
        F.stddev_samp("rate").over(w).alias("_sd"),
        F.count(F.lit(1)).over(w).alias("_n"),
        F.min("idx").over(w).alias("_first"),
    )
    complete = (F.col("_n") == months) & (F.col("_first") == F.col("idx") - months)
    baseline = F.when(complete, F.col("_mean"))
    limit = F.when(complete, F.col("_mean") + sigmas * F.col("_sd"))
    out = framed.select("mes", "lines", "cancelled", F.col("rate").cast("double"),
                        baseline.cast("double").alias("baseline"), limit.cast("double").alias("limit"))
    return (out.withColumn("alert", F.coalesce(F.col("limit").isNotNull() & (F.col("rate") > F.col("limit")),
                                               F.lit(False)))
            .orderBy("mes"))


def ticket_below_history_alert(star: Star, factor: float = 0.8) -> DataFrame:
    """Months whose revenue per unit is below ``factor`` times the ratio of all earlier months."""
    monthly = (effective_sums(star).groupBy("mes")
               .agg(F.sum("amount").alias("a"), F.sum("quantity").alias("q")))
    earlier = Window.orderBy("mes").rowsBetween(Window.unboundedPreceding, -1)
    out = monthly.select(
        "mes",
        (F.col("a").cast("double") / F.col("q")).alias("ticket"),
        (F.sum("a").over(earlier).cast("double") / F.sum("q").over(earlier)).alias("history"),
    )
    return (out.withColumn("alert", F.coalesce(F.col("history").isNotNull()
                                               & (F.col("ticket") < F.lit(factor) * F.col("history")),
                                               F.lit(False)))
            .orderBy("mes"))
