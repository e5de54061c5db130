"""Exact percentiles by rank, without gathering the values of a group in one task.

The values of every group are counted in narrow ranges.  The running counts of
the ranges show which of them holds the wanted rank, and only the different
values of that range are then put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges to a factor of e: values in one range differ by at most 0.1 %.
RANGES_PER_E = 1000
# More than the logarithm of any double times RANGES_PER_E.
_OFFSET = 1_000_000


def value_range(value: Column) -> Column:
    """Number of the range of a finite double; greater values never have a smaller one."""
    size = F.floor(F.log(F.abs(value)) * RANGES_PER_E) + _OFFSET
    return F.when(value == 0, F.lit(0).cast("long")).otherwise(size * F.signum(value).cast("long"))


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str, shares: dict[str, float]) -> DataFrame:
    """One row per group of ``keys`` with a column for every named share (0.5: the median).

    Between two values the result is interpolated at share x (count - 1), as
    Spark's ``percentile`` does.  Rows with a null key or value take no part.
    """
    known = rows.select(*keys, F.col(value).cast("double").alias("_value")).dropna()
    counts = known.groupBy(*keys, "_value").agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", value_range(F.col("_value")))
    # The join below filters its side like this; with the filter on both, Spark counts the values once.
    counts = counts.filter(F.col("_range").isNotNull())
    of_group = Window.partitionBy(*keys)
    ranges = (counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"))
              .withColumns({"_until": F.sum("_size").over(of_group.orderBy("_range")), "_total": F.sum("_size").over(of_group)}))
    places = F.explode(F.array(*[F.struct(F.lit(k).alias("_share"), (F.lit(share) * (F.col("_total") - 1)).alias("_place"))
                                 for k, share in enumerate(shares.values())]))
    wanted = (ranges.select("*", places.alias("_p")).select("*", "_p.*")
              .filter((F.col("_until") > F.floor("_place")) & (F.col("_until") - F.col("_size") <= F.ceil("_place")))
              .select(*keys, "_range", "_share", "_place", (F.col("_until") - F.col("_size")).alias("_before")))
    within = Window.partitionBy(*keys, "_range", "_share").orderBy("_value")
    ranked = counts.join(wanted, [*keys, "_range"]).withColumn("_rank", F.col("_before") + F.sum("_n").over(within))

    def result(k: int) -> Column:
        here, place = F.col("_share") == k, F.max(F.when(F.col("_share") == k, F.col("_place")))
        lower = F.min(F.when(here & (F.col("_rank") > F.floor("_place")), F.col("_value")))
        upper = F.min(F.when(here & (F.col("_rank") > F.ceil("_place")), F.col("_value")))
        between = (F.ceil(place) - place) * lower + (place - F.floor(place)) * upper
        return F.when(lower == upper, lower).otherwise(between)

    return ranked.groupBy(*keys).agg(*[result(k).alias(name) for k, name in enumerate(shares)])
