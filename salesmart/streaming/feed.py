"""Batch views of the landing feed that the streaming jobs keep up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import parse_whole_number
from salesmart.functions.text import normalize_text
from salesmart.sources.report import POSITION


def latest_line_per_row(report: DataFrame, feed: DataFrame) -> DataFrame:
    """Latest arrival of each report row id, with its status and courier status.

    Report lines arrive before every feed line, in file order; feed lines
    arrive by ``received_at`` and then feed position.  One partially
    aggregated group-by on the row id picks the latest arrival and counts
    the versions, so a row id with many versions never gathers in one task.
    """
    def arrivals(df: DataFrame, source: int, received) -> DataFrame:
        return df.select(
            parse_whole_number("index").alias("source_row_id"),
            normalize_text("status").alias("status"),
            normalize_text("courier_status").alias("courier_status"),
            received.cast("timestamp_ntz").alias("received_at"),
            F.struct(F.lit(source).alias("source"), received.cast("timestamp_ntz").alias("at"),
                     F.col(POSITION).alias("pos")).alias("_arrival"),
        )

    lines = arrivals(report, 0, F.lit(None)).unionByName(arrivals(feed, 1, F.col("received_at")))
    lines = lines.filter(F.col("source_row_id").isNotNull())
    latest = F.max_by(F.struct("status", "courier_status", "received_at"), "_arrival")
    return (lines.groupBy("source_row_id")
            .agg(latest.alias("_l"), F.count(F.lit(1)).cast("long").alias("versions"))
            .select("source_row_id", "_l.status", "_l.courier_status", "_l.received_at", "versions"))
