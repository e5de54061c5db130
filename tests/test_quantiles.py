"""Percentiles by rank against Spark's own percentile, which gathers a group's values."""

import random

from pyspark.sql import functions as F

from salesmart.operators import quantiles as Q

SHARES = {"low": 0.25, "median": 0.5, "high": 0.9, "last": 1.0}


def test_same_results_as_spark(spark):
    choice = random.Random(4)
    values = {"many": [round(choice.lognormvariate(5, 2), 2) for _ in range(4000)], "one": [3.5], "two": [1.0, 2.0],
              "signs": [-5.0, -5.0, -0.001, 0.0, 0.0, 0.7, 1e-300, 1e300, -1e300, 2.0], "equal": [7.25] * 100, "none": [None]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs] + [(None, 1.0)], "k string, v double")
    expected = rows.dropna().groupBy("k").agg(*[F.percentile("v", q).alias(name) for name, q in SHARES.items()])
    found = Q.exact_percentiles(rows.repartition(5), ["k"], "v", SHARES)
    assert found.columns == ["k", *SHARES]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_a_large_group_is_split_into_ranges(spark):
    """Half a million different amounts of one category fall into ranges of at most one in a thousand of their size."""
    rows = spark.range(500_001).select(F.lit("Set").alias("k"), (F.col("id") / 100 + 1).alias("v"))
    assert Q.exact_percentiles(rows, ["k"], "v", {"median": 0.5}).first().median == 2501.0
    largest = rows.groupBy(Q.value_range(F.col("v"))).count().agg(F.max("count")).first()[0]
    assert largest < 600


def test_ranges_keep_the_order_of_values(spark):
    values = sorted([0.0, *[s * 10.0 ** e * m for s in (1, -1) for e in range(-300, 301, 25) for m in (1, 1.0005, 3)]])
    ranges = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").coalesce(1).select(Q.value_range(F.col("v"))).collect()]
    assert ranges == sorted(ranges)
