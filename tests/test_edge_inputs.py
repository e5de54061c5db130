"""Inputs at the edges: odd text, very small and large amounts, many files, extra columns."""

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_mdy_date
from salesmart.operators.filters import units_ok
from salesmart.plans.raw_totals import export_columns, raw_amount_total, read_export
from salesmart.session import new_scratch_path
from salesmart.sources.report import read_report
from salesmart.streaming.feed import latest_line_per_row
from tests.conftest import golden_rows, make_report


@pytest.mark.parametrize("amounts, total", [
    (["0.00000000004", "0.00000000004"], 8e-11), (["1e30", "1", "-1e30"], 1.0), (["12345678901.25", "0.1", "0.2"], 12345678901.55),
    (["abc", None], None)])
def test_raw_total_is_exact_at_any_size(spark, amounts, total):
    found = raw_amount_total(make_report(spark, [{"amount": a} for a in amounts])).first().total
    assert found == (total if total is None else pytest.approx(total, rel=1e-15))


def test_line_breaks_make_dates_and_quantities_invalid(spark):
    rows = spark.createDataFrame([("04-03-22", "1"), ("04-03-22\n", "1\n")], "d string, qty string")
    found = rows.select(parse_mdy_date("d").isNotNull().alias("d"), units_ok(F.lit("A"), F.col("qty")).alias("q")).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False)]


def test_export_reads_back_unchanged(spark):
    values = [" lead", 'a "quoted", value', "back\\slash", "line\nbreak", "nan", None, "é\t"]
    path = new_scratch_path(spark, "export")
    export_columns(make_report(spark, [{"sku": v, "qty": "1"} for v in values] + [{}]), path)
    found = read_export(spark, path).collect()
    assert sorted(map(str, (r.sku for r in found))) == sorted(map(str, [*values, None]))


def test_latest_line_over_one_file_and_many(spark):
    one, many = new_scratch_path(spark, "one"), new_scratch_path(spark, "many")
    rows = make_report(spark, golden_rows()).drop("_pos")
    rows.coalesce(1).write.parquet(one)
    (rows.withColumn("received_at", F.lit("2023-01-01").cast("timestamp_ntz")).withColumn("batch_file", F.lit("f"))
     .repartition(3).write.parquet(many))
    assert latest_line_per_row(read_report(spark, one), read_report(spark, many)).count() == 14
