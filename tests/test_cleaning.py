"""Cleaning operators on the hand-worked golden report and on edge values."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from salesmart.functions.dates import parse_mdy_date
from salesmart.functions.numbers import number_text, parse_number
from salesmart.functions.text import normalize_text
from salesmart.operators import cleaning as C
from salesmart.operators import filters as FL
from tests.conftest import make_report


def _by_row(df, *cols):
    return {r["source_row_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_golden_cleaning_rows(golden):
    clean = C.clean_lines(golden)
    rows = _by_row(clean, "sku", "amount", "currency", "ticket_promedio", "customer_nk",
                   "week_of_year", "year", "qty", "ship_state")
    assert 1 not in rows                                   # duplicate of row 0 removed
    assert rows[2][0] == "A" and rows[2][4] == "B2B" and float(rows[2][3]) == 150.00
    assert float(rows[3][1]) == 0.0 and rows[3][2] == "INR"
    assert float(rows[4][1]) == 200.00                     # SKU median of 0, 100, 300, 500
    assert float(rows[6][1]) == 100.00 and rows[6][8] == "UNKNOWN"
    assert float(rows[7][1]) == 0.0
    assert rows[10][3] is None
    assert float(rows[11][3]) == 0.12 and rows[11][5] == 52 and rows[11][6] == 2022 and rows[11][4] == "B2C"
    assert float(rows[12][1]) == 60.00 and rows[12][0] == "UNKNOWN"
    assert rows[13][7] == 2 and float(rows[13][3]) == 450.00


def test_golden_cleaning_report(golden):
    report = C.clean_sales(golden).report.first().asDict()
    assert report == {
        "input_rows": 14, "rows_after_cleaning": 13, "duplicate_rows_removed": 1,
        "missing_amount_before": 5, "missing_amount_after": 0,
        "missing_shipping_country_after": 0, "qty_zero_rows": 1, "invalid_dates": 0,
    }


def test_golden_analytical_filter(golden):
    kept = FL.analytical_sales(C.clean_lines(golden)).select("source_row_id").collect()
    assert sorted(r[0] for r in kept) == [0, 2, 4, 5, 6, 9, 11, 12, 13]


def test_amount_sources(golden):
    src = _by_row(C.impute_amounts(C.dedupe_lines(C.type_report(golden))), C.AMOUNT_SOURCE)
    assert src[3] == ("zero_rule",) and src[4] == ("sku_median",) and src[6] == ("category_median",)
    assert src[7] == ("default",) and src[0] == ("given",)


def test_dates(spark):
    texts = ["12-31-68", "01-01-69", "4-3-22", "02-30-22", "02-29-24", "2022-04-03", "04/03/22",
             "13-01-22", " 04-03-22", "", None, "10-03-98"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_mdy_date("t")).collect()]
    assert [str(d) if d else None for d in got] == [
        "2068-12-31", "1969-01-01", "2022-04-03", None, "2024-02-29", None, None, None, None, None, None,
        "1998-10-03"]


def test_numbers(spark):
    # Made-up amount texts, including junk forms seen in exports.
    texts = ["647.62", " 1.5\t", "1e3", "inf", "nan", "1,299.00", "12O.00", "-1", "+.5", "1e999", "١", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [647.62, 1.5, 1000.0, None, None, None, None, -1.0, 0.5, None, None, None, None]


def test_text_that_is_no_number_is_not_cast(spark):
    df = spark.createDataFrame([(" 7 ",), ("Shipped",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(number_text("t")).collect()] == ["7", None, None, None]


def test_quantity_and_row_id(spark):
    raw = make_report(spark, [{"index": "3.0", "qty": "2.7"}, {"index": "3.5", "qty": "-1.9"},
                              {"index": "n/a", "qty": "x"}, {"index": "7", "qty": None}])
    got = [(r.source_row_id, r.qty) for r in C.type_report(raw).orderBy("_pos").collect()]
    assert got == [(3, 2), (None, -1), (None, 0), (7, 0)]


def test_text_normalization_keeps_case(spark):
    df = spark.createDataFrame([("  NONE ",), ("None",), (" nan　",), ("NaN",), ("a  b",)], "t string")
    got = [r[0] for r in df.select(normalize_text("t")).collect()]
    assert got == ["NONE", None, None, "NaN", "a  b"]


def test_postal_code_repair(spark):
    df = spark.createDataFrame([("560001.0",), ("011020.0",), ("1.0.0",), ("12",)], "t string")
    got = [r[0] for r in df.select(C.repair_postal_code("t")).collect()]
    assert got == ["560001", "011020", "1.0", "12"]


def test_b2b_flag(spark):
    df = spark.createDataFrame([("True",), ("TRUE",), ("yes",), (" True",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(C.parse_b2b("t")).collect()] == [True, True, False, False, False, False]


def test_currency_mode_tie_and_default(spark):
    tie = make_report(spark, [{"index": "0", "order_id": "a", "currency": "USD"},
                              {"index": "1", "order_id": "b", "currency": "EUR"},
                              {"index": "2", "order_id": "c", "currency": None}])
    filled = C.impute_currency(C.dedupe_lines(C.type_report(tie)))
    assert {r.currency for r in filled.collect()} == {"USD", "EUR"}
    assert filled.filter(F.col("source_row_id") == 2).first().currency == "EUR"
    empty = make_report(spark, [{"index": "0", "order_id": "a"}, {"index": "1", "order_id": "b", "currency": " "}])
    assert {r.currency for r in C.impute_currency(C.dedupe_lines(C.type_report(empty))).collect()} == {"INR"}


def test_dedupe_keeps_first_in_file_order_regardless_of_partitioning(spark):
    rows = [{"index": str(i), "order_id": "O1", "sku": "A", "order_date": "01-01-22", "qty": "1",
             "amount": "5", "status": f"s{i}"} for i in range(50)]
    raw = make_report(spark, rows).repartition(7)
    kept = C.dedupe_lines(C.type_report(raw)).collect()
    assert len(kept) == 1 and kept[0].status == "s0"


def test_only_lines_that_may_repeat_are_gathered(spark, tmp_path):
    line = {"order_date": "01-01-22", "qty": "1", "sku": "A"}
    rows = [{"index": str(i), "order_id": f"O{i}", "amount": "5", **line} for i in range(200)]
    rows += [{"index": "200", "order_id": "O7", "amount": "5.0", **line},
             {"index": "201", "order_id": None, "amount": "0", **line}, {"index": "202", "order_id": None, "amount": "-0", **line}]
    C.type_report(make_report(spark, rows)).write.parquet(str(tmp_path / "typed"))
    typed = spark.read.parquet(str(tmp_path / "typed"))
    once, others = ({r.source_row_id for r in part.collect()} for part in C.split_repeated(typed, C.LINE_KEY))
    assert {7, 200, 201, 202} <= others and len(others) < 10
    assert once | others == set(range(203)) and not once & others
    assert {r.source_row_id for r in C.dedupe_written_lines(typed).collect()} == set(range(203)) - {200, 202}
