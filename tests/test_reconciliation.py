"""Order values, promotions, corrections after the load and loads by a chosen key, on small made-up data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from salesmart.operators.cleaning import clean_lines
from salesmart.plans.promotions import promotion_revenue
from salesmart.plans.reports import monthly_order_value, restated_revenue
from salesmart.plans.star import Star
from salesmart.schemas import STAR_SCHEMAS
from salesmart.session import new_scratch_path


def _line(index, order="O1", sku="A", amount="10.00", **other):
    return {"index": index, "order_id": order, "order_date": "05-01-22", "status": "Shipped", "sku": sku, "category": "Top",
            "qty": "1", "amount": amount, "currency": "INR", "b2b": "False"} | other


def test_a_line_counts_for_each_of_its_promotions(spark):
    sales = spark.createDataFrame(
        [("Top", 1, D("30.00"), " P1,P2 ,,P1"), ("Top", 2, D("60.00"), "P1"), ("Top", 1, D("0.50"), " , "),
         ("Set", 1, D("7.00"), "NO_PROMOTION")], "category string, qty long, amount decimal(12,2), promotion_ids string")
    found = {(r.category, r.promotion): tuple(r)[2:] for r in promotion_revenue(sales).collect()}
    assert found == {("Top", "P1"): (2, 3, D("90.00"), D("99.45")), ("Top", "P2"): (1, 1, D("30.00"), D("33.15")),
                     ("Top", "NO_PROMOTION"): (1, 1, D("0.50"), D("0.55")),
                     ("Set", "NO_PROMOTION"): (1, 1, D("7.00"), D("100.00"))}


def test_restated_revenue_reads_the_facts_once_for_both_states(spark, capsys):
    folder = new_scratch_path(spark, "star")
    for name, schema in STAR_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}")
    star = Star.of({name: spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in STAR_SCHEMAS.items()})
    restated_revenue(star, star, spark.createDataFrame([], STAR_SCHEMAS["fact_ventas"])).explain("formatted")
    assert capsys.readouterr().out.count("/fact_ventas]") == 1
