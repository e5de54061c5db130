"""Spark queries against DuckDB reference SQL on the shared test tables (sf0.01 and the odd copy)."""

from __future__ import annotations

import os

import pytest

from salesmart import jobs
from salesmart.plans import raw_totals_sql as RS
from salesmart.plans import reports_sql as S
from tests.oracle import duckdb_rows, normalized

CASES = {
    "monthly_sales_and_lines": (jobs.monthly_sales_and_lines, S.MONTHLY_SALES_AND_LINES_SQL),
    "monthly_effective_revenue": (jobs.monthly_effective_revenue, S.MONTHLY_EFFECTIVE_REVENUE_SQL),
    "top_states_by_revenue": (jobs.top_states_by_revenue, S.TOP_STATES_BY_REVENUE_SQL),
    "top_skus_by_revenue": (jobs.top_skus_by_revenue, S.TOP_SKUS_BY_REVENUE_SQL),
    "category_sales_view": (jobs.category_sales_view, S.CATEGORY_SALES_SQL),
    "category_unit_ticket": (jobs.category_unit_ticket, S.CATEGORY_UNIT_TICKET_SQL),
    "service_level_revenue": (jobs.service_level_revenue, S.SERVICE_LEVEL_REVENUE_SQL),
    "skus_above_history": (jobs.skus_above_history, S.SKUS_ABOVE_HISTORY_SQL),
    "not_cancelled_lines": (jobs.not_cancelled_lines, S.NOT_CANCELLED_LINES_SQL),
    "effective_sales_lines": (jobs.effective_sales_lines, S.EFFECTIVE_SALES_LINES_SQL),
    "revenue_by_customer_segment": (jobs.revenue_by_customer_segment, S.REVENUE_BY_CUSTOMER_SEGMENT_SQL),
    "ticket_by_sales_channel": (jobs.ticket_by_sales_channel, S.TICKET_BY_SALES_CHANNEL_SQL),
    "peak_revenue_month": (jobs.peak_revenue_month, S.PEAK_REVENUE_MONTH_SQL),
    "revenue_cube_month_category": (jobs.revenue_cube_month_category, S.REVENUE_CUBE_MONTH_CATEGORY_SQL),
    "leading_category_by_month": (jobs.leading_category_by_month, S.LEADING_CATEGORY_BY_MONTH_SQL),
    "star_table_counts": (jobs.star_table_counts, S.STAR_TABLE_COUNTS_SQL),
    "raw_amount_total": (jobs.raw_amount_total, RS.RAW_AMOUNT_TOTAL_SQL),
    "unparseable_amount_count": (jobs.unparseable_amount_count, RS.UNPARSEABLE_AMOUNT_COUNT_SQL),
    "zero_quantity_rows": (jobs.zero_quantity_rows, RS.ZERO_QUANTITY_ROWS_SQL),
    "report_shape": (jobs.report_shape, RS.REPORT_SHAPE_SQL),
    "raw_top_units": (jobs.raw_top_units, RS.RAW_TOP_UNITS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    job, sql = CASES[name]
    got = job(spark, base)
    cols, expected = duckdb_rows(base, sql)
    assert got.columns == cols
    assert normalized(got.collect()) == normalized(expected)
