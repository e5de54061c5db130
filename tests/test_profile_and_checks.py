"""Profile, reader and constraint checks on small reports whose results were worked out by hand."""

import csv

import pytest
from salesmart.schemas import RAW_COLUMNS
from salesmart.sources.report import MissingColumnsError, read_report, read_sales_report


def test_csv_reports_keep_text_and_name_missing_columns(spark, tmp_path):
    def write(name, columns):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([columns, [' a "b", c ' if c == "sku" else "NA" for c in columns]])
        return str(tmp_path / name)

    whole = write("whole.csv", RAW_COLUMNS)
    line = read_report(spark, whole, "csv").first()
    assert (line.sku, line.status) == (' a "b", c ', "NA")
    assert read_sales_report(spark, whole, "csv").first().status is None
    with pytest.raises(MissingColumnsError) as error:
        read_report(spark, write("part.csv", [c for c in RAW_COLUMNS if c not in ("sku", "qty")]), "csv")
    assert "sku" in str(error.value) and "qty" in str(error.value)
