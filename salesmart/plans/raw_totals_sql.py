"""Reference SQL (DuckDB dialect) for the raw-text totals and counts, used to test them.

``order_report`` is the raw extract with every column as stored text.
"""

from salesmart.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _number(col: str) -> str:
    """SQL: the trimmed text as a finite double, else NULL."""
    t = f"trim({col}, '{_WS}')"
    v = f"CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


RAW_AMOUNT_TOTAL_SQL = f"""
SELECT CAST(SUM(TRY_CAST(trim(amount, '{_WS}') AS DECIMAL(38,10))) AS DOUBLE) AS total,
       CAST(COUNT(*) AS BIGINT) AS records
FROM order_report WHERE {_number('amount')} IS NOT NULL
"""

UNPARSEABLE_AMOUNT_COUNT_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE amount IS NOT NULL AND amount <> '' AND {_number('amount')} IS NULL) AS BIGINT)
         AS unparseable,
       CAST(COUNT(*) FILTER (WHERE amount IS NULL OR amount = '') AS BIGINT) AS missing
FROM order_report
"""

ZERO_QUANTITY_ROWS_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE {_number('qty')} = 0) AS BIGINT) AS zero_qty FROM order_report
"""

REPORT_SHAPE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS rows, 24 AS columns FROM order_report
"""

RAW_TOP_UNITS_SQL = """
WITH counted AS (
  SELECT sku, CAST(qty AS HUGEINT) AS q, row_number() OVER () AS pos
  FROM order_report
  WHERE sku IS NOT NULL AND sku <> '' AND regexp_full_match(qty, '[0-9]+'))
SELECT sku, CAST(SUM(q) AS BIGINT) AS units FROM counted
GROUP BY sku ORDER BY SUM(q) DESC, MIN(pos) LIMIT 5
"""
