"""Reference SQL (DuckDB dialect) for the star reports, used to test them.

Each constant states what one report returns, over views named like the
star tables.  Rounded ratios are computed on integer cents so that the
result does not depend on floating-point division:
``round_half_away(n / d) = sign * ((2*|n| + |d|) // (2*|d|))``.
"""

NOT_CANCELLED = "e.status IS NOT NULL AND lower(e.status) NOT LIKE 'cancelled%'"
EFFECTIVE = NOT_CANCELLED + " AND f.amount > 0 AND f.quantity > 0"


def _ratio(num_cents: str, den: str, precision: int = 24) -> str:
    """SQL for round_half_away(num_cents / den) / 100 as decimal; null when den is 0."""
    n, d = f"CAST({num_cents} AS HUGEINT)", f"CAST(NULLIF({den}, 0) AS HUGEINT)"
    return (f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) / 100.0 "
            f"AS DECIMAL({precision},2))")


MONTHLY_SALES_AND_LINES_SQL = f"""
SELECT printf('%04d-%02d', t.year, t.month) AS mes,
       CAST(SUM(f.amount) AS DECIMAL(22,2)) AS total_ventas,
       CAST(COUNT(*) AS BIGINT) AS cantidad_ordenes
FROM fact_ventas f JOIN dim_tiempo t ON f.date = t.date JOIN dim_envio e ON f.id_envio = e.id_envio
WHERE {NOT_CANCELLED}
GROUP BY 1 ORDER BY 1
"""

MONTHLY_EFFECTIVE_REVENUE_SQL = f"""
SELECT printf('%04d-%02d', t.year, t.month) AS mes, CAST(SUM(f.amount) AS DECIMAL(22,2)) AS ventas_totales
FROM fact_ventas f JOIN dim_tiempo t ON f.date = t.date JOIN dim_envio e ON f.id_envio = e.id_envio
WHERE {EFFECTIVE}
GROUP BY 1 ORDER BY 1
"""

TOP_STATES_BY_REVENUE_SQL = f"""
WITH s AS (
  SELECT e.ship_state, SUM(f.amount) AS revenue_total
  FROM fact_ventas f JOIN dim_envio e ON f.id_envio = e.id_envio
  WHERE {NOT_CANCELLED} GROUP BY 1),
t AS (SELECT SUM(revenue_total) AS total FROM s)
SELECT ship_state, CAST(revenue_total AS DECIMAL(22,2)) AS revenue_total,
       {_ratio('revenue_total * 1000000', 'total * 100')} AS porcentaje_total
FROM s, t ORDER BY revenue_total DESC, ship_state LIMIT 5
"""

TOP_SKUS_BY_REVENUE_SQL = f"""
SELECT p.sku, p.category, CAST(SUM(f.amount) AS DECIMAL(22,2)) AS revenue_total
FROM fact_ventas f JOIN dim_producto p ON f.sku = p.sku JOIN dim_envio e ON f.id_envio = e.id_envio
WHERE {EFFECTIVE}
GROUP BY 1, 2 ORDER BY revenue_total DESC, p.sku LIMIT 10
"""

CATEGORY_SALES_SQL = f"""
SELECT p.category, CAST(SUM(f.amount) AS DECIMAL(22,2)) AS amount_total,
       CAST(SUM(f.quantity) AS BIGINT) AS qty_total,
       {_ratio('SUM(f.amount) * 100', 'SUM(f.quantity)')} AS ticket_promedio
FROM fact_ventas f JOIN dim_producto p ON f.sku = p.sku JOIN dim_envio e ON f.id_envio = e.id_envio
WHERE {NOT_CANCELLED}
GROUP BY 1 ORDER BY amount_total DESC, p.category
"""

CATEGORY_UNIT_TICKET_SQL = f"""
SELECT p.category, {_ratio('SUM(f.amount) * 100', 'SUM(f.quantity)')} AS ticket_promedio
FROM fact_ventas f JOIN dim_producto p ON f.sku = p.sku JOIN dim_envio e ON f.id_envio = e.id_envio
WHERE {EFFECTIVE}
GROUP BY 1 ORDER BY ticket_promedio DESC, p.category
"""

SERVICE_LEVEL_REVENUE_SQL = f"""
SELECT e.ship_service_level AS canal_venta, CAST(SUM(f.amount) AS DECIMAL(22,2)) AS revenue_total
FROM fact_ventas f JOIN dim_envio e ON f.id_envio = e.id_envio
WHERE {EFFECTIVE}
GROUP BY 1 ORDER BY revenue_total DESC, canal_venta
"""

SKUS_ABOVE_HISTORY_SQL = f"""
WITH latest AS (SELECT max(date_trunc('month', date)) AS m FROM dim_tiempo),
lines AS (
  SELECT f.sku, f.amount, date_trunc('month', f.date) = latest.m AS in_last
  FROM fact_ventas f JOIN dim_producto p ON f.sku = p.sku JOIN dim_envio e ON f.id_envio = e.id_envio
       JOIN dim_tiempo t ON f.date = t.date, latest
  WHERE {NOT_CANCELLED}),
per AS (
  SELECT sku, SUM(amount) AS sum_all, COUNT(*) AS n_all,
         SUM(CASE WHEN in_last THEN amount END) AS sum_last, COUNT(*) FILTER (WHERE in_last) AS n_last
  FROM lines GROUP BY sku)
SELECT sku, {_ratio('sum_last * 100', 'n_last', 16)} AS promedio_ultimo_mes,
       {_ratio('sum_all * 100', 'n_all', 16)} AS promedio_historico
FROM per
WHERE n_last > 0 AND CAST(sum_last * 100 AS HUGEINT) * n_all > CAST(sum_all * 100 AS HUGEINT) * n_last
ORDER BY promedio_ultimo_mes DESC, sku
"""

NOT_CANCELLED_LINES_SQL = f"""
SELECT f.id_venta, e.status FROM fact_ventas f JOIN dim_envio e ON f.id_envio = e.id_envio
WHERE {NOT_CANCELLED}
"""

EFFECTIVE_SALES_LINES_SQL = f"""
SELECT f.id_venta, f.amount, f.quantity FROM fact_ventas f JOIN dim_envio e ON f.id_envio = e.id_envio
WHERE {EFFECTIVE}
"""

REVENUE_BY_CUSTOMER_SEGMENT_SQL = f"""
SELECT printf('%04d-%02d', t.year, t.month) AS mes, c.customer_nk,
       CAST(SUM(f.amount) AS DECIMAL(22,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM fact_ventas f JOIN dim_cliente c ON f.cliente_id = c.cliente_id
     JOIN dim_envio e ON f.id_envio = e.id_envio JOIN dim_tiempo t ON f.date = t.date
WHERE {NOT_CANCELLED}
GROUP BY 1, 2 ORDER BY 1, 2
"""

TICKET_BY_SALES_CHANNEL_SQL = f"""
SELECT e.sales_chanel, CAST(SUM(f.amount) AS DECIMAL(22,2)) AS revenue, CAST(SUM(f.quantity) AS BIGINT) AS units,
       {_ratio('SUM(f.amount) * 100', 'SUM(f.quantity)')} AS ticket_promedio
FROM fact_ventas f JOIN dim_envio e ON f.id_envio = e.id_envio
WHERE {EFFECTIVE}
GROUP BY 1 ORDER BY 1
"""

PEAK_REVENUE_MONTH_SQL = f"""
SELECT printf('%04d-%02d', t.year, t.month) AS mes, CAST(SUM(f.amount) AS DECIMAL(22,2)) AS revenue
FROM fact_ventas f JOIN dim_tiempo t ON f.date = t.date JOIN dim_envio e ON f.id_envio = e.id_envio
WHERE {EFFECTIVE}
GROUP BY 1 ORDER BY revenue DESC, mes LIMIT 1
"""

REVENUE_CUBE_MONTH_CATEGORY_SQL = f"""
SELECT printf('%04d-%02d', t.year, t.month) AS mes, p.category,
       CAST(GROUPING(printf('%04d-%02d', t.year, t.month), p.category) AS INTEGER) AS level,
       CAST(SUM(f.amount) AS DECIMAL(22,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM fact_ventas f JOIN dim_tiempo t ON f.date = t.date JOIN dim_envio e ON f.id_envio = e.id_envio
     JOIN dim_producto p ON f.sku = p.sku
WHERE {EFFECTIVE}
GROUP BY CUBE (printf('%04d-%02d', t.year, t.month), p.category)
ORDER BY level, mes, category
"""

LEADING_CATEGORY_BY_MONTH_SQL = f"""
WITH per AS (
  SELECT printf('%04d-%02d', t.year, t.month) AS mes, p.category, SUM(f.amount) AS revenue
  FROM fact_ventas f JOIN dim_tiempo t ON f.date = t.date JOIN dim_envio e ON f.id_envio = e.id_envio
       JOIN dim_producto p ON f.sku = p.sku
  WHERE {EFFECTIVE} GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mes ORDER BY revenue DESC, category) AS r,
         SUM(revenue) OVER (PARTITION BY mes) AS month_total FROM per)
SELECT mes, category, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       {_ratio('revenue * 1000000', 'month_total * 100')} AS share_pct
FROM ranked WHERE r = 1 ORDER BY mes
"""

STAR_TABLE_COUNTS_SQL = """
SELECT 'dim_producto' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM dim_producto
UNION ALL SELECT 'dim_cliente', CAST(COUNT(*) AS BIGINT) FROM dim_cliente
UNION ALL SELECT 'dim_envio', CAST(COUNT(*) AS BIGINT) FROM dim_envio
UNION ALL SELECT 'dim_tiempo', CAST(COUNT(*) AS BIGINT) FROM dim_tiempo
UNION ALL SELECT 'fact_ventas', CAST(COUNT(*) AS BIGINT) FROM fact_ventas
"""
