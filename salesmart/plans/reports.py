"""Warehouse reports over the star schema.

Two definitions of a sale are used: *not cancelled* lines (status present and
not starting with 'cancelled' in any case; zero amounts and quantities kept)
and *effective* sales (not cancelled, positive amount and quantity).  Money
is summed as decimal(22,2) and rounded half away from zero.

Reports sum facts by their dimension keys first (``Star.sums``) and join the
dimensions to these sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.filters import is_effective, is_not_cancelled
from salesmart.plans.star import Star

CATEGORY_VIEW = "ventas_por_categoria"


def total(column: str):
    """Sum of a money column."""
    return F.sum(column).cast("decimal(22,2)")


def money_ratio(num, den, scale: int = 2, precision: int = 24):
    """Rounded num / den as decimal; null when den is 0."""
    return F.round(F.try_divide(num, F.when(den != 0, den)), scale).cast(f"decimal({precision},{scale})")


def monthly_sales_and_lines(star: Star) -> DataFrame:
    """Revenue and line count of not-cancelled sales per month, in date order."""
    sums = star.sums(calendar=True).filter(is_not_cancelled())
    return (sums.groupBy("mes").agg(total("amount").alias("total_ventas"), F.sum("lines").alias("cantidad_ordenes"))
            .orderBy("mes"))


def skus_above_history(star: Star) -> DataFrame:
    """SKUs whose mean line amount in the latest month beats their all-time mean.

    The latest month comes from the whole date dimension.  One pass over the
    lines sums amounts and counts per SKU for all time and for that month;
    means are compared exactly as ``sum_last * n_all > sum_all * n_last``.
    """
    latest = star.dim_tiempo.agg(F.date_format(F.max("date"), "yyyy-MM").alias("_latest"))
    sums = star.sums(product=[], calendar=True).filter(is_not_cancelled())
    in_last = F.col("mes") == F.col("_latest")
    per_sku = (sums.crossJoin(F.broadcast(latest))
               .groupBy("sku")
               .agg(total("amount").alias("sum_all"), F.sum("lines").alias("n_all"),
                    F.sum(F.when(in_last, F.col("amount"))).cast("decimal(22,2)").alias("sum_last"),
                    F.coalesce(F.sum(F.when(in_last, F.col("lines"))), F.lit(0)).alias("n_last")))
    beats = (F.col("sum_last").cast("decimal(38,2)") * F.col("n_all").cast("decimal(20,0)")
             > F.col("sum_all").cast("decimal(38,2)") * F.col("n_last").cast("decimal(20,0)"))
    return (per_sku.filter((F.col("n_last") > 0) & beats)
            .select("sku",
                    F.round(F.col("sum_last") / F.col("n_last"), 2).cast("decimal(16,2)").alias("promedio_ultimo_mes"),
                    F.round(F.col("sum_all") / F.col("n_all"), 2).cast("decimal(16,2)").alias("promedio_historico"))
            .orderBy(F.col("promedio_ultimo_mes").desc(), "sku"))


def category_sales(star: Star) -> DataFrame:
    """Revenue, units and revenue per unit by category over not-cancelled lines."""
    sums = star.sums(product=["category"]).filter(is_not_cancelled())
    agg = sums.groupBy("category").agg(total("amount").alias("amount_total"), F.sum("quantity").alias("qty_total"))
    return agg.select("category", "amount_total", "qty_total",
                      money_ratio(F.col("amount_total"), F.col("qty_total")).alias("ticket_promedio"))


def category_sales_view(star: Star, view: str = CATEGORY_VIEW) -> DataFrame:
    """Register (or replace) the category view and read it by revenue, highest first."""
    category_sales(star).createOrReplaceTempView(view)
    spark = star.fact_ventas.sparkSession
    return spark.table(view).orderBy(F.col("amount_total").desc(), "category")


def top_states_by_revenue(star: Star, n: int = 5) -> DataFrame:
    """Top states by not-cancelled revenue with their share of all states' revenue."""
    sums = star.sums(shipping=["status", "ship_state"]).filter(is_not_cancelled())
    per_state = sums.groupBy("ship_state").agg(total("amount").alias("revenue_total"))
    every = per_state.agg(total("revenue_total").alias("_total"))
    share = money_ratio(F.col("revenue_total") * 100, F.col("_total"))
    return (per_state.crossJoin(F.broadcast(every))
            .select("ship_state", "revenue_total",
                    share.alias("porcentaje_total"))
            .orderBy(F.col("revenue_total").desc(), "ship_state").limit(n))


def top_skus_by_revenue(star: Star, n: int = 10) -> DataFrame:
    """The SKUs with the highest effective revenue, with their category."""
    sums = star.sums(product=["category"], positive=True).filter(is_effective())
    return (sums.groupBy("sku", "category").agg(total("amount").alias("revenue_total"))
            .orderBy(F.col("revenue_total").desc(), "sku").limit(n))


def monthly_effective_revenue(star: Star) -> DataFrame:
    """Effective revenue per month, in date order."""
    sums = star.sums(calendar=True, positive=True).filter(is_effective())
    return (sums.groupBy("mes").agg(total("amount").alias("ventas_totales"))
            .orderBy("mes"))


def category_unit_ticket(star: Star) -> DataFrame:
    """Revenue per unit by category over effective sales (ratio of sums)."""
    sums = star.sums(product=["category"], positive=True).filter(is_effective())
    agg = sums.groupBy("category").agg(total("amount").alias("a"), F.sum("quantity").alias("q"))
    return (agg.select("category", money_ratio(F.col("a"), F.col("q")).alias("ticket_promedio"))
            .orderBy(F.col("ticket_promedio").desc(), "category"))


def service_level_revenue(star: Star) -> DataFrame:
    """Effective revenue per shipping service level, reported as the sales channel."""
    sums = star.sums(shipping=["status", "ship_service_level"], positive=True).filter(is_effective())
    return (sums.groupBy(F.col("ship_service_level").alias("canal_venta"))
            .agg(total("amount").alias("revenue_total"))
            .orderBy(F.col("revenue_total").desc(), "canal_venta"))


def revenue_by_customer_segment(star: Star) -> DataFrame:
    """Monthly not-cancelled revenue and lines per customer segment."""
    sums = star.sums(calendar=True, customer=["customer_nk"]).filter(is_not_cancelled())
    return (sums.groupBy("mes", "customer_nk")
            .agg(total("amount").alias("revenue"), F.sum("lines").alias("lines"))
            .orderBy("mes", "customer_nk"))


def ticket_by_sales_channel(star: Star) -> DataFrame:
    """Effective revenue, units and revenue per unit per sales channel."""
    sums = star.sums(shipping=["status", "sales_chanel"], positive=True).filter(is_effective())
    agg = sums.groupBy("sales_chanel").agg(total("amount").alias("revenue"), F.sum("quantity").alias("units"))
    return agg.select("sales_chanel", "revenue", "units",
                      money_ratio(F.col("revenue"), F.col("units")).alias("ticket_promedio"))


def category_revenue_concentration(star: Star) -> DataFrame:
    """Categories by not-cancelled revenue with rank and cumulative share of the total.

    The window runs over one row per category (an aggregate), never over facts.
    """
    sums = star.sums(product=["category"]).filter(is_not_cancelled())
    per_cat = sums.groupBy("category").agg(total("amount").alias("revenue"))
    order = Window.orderBy(F.col("revenue").desc(), "category")
    running = F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    every = F.sum("revenue").over(Window.partitionBy())
    return (per_cat.select("category", "revenue",
                           F.row_number().over(order).cast("int").alias("rank"),
                           money_ratio((running * 100).cast("decimal(24,2)"), every.cast("decimal(22,2)")).alias("cum_share_pct"))
            .orderBy("rank"))


def monthly_state_revenue_share(star: Star) -> DataFrame:
    """Not-cancelled revenue of each shipping state per month and its share of the month."""
    sums = star.sums(shipping=["status", "ship_state"], calendar=True).filter(is_not_cancelled())
    states = sums.groupBy("mes", "ship_state").agg(total("amount").alias("revenue"))
    of_month = F.sum("revenue").over(Window.partitionBy("mes")).cast("decimal(22,2)")
    return states.select("mes", "ship_state", "revenue",
                         money_ratio((F.col("revenue") * 100).cast("decimal(24,2)"), of_month).alias("share_pct"))


def cancellation_rate_by_service_level(star: Star) -> DataFrame:
    """Lines, cancelled lines and their share per month and shipping service level."""
    sums = star.sums(shipping=["status", "ship_service_level"], calendar=True)
    cancelled = F.coalesce(F.sum(F.when(F.lower("status").startswith("cancelled"), F.col("lines"))), F.lit(0))
    return sums.groupBy("mes", "ship_service_level").agg(
        F.sum("lines").alias("lines"), cancelled.alias("cancelled"), (cancelled / F.sum("lines")).alias("rate"))


def monthly_order_value(star: Star) -> DataFrame:
    """Orders, whole and partial cancellations, revenue and revenue per order, by month of an order's first date."""
    lines = star.lines(calendar=True, fact=["order_id", "amount"]).filter("order_id is not null")
    cancelled = F.coalesce(F.lower("status").startswith("cancelled"), F.lit(False))
    orders = lines.groupBy("order_id").agg(
        F.min_by("mes", "date").alias("mes"), F.bool_and(cancelled).alias("whole"), F.bool_or(cancelled).alias("some"),
        F.sum(F.when(is_not_cancelled(), F.col("amount"))).alias("amount"))
    months = orders.groupBy("mes").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("whole").alias("cancelled_orders"),
        F.count_if(F.col("some") & ~F.col("whole")).alias("partly_cancelled_orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    return months.withColumn("revenue_per_order", money_ratio(F.col("revenue"), F.col("orders") - F.col("cancelled_orders")))


def restated_revenue(before: Star, after: Star, added: DataFrame) -> DataFrame:
    """Effective revenue per month and category before and after a load that appended the facts ``added``.

    ``restated_revenue`` is the change on facts that were there before: a
    load overwrites attributes, so their sales can move to another category
    or stop counting.
    """
    def both(table: str, *columns: str) -> DataFrame:
        """A dimension's rows before and after the load."""
        states = [getattr(star, table).select(*columns, F.lit(state).alias("loaded")) for star, state in ((before, False), (after, True))]
        return states[0].unionByName(states[1])

    # Every fact is shuffled once for both states; a load never changes the facts that were there before.
    facts = [rows.filter("amount > 0 and quantity > 0").select("id_envio", "sku", "date", "amount", F.lit(is_new).alias("new"))
             for rows, is_new in ((before.fact_ventas, False), (added, True))]
    shipping = both("dim_envio", "id_envio", "status").filter(is_not_cancelled()).drop("status")
    dates = both("dim_tiempo", "date", "year", "month").select(
        "date", "loaded", F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("mes"))
    sums = (facts[0].unionByName(facts[1]).join(shipping, "id_envio").filter("loaded or not new")
            .join(F.broadcast(dates), ["date", "loaded"])
            .groupBy("sku", "mes", "loaded", "new").agg(F.sum("amount").alias("amount")))
    sold = sums.join(both("dim_producto", "sku", "category"), ["sku", "loaded"])
    revenue = {"revenue_before": ~F.col("loaded"), "revenue_after": F.col("loaded"), "new_revenue": F.col("new")}
    return (sold.groupBy("mes", "category")
            .agg(*[F.sum(F.when(part, F.col("amount")).otherwise(0)).cast("decimal(22,2)").alias(name) for name, part in revenue.items()])
            .withColumn("restated_revenue", (
                F.col("revenue_after") - F.col("revenue_before") - F.col("new_revenue")).cast("decimal(22,2)")))


def revenue_change_causes(monthly: DataFrame) -> DataFrame:
    """Each month's change in revenue per category, split into the parts of units sold and of revenue per unit.

    ``monthly`` has revenue and units per month ('YYYY-MM') and category.  The
    units' part is what the change in units alone would have made at the old
    revenue per unit; a category new in a month owes all of its revenue to it.
    """
    month = F.to_date(F.concat("mes", F.lit("-01")))
    bounds = monthly.agg(F.min("mes").alias("_first"), F.max("mes").alias("_last"))
    now = monthly.select("mes", "category", "revenue", "units")
    # Every month is also the previous one of the month after it.
    before = monthly.select(F.date_format(F.add_months(month, 1), "yyyy-MM").alias("mes"), "category",
                            F.col("revenue").alias("prev_revenue"), F.col("units").alias("prev_units"))
    both = (now.unionByName(before, allowMissingColumns=True).groupBy("mes", "category")
            .agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("units", "prev_units")],
                 *[F.coalesce(F.max(c), F.lit(0)).cast("decimal(22,2)").alias(c) for c in ("revenue", "prev_revenue")]))
    inside = both.crossJoin(F.broadcast(bounds)).filter((F.col("mes") > F.col("_first")) & (F.col("mes") <= F.col("_last")))
    by_units = ((F.col("units") - F.col("prev_units")).cast("decimal(14,0)") * F.col("prev_revenue").cast("decimal(18,2)")
                / F.col("prev_units").cast("decimal(14,0)"))
    units_effect = F.when(F.col("prev_units") == 0, F.col("revenue")).otherwise(F.round(by_units, 2)).cast("decimal(22,2)")
    change = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(22,2)")
    return inside.select("mes", "category", "revenue", "prev_revenue", change.alias("change"), units_effect.alias("units_effect"),
                         (change - units_effect).cast("decimal(22,2)").alias("price_effect"))
