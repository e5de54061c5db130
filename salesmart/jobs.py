"""Ready-to-run jobs over a folder of tables (``<folder>/<table>.parquet``).

Each job takes a Spark session and the folder, reads the tables it needs and
returns a DataFrame; nothing is collected to the driver.  Jobs that read an
intermediate several times write it to the scratch folder first.  The folder
holds the raw extract ``order_report``, the landing feed ``report_feed`` and
the star tables ``fact_ventas``, ``dim_producto``, ``dim_cliente``,
``dim_envio`` and ``dim_tiempo``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import calendar_columns, parse_mdy_date
from salesmart.functions.numbers import parse_number, parse_quantity, parse_whole_number
from salesmart.functions.text import normalize_text
from salesmart.operators import cleaning as C
from salesmart.operators import dimensions as D
from salesmart.operators import facts as FX
from salesmart.operators import filters as FL
from salesmart.operators import profiling as P
from salesmart.operators.constraints import star_constraint_violations as _violations
from salesmart.plans import alerts as A
from salesmart.plans import raw_totals as RT
from salesmart.plans import reports as R
from salesmart.plans.promotions import promotion_revenue
from salesmart.plans.star import Star
from salesmart.schemas import LINE_KEY, SHIPPING_KEY_FIELDS, STAR_TABLES, TEXT_COLUMNS
from salesmart.sources.report import POSITION, sales_report_view
from salesmart.sources.tables import read_order_report, read_star, read_table, table_path


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_order_report(spark, folder)


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.of(read_star(spark, folder))


def _deduped(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Deduplicated lines; with ``columns``, only those and the line key are read and shuffled."""
    typed = C.type_report(_raw(spark, folder))
    return C.dedupe_lines(typed.select(*dict.fromkeys([*LINE_KEY, *columns, POSITION])) if columns else typed)


def _deduped_once(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Deduplicated lines written once to the scratch folder, for plans that read them several times."""
    from salesmart.session import materialize
    return materialize(_deduped(spark, folder, *columns), "deduplicated_lines")


def _labelled(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Deduplicated lines with labels for missing fields, for jobs that need no imputed amounts."""
    return C.fill_labels(_deduped(spark, folder, *columns))


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return D.product_dimension(_labelled(spark, folder, "category", "style", "size", "asin"))


def _shipping(spark: SparkSession, folder: str) -> DataFrame:
    lines = _labelled(spark, folder, *SHIPPING_KEY_FIELDS, "fulfilment", "courier_status")
    return D.shipping_dimension(lines.withColumn("shipping_nk", C.shipping_key()))


def _clean(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Clean lines; with ``columns``, without the other descriptive columns that cleaning does not need."""
    return C.clean_lines(_raw(spark, folder), columns=columns)


# ---- reading and parsing -------------------------------------------------

def read_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """The extract as a typed reader sees it: tokens nulled, two columns renamed."""
    return sales_report_view(_raw(spark, folder)).drop(POSITION)


def read_raw_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The extract's key fields exactly as stored."""
    return _raw(spark, folder).select("index", "order_id", "order_date", "status", "sku", "qty", "amount")


def normalize_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """Row index and the 19 trimmed, token-nulled text columns."""
    return C.normalize_text_columns(_raw(spark, folder)).select("index", *TEXT_COLUMNS)


def coerce_report_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Row id, quantity and amount parsed leniently from the report text."""
    return _raw(spark, folder).select(
        "index", parse_whole_number("index").alias("source_row_id"),
        parse_quantity("qty").alias("qty"), parse_number("amount").alias("amount"))


def repair_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes trimmed, token-nulled and stripped of one trailing '.0'."""
    raw = _raw(spark, folder)
    return raw.select("index", C.repair_postal_code(normalize_text("ship_postal_code")).alias("ship_postal_code"))


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order dates parsed as month-day-two-digit-year."""
    return _raw(spark, folder).select("index", parse_mdy_date("order_date").alias("order_date"))


def parse_b2b_flag(spark: SparkSession, folder: str) -> DataFrame:
    """B2B flag and customer segment key of every stored row."""
    raw = _raw(spark, folder)
    flag = C.parse_b2b("b2b")
    return raw.select("index", flag.alias("b2b"), C.customer_key(flag).alias("customer_nk"))


def valid_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flags of the quick raw totals for every stored row."""
    return FL.valid_raw_rows(_raw(spark, folder))


# ---- cleaning ------------------------------------------------------------

def dedupe_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """First line in file order of each equal parsed order line."""
    columns = ["source_row_id", "order_id", "sku", "order_date", "qty", "amount", "status"]
    return _deduped(spark, folder, *columns).select(*columns)


def impute_line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Final amount of each kept line and where it came from."""
    return C.impute_amounts(_deduped_once(spark, folder, "source_row_id", "category", "status")).select(
        "source_row_id", "sku", "category", "amount", C.AMOUNT_SOURCE)


def approx_amount_medians(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate SKU and category medians of known amounts (after the zero rule)."""
    lines = _deduped(spark, folder, "category", "status")
    zero = F.col("amount").isNull() & C.cancel_or_zero(F.col("status"), F.col("qty"))
    known = (lines.withColumn("amount", F.when(zero, F.lit(0.0)).otherwise(F.col("amount")))
             .filter(F.col("amount").isNotNull()))
    parts = []
    for level in ("sku", "category"):
        parts.append(known.filter(F.col(level).isNotNull()).groupBy(F.col(level).alias("group_key"))
                     .agg(F.count(F.lit(1)).cast("long").alias("n"),
                          F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("median_amount"))
                     .select(F.lit(level).alias("level"), "group_key", "n", "median_amount"))
    return parts[0].unionByName(parts[1])


def impute_currency_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Currency of each kept line, gaps filled with the batch mode."""
    return C.impute_currency(_deduped_once(spark, folder, "source_row_id", "currency")).select("source_row_id", "currency")


def fill_missing_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines with fixed labels in missing descriptive fields."""
    cols = ["source_row_id", "order_id", "status", "fulfilment", "sales_channel", "ship_service_level",
            "style", "sku", "category", "size", "asin", "courier_status", "ship_city", "ship_state",
            "ship_postal_code", "ship_country", "fulfilled_by", "promotion_ids", "unnamed_22"]
    return C.fill_labels(_deduped(spark, folder, *cols)).select(*cols)


def add_calendar_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of every distinct valid order date of the extract."""
    dates = (_raw(spark, folder).select(parse_mdy_date("order_date").alias("order_date"))
             .filter(F.col("order_date").isNotNull()).distinct())
    cal = calendar_columns("order_date")
    return dates.select("order_date", *[cal[k].alias(k) for k in
                                        ("day", "month", "month_name", "quarter", "year", "week_of_year")])


def line_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per unit of every clean line."""
    return _clean(spark, folder, []).select("source_row_id", "qty", "amount", "ticket_promedio")


def shipping_natural_key(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping natural key of every clean line."""
    lines = _labelled(spark, folder, "source_row_id", *SHIPPING_KEY_FIELDS)
    return lines.select("source_row_id", C.shipping_key().alias("shipping_nk"))


def analytical_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines fit for analysis (no 'cancel' in status, positive amount and quantity)."""
    return FL.analytical_sales(_clean(spark, folder, [])).select("source_row_id", "status", "qty", "amount")


def clean_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 33-column clean table."""
    return _clean(spark, folder, TEXT_COLUMNS).select(*C.CLEAN_COLUMNS)


def cleaning_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One-row cleaning report of the extract."""
    return C.quality_counts(_raw(spark, folder))


def quarantine_unloadable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines without a valid date or row id, with the reason."""
    return FX.quarantined_lines(_clean(spark, folder, [C.RAW_DATE]))


# ---- dimensions and facts ------------------------------------------------

def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _products(spark, folder)


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    lines = _deduped(spark, folder, "b2b").withColumn("customer_nk", C.customer_key("b2b"))
    return D.customer_dimension(lines).select("customer_nk", "b2b", "cliente_id")


def shipping_dimension(spark: SparkSession, folder: str) -> DataFrame:
    dim = _shipping(spark, folder)
    return dim.select("shipping_nk", "id_envio", *[c for c in dim.columns if c not in ("shipping_nk", "id_envio")])


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return D.date_dimension(_deduped(spark, folder, "order_date"))


def upsert_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after merging the extract's products."""
    current = read_table(spark, folder, "dim_producto")
    return D.upsert_product(current, _products(spark, folder))


def upsert_shipping_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The shipping dimension after merging the extract's shipping keys."""
    current = read_table(spark, folder, "dim_envio")
    merged = D.upsert_shipping(current, _shipping(spark, folder))
    return merged.select("shipping_nk", "id_envio", "status", "courier_status", "fulfillment", "sales_chanel",
                         "ship_service_level", "ship_city", "ship_state", "ship_postal_code", "ship_country",
                         "fulfilled_by")


def upserted_dimensions(star: Star, clean: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions after merging all clean lines of one batch, those that cannot become facts too."""
    return {
        "dim_producto": D.upsert_product(star.dim_producto, D.product_dimension(clean)),
        "dim_cliente": D.upsert_customer(star.dim_cliente, D.customer_dimension(clean)),
        "dim_envio": D.upsert_shipping(star.dim_envio, D.shipping_dimension(clean)),
        "dim_tiempo": D.upsert_date(star.dim_tiempo, D.date_dimension(clean)),
    }


def _clean_once(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines written once to the scratch folder, for jobs that read them several times."""
    from salesmart.session import materialize
    return materialize(_clean(spark, folder, []), "clean")


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    lines = FX.keyed_lines(FX.loadable_lines(_clean(spark, folder, [])))
    return FX.resolve_merged_keys(lines, star.dim_cliente, star.dim_envio)


def resolve_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable clean lines with their four dimension keys."""
    return _resolved(spark, folder).drop(POSITION)


def append_new_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after appending the extract's unseen lines."""
    from salesmart.session import materialize
    star = _star(spark, folder)
    lines = materialize(FX.keyed_lines(FX.loadable_lines(_clean(spark, folder, []))), "keyed_lines")
    fresh = FX.resolve_merged_keys(FX.unloaded_lines(star.fact_ventas, lines), star.dim_cliente, star.dim_envio)
    return star.fact_ventas.select(*FX.FACT_COLUMNS).unionByName(FX.with_sale_id(fresh))


def skipped_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable lines that the fact append skips, with the reason."""
    return FX.skipped_fact_lines(FX.loadable_lines(_clean_once(spark, folder)), read_table(spark, folder, "fact_ventas"))


def reconcile_facts_with_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded facts that no longer agree with the extract, field by field."""
    star = _star(spark, folder)
    return FX.outdated_facts(_clean(spark, folder, []), star.fact_ventas, star.dim_envio)


def promotion_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that each promotion accompanies, per category."""
    return promotion_revenue(FL.analytical_sales(_clean(spark, folder, ["promotion_ids"])))


# ---- profile -------------------------------------------------------------

def report_shape(spark: SparkSession, folder: str) -> DataFrame:
    return P.report_shape(_raw(spark, folder))


def report_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    return P.report_type_inference(_raw(spark, folder))


def null_share_by_column(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_share_by_column(_raw(spark, folder))


def repeated_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return P.repeated_order_ids(_raw(spark, folder))


def zero_quantity_rows(spark: SparkSession, folder: str) -> DataFrame:
    return P.zero_quantity_rows(_raw(spark, folder))


def invalid_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    return P.invalid_report_dates(_raw(spark, folder))


def data_quality_findings(spark: SparkSession, folder: str) -> DataFrame:
    return P.data_quality_findings(_raw(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.numeric_summary(_raw(spark, folder))


def approx_numeric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_numeric_quartiles(_raw(spark, folder))


def quartiles_from_file_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quartiles of the landing feed from the stored profiles of its files."""
    from salesmart.operators.file_profiles import monthly_quartiles, store_file_profiles
    from salesmart.session import new_scratch_path
    return monthly_quartiles(store_file_profiles(read_table(spark, folder, "report_feed"), new_scratch_path(spark, "profiles")))


def profile_raw_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_raw_report(_raw(spark, folder))


# ---- raw quick totals ----------------------------------------------------

def raw_amount_total(spark: SparkSession, folder: str) -> DataFrame:
    return RT.raw_amount_total(_raw(spark, folder))


def raw_top_units(spark: SparkSession, folder: str) -> DataFrame:
    return RT.raw_top_units(_raw(spark, folder))


def unparseable_amount_count(spark: SparkSession, folder: str) -> DataFrame:
    return RT.unparseable_amount_count(_raw(spark, folder))


def raw_report_quick_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Amount total and top SKUs by units, after exporting four columns; the export's lines are counted too."""
    return RT.raw_report_quick_stats(_raw(spark, folder), export_order_columns(spark, folder))


def export_order_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Order number, SKU, amount and quantity of every line, exported as CSV and read back."""
    from salesmart.session import new_scratch_path
    path = new_scratch_path(spark, "export")
    RT.export_columns(_raw(spark, folder), path)
    return RT.read_export(spark, path)


# ---- star reports --------------------------------------------------------

def not_cancelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return (star.fact_ventas.select("id_venta", "id_envio")
            .join(star.dim_envio.select("id_envio", "status"), "id_envio")
            .filter(FL.is_not_cancelled()).select("id_venta", "status"))


def effective_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return (star.fact_ventas.select("id_venta", "id_envio", "amount", "quantity")
            .join(star.dim_envio.select("id_envio", "status"), "id_envio")
            .filter(FL.is_effective()).select("id_venta", "amount", "quantity"))


def monthly_sales_and_lines(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_sales_and_lines(_star(spark, folder))


def skus_above_history(spark: SparkSession, folder: str) -> DataFrame:
    return R.skus_above_history(_star(spark, folder))


def category_sales_view(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_sales_view(_star(spark, folder))


def top_states_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_states_by_revenue(_star(spark, folder))


def top_skus_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_skus_by_revenue(_star(spark, folder))


def monthly_effective_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_effective_revenue(_star(spark, folder))


def category_unit_ticket(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_unit_ticket(_star(spark, folder))


def service_level_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.service_level_revenue(_star(spark, folder))


def revenue_by_customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_customer_segment(_star(spark, folder))


def ticket_by_sales_channel(spark: SparkSession, folder: str) -> DataFrame:
    return R.ticket_by_sales_channel(_star(spark, folder))


def category_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_revenue_concentration(_star(spark, folder))


def monthly_state_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_state_revenue_share(_star(spark, folder))


def cancellation_rate_by_service_level(spark: SparkSession, folder: str) -> DataFrame:
    return R.cancellation_rate_by_service_level(_star(spark, folder))


def monthly_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_order_value(_star(spark, folder))


def revenue_cube_month_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.revenue_cube_month_category(_star(spark, folder))


def leading_category_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.leading_category_by_month(_star(spark, folder))


def peak_revenue_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.peak_revenue_month(_star(spark, folder))


def monthly_revenue_drop_alert(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_revenue_drop_alert(_star(spark, folder))


def leading_category_slowdown(spark: SparkSession, folder: str) -> DataFrame:
    return A.leading_category_slowdown(_star(spark, folder))


def cancellation_spike_alert(spark: SparkSession, folder: str) -> DataFrame:
    return A.cancellation_spike_alert(_star(spark, folder))


def ticket_below_history_alert(spark: SparkSession, folder: str) -> DataFrame:
    return A.ticket_below_history_alert(_star(spark, folder))


def monthly_revenue_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_change_causes(A.monthly_category_sales(_star(spark, folder)))


def star_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows of each star table."""
    return table_counts(read_star(spark, folder))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [tables[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"))
             for name in STAR_TABLES]
    return reduce(DataFrame.unionByName, parts)


def star_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(read_star(spark, folder))


def _long_form(name: str, df: DataFrame) -> DataFrame:
    """A report as (report, row as JSON) so several reports share one schema."""
    return df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))


def star_sql_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The four warehouse reports, the category view created before the report that reads it."""
    star = _star(spark, folder)
    star.register_views()
    view = R.category_sales_view(star)
    parts = [_long_form("ventas_mensuales", R.monthly_sales_and_lines(star)),
             _long_form("skus_sobre_promedio", R.skus_above_history(star)),
             _long_form(R.CATEGORY_VIEW, view),
             _long_form("top_estados", R.top_states_by_revenue(star))]
    return reduce(DataFrame.unionByName, parts)


def effective_sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The four reports on effective sales in one long table."""
    star = _star(spark, folder)
    parts = [_long_form("top_skus", R.top_skus_by_revenue(star)),
             _long_form("ventas_mensuales", R.monthly_effective_revenue(star)),
             _long_form("ticket_categoria", R.category_unit_ticket(star)),
             _long_form("canal_venta", R.service_level_revenue(star))]
    return reduce(DataFrame.unionByName, parts)


def feed_latest_line_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """Latest status and courier status of each report row id, from the extract and the feed."""
    from salesmart.streaming.feed import latest_line_per_row
    from salesmart.sources.report import read_report
    return latest_line_per_row(_raw(spark, folder), read_report(spark, table_path(folder, "report_feed")))
