"""Column lists, star-schema layouts and constraint rules shared by the package."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 columns of a raw order-line report, as stored (lower snake case).
RAW_COLUMNS = [
    "index", "order_id", "order_date", "status", "fulfilment", "sales_channel",
    "ship_service_level", "style", "sku", "category", "size", "asin",
    "courier_status", "qty", "currency", "amount", "ship_city", "ship_state",
    "ship_postal_code", "ship_country", "promotion_ids", "b2b", "fulfilled_by",
    "unnamed_22",
]

# Headers of the report as the marketplace exports it, mapped to the stored
# names above.  One header ends in a space.
EXPORT_HEADERS = {
    "index": "index",
    "Order ID": "order_id",
    "Date": "order_date",
    "Status": "status",
    "Fulfilment": "fulfilment",
    "Sales Channel ": "sales_channel",
    "ship-service-level": "ship_service_level",
    "Style": "style",
    "SKU": "sku",
    "Category": "category",
    "Size": "size",
    "ASIN": "asin",
    "Courier Status": "courier_status",
    "Qty": "qty",
    "currency": "currency",
    "Amount": "amount",
    "ship-city": "ship_city",
    "ship-state": "ship_state",
    "ship-postal-code": "ship_postal_code",
    "ship-country": "ship_country",
    "promotion-ids": "promotion_ids",
    "B2B": "b2b",
    "fulfilled-by": "fulfilled_by",
    "Unnamed: 22": "unnamed_22",
}

# The 19 free-text columns that cleaning trims and nulls.
TEXT_COLUMNS = [
    "order_id", "status", "fulfilment", "sales_channel", "ship_service_level",
    "style", "sku", "category", "size", "asin", "courier_status", "currency",
    "ship_city", "ship_state", "ship_postal_code", "ship_country",
    "promotion_ids", "fulfilled_by", "unnamed_22",
]

# Missing-value tokens of a typed CSV reader (pandas' defaults): a field equal
# to one of these, untrimmed, is missing.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
]

# Values that text normalisation turns into null after trimming.
TEXT_NULL_TOKENS = ["", "nan", "None"]

# Labels written into missing descriptive fields after imputation.
UNKNOWN = "UNKNOWN"
FILL_LABELS = {
    "ship_city": UNKNOWN,
    "ship_state": UNKNOWN,
    "ship_postal_code": UNKNOWN,
    "ship_country": UNKNOWN,
    "courier_status": UNKNOWN,
    "fulfilled_by": UNKNOWN,
    "promotion_ids": "NO_PROMOTION",
    "unnamed_22": "NOT_INFORMED",
    "sales_channel": UNKNOWN,
    "ship_service_level": UNKNOWN,
    "fulfilment": UNKNOWN,
    "category": UNKNOWN,
    "size": UNKNOWN,
    "style": UNKNOWN,
    "asin": UNKNOWN,
    "sku": UNKNOWN,
}

# Fields joined into the shipping natural key, in order.
SHIPPING_KEY_FIELDS = [
    "status", "sales_channel", "ship_service_level", "ship_city", "ship_state",
    "ship_postal_code", "ship_country", "fulfilled_by",
]

# Fields that make two report lines the same order line.
LINE_KEY = ["order_id", "sku", "order_date", "qty", "amount"]

DEFAULT_CURRENCY = "INR"

MONEY = T.DecimalType(12, 2)

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_producto": T.StructType([
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("style", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("asin", T.StringType()),
    ]),
    "dim_cliente": T.StructType([
        T.StructField("cliente_id", T.StringType()),
        T.StructField("b2b", T.BooleanType()),
        T.StructField("customer_nk", T.StringType()),
    ]),
    "dim_envio": T.StructType([
        T.StructField("id_envio", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("fulfillment", T.StringType()),
        T.StructField("sales_chanel", T.StringType()),
        T.StructField("ship_service_level", T.StringType()),
        T.StructField("ship_city", T.StringType()),
        T.StructField("ship_state", T.StringType()),
        T.StructField("ship_postal_code", T.StringType()),
        T.StructField("ship_country", T.StringType()),
        T.StructField("shipping_nk", T.StringType()),
        T.StructField("courier_status", T.StringType()),
        T.StructField("fulfilled_by", T.StringType()),
    ]),
    "dim_tiempo": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("trimester", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
    ]),
    "fact_ventas": T.StructType([
        T.StructField("id_venta", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("cliente_id", T.StringType()),
        T.StructField("id_envio", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("amount", MONEY),
        T.StructField("ticket_promedio", MONEY),
        T.StructField("source_row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]),
}

STAR_TABLES = ["dim_producto", "dim_cliente", "dim_envio", "dim_tiempo", "fact_ventas"]

# Primary key, and natural key used for upserts, of each star table.
PRIMARY_KEYS = {
    "dim_producto": "sku",
    "dim_cliente": "cliente_id",
    "dim_envio": "id_envio",
    "dim_tiempo": "date",
    "fact_ventas": "id_venta",
}
UNIQUE_KEYS = {
    "dim_cliente": "customer_nk",
    "dim_envio": "shipping_nk",
    "fact_ventas": "source_row_id",
}
# (fact column, dimension table, dimension column)
FOREIGN_KEYS = [
    ("sku", "dim_producto", "sku"),
    ("cliente_id", "dim_cliente", "cliente_id"),
    ("id_envio", "dim_envio", "id_envio"),
    ("date", "dim_tiempo", "date"),
]
# Maximum text lengths, in characters, per column of the warehouse.
MAX_LENGTHS = {
    "dim_producto": {"sku": 80, "name": 255, "category": 120, "style": 120, "size": 40, "asin": 40},
    "dim_cliente": {"customer_nk": 30},
    "dim_envio": {
        "status": 120, "fulfillment": 80, "sales_chanel": 80, "ship_service_level": 80,
        "ship_city": 120, "ship_state": 120, "ship_postal_code": 20, "ship_country": 20,
        "shipping_nk": 500, "courier_status": 120, "fulfilled_by": 80,
    },
    "dim_tiempo": {"month_name": 20},
    "fact_ventas": {"sku": 80, "order_id": 40, "currency": 10},
}
# Money columns must stay below this absolute value (decimal(12,2)).
MONEY_LIMIT = 10 ** 10
MONEY_COLUMNS = {"fact_ventas": ["amount", "ticket_promedio"]}
