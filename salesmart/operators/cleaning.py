"""Cleaning of raw report lines into the typed, deduplicated, imputed clean table.

The steps run in a fixed order, because later steps depend on earlier ones:

1. trim the 19 text columns and null the '', 'nan' and 'None' tokens;
2. parse row id, quantity and amount; repair postal codes; parse dates and
   the B2B flag;
3. keep the first line (file order) of every group of equal parsed
   (order_id, sku, order_date, qty, amount);
4. fill missing amounts: zero for cancelled or zero-quantity lines, else the
   SKU median, else the category median, else zero; round every amount;
5. fill missing currencies with the batch mode;
6. write fixed labels into missing descriptive fields;
7. add calendar fields, unit price and the customer and shipping keys.

Deduplication, medians and the mode see only the batch being cleaned.  Several
batches can be cleaned at once, each by itself: ``within`` names the columns
that tell them apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import calendar_columns, date_from_parts, mdy_parts
from salesmart.functions.numbers import finite, number_text, round_half_even
from salesmart.functions.text import normalize_text, strip_space
from salesmart.operators.quantiles import exact_percentiles
from salesmart.schemas import (
    DEFAULT_CURRENCY, FILL_LABELS, LINE_KEY, MONEY, SHIPPING_KEY_FIELDS,
    TEXT_COLUMNS, TEXT_NULL_TOKENS, UNKNOWN,
)
from salesmart.sources.report import POSITION

# Columns of the clean table, in order.
CLEAN_COLUMNS = [
    "source_row_id", "order_id", "order_date", "status", "fulfilment", "sales_channel",
    "ship_service_level", "style", "sku", "category", "size", "asin", "courier_status",
    "qty", "currency", "amount", "ship_city", "ship_state", "ship_postal_code",
    "ship_country", "promotion_ids", "b2b", "fulfilled_by", "unnamed_22",
    "day", "month", "month_name", "quarter", "year", "week_of_year",
    "ticket_promedio", "customer_nk", "shipping_nk",
]

# What deduplication, imputation and the derived columns are made from.
NEEDED_FOR_CLEANING = [*LINE_KEY, "source_row_id", "category", "currency", "b2b", *SHIPPING_KEY_FIELDS]

# Internal columns carried beside the clean ones.
RAW_DATE = "_raw_date"          # order_date text after trimming
AMOUNT_SOURCE = "amount_source"  # how the final amount was obtained


def normalize_text_columns(df: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim the text columns and turn '', 'nan' and 'None' into null; case is kept."""
    return df.withColumns({c: normalize_text(c) for c in columns if c in df.columns})


def repair_postal_code(col: Column | str) -> Column:
    """Remove one trailing '.0' from a postal code; leading zeros stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\.0$", "")


def parse_b2b(col: Column | str) -> Column:
    """True only when the untrimmed text is 'true' in any letter case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c) == F.lit("true"), F.lit(False))


def customer_key(b2b: Column | str) -> Column:
    c = F.col(b2b) if isinstance(b2b, str) else b2b
    return F.when(c, F.lit("B2B")).otherwise(F.lit("B2C"))


def type_report(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Normalise text and parse every typed field of raw report lines.

    Output: the 24 report fields under their clean names and types, plus the
    trimmed date text and the file position.  Parsing runs in stages of
    plain projections so that each trim, regex and cast is evaluated once
    per value; Spark keeps the stages apart because later ones reuse the
    earlier results.
    """
    trimmed = raw.select(
        *[strip_space(c).alias(c) for c in TEXT_COLUMNS],
        number_text("index").alias("_n_index"),
        number_text("qty").alias("_n_qty"),
        number_text("amount").alias("_n_amount"),
        mdy_parts("order_date").alias("_date_parts"),
        parse_b2b("b2b").alias("b2b"),
        strip_space("order_date").alias(RAW_DATE),
        POSITION, *within,
    )
    cast = trimmed.select(
        *[F.when(~F.col(c).isin(TEXT_NULL_TOKENS), F.col(c)).alias(c) for c in TEXT_COLUMNS],
        *[F.col(f"_n_{c}").try_cast("double").alias(f"_d_{c}") for c in ("index", "qty", "amount")],
        date_from_parts("_date_parts").alias("order_date"),
        "b2b", RAW_DATE, POSITION, *within,
    )
    fin = cast.select(
        *TEXT_COLUMNS, "order_date", "b2b", RAW_DATE, POSITION, *within,
        *[finite(f"_d_{c}").alias(f"_f_{c}") for c in ("index", "qty", "amount")],
    )
    return fin.select(
        F.when(F.col("_f_index") == F.floor("_f_index"), F.col("_f_index").try_cast("long")).alias("source_row_id"),
        "order_id", "order_date", "status", "fulfilment", "sales_channel", "ship_service_level",
        "style", "sku", "category", "size", "asin", "courier_status",
        F.coalesce(F.col("_f_qty").try_cast("long"), F.lit(0).cast("long")).alias("qty"),
        "currency",
        F.col("_f_amount").alias("amount"),
        "ship_city", "ship_state",
        repair_postal_code("ship_postal_code").alias("ship_postal_code"),
        "ship_country", "promotion_ids", "b2b", "fulfilled_by", "unnamed_22",
        RAW_DATE, POSITION, *within,
    )


def keep_first(df: DataFrame, keys: list[str], order: str = POSITION) -> DataFrame:
    """Keep the first row in ``order`` of each group of equal ``keys`` (nulls equal).

    One aggregation with map-side partial aggregation: a group, however
    large, is reduced inside every map task before the shuffle, so no task
    ever holds a whole group.
    """
    others = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*others), F.col(order)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, "_first.*").select(*df.columns)


def keep_last(df: DataFrame, keys: list[str], order: str = POSITION) -> DataFrame:
    """Keep the last row in ``order`` of each group of equal ``keys``."""
    others = [c for c in df.columns if c not in keys]
    last = F.max_by(F.struct(*others), F.col(order)).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, "_last.*").select(*df.columns)


def split_repeated(rows: DataFrame, keys: Sequence[str], others: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows whose key surely stands only once, also counting the keys in ``others``, and the remaining rows.

    Only a hash per row is shuffled.  The hashes that repeat are marked in a
    table of bits, at most 2^20 numbers of 64 bits however large the input,
    which is broadcast.  Two hashes may share a bit, so the remaining rows can
    hold some whose key stands once.  ``rows`` is read three times and should
    be a written table.
    """
    key_hash = F.xxhash64(*keys).alias("_hash")
    hashes = rows.select(key_hash)
    if others is not None:
        alike = others.select(*[F.col(c).cast(rows.schema[c].dataType).alias(c) for c in keys])
        hashes = hashes.unionAll(alike.select(key_hash))
    word, bit = F.shiftrightunsigned("_hash", 44).alias("_word"), F.col("_hash").bitwiseAND(63).cast("int").alias("_bit")
    repeated = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(word, bit)
    marks = repeated.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    marked = (rows.select("*", key_hash).select("*", word, bit).join(F.broadcast(marks), "_word", "left")
              .withColumn("_repeated", F.coalesce(F.getbit("_marks", "_bit") == 1, F.lit(False))))
    return tuple(marked.filter(F.col("_repeated") == flag).select(*rows.columns) for flag in (False, True))


def dedupe_written_lines(typed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """As :func:`dedupe_lines`, for a written table: whole lines are shuffled only where their key may repeat."""
    once, others = split_repeated(typed, [*within, *LINE_KEY])
    return once.unionByName(dedupe_lines(others, within))


def dedupe_lines(typed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the first line in file order of each equal (order_id, sku, order_date, qty, amount)."""
    return keep_first(typed, [*within, *LINE_KEY])


def cancel_or_zero(status: Column, qty: Column) -> Column:
    """Status contains 'cancel' in any case, or quantity is 0."""
    return F.coalesce(F.lower(status).contains("cancel"), F.lit(False)) | (qty == 0)


def group_medians(lines: DataFrame, value: str, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Exact median of the known ``value`` per non-null ``key``."""
    return exact_percentiles(lines, [*within, key], value, {f"_median_{key}": 0.5})


def impute_amounts(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Fill and round line amounts; adds ``amount_source``.

    Missing amounts of cancelled or zero-quantity lines become 0.  Remaining
    gaps take the median of the line's SKU, else of its category (both over
    known amounts after the zero rule; null SKUs and categories form no
    group), else 0.  Every amount is then rounded half to even on its double
    value and stored as decimal(12,2); one that does not fit becomes null.

    Only the lines that still miss an amount are joined to the medians; the
    median tables have one row per SKU or category and Spark's adaptive
    execution broadcasts them when their measured size allows.
    """
    zero_rule = F.col("amount").isNull() & cancel_or_zero(F.col("status"), F.col("qty"))
    step1 = lines.withColumns({
        AMOUNT_SOURCE: F.when(zero_rule, F.lit("zero_rule"))
        .when(F.col("amount").isNotNull(), F.lit("given")),
        "amount": F.when(zero_rule, F.lit(0.0)).otherwise(F.col("amount")),
    })
    sku_medians = group_medians(step1, "amount", "sku", within)
    category_medians = group_medians(step1, "amount", "category", within)

    known = step1.filter(F.col("amount").isNotNull())
    gaps = (step1.filter(F.col("amount").isNull())
            .join(sku_medians, [*within, "sku"], "left")
            .join(category_medians, [*within, "category"], "left")
            .withColumns({
                AMOUNT_SOURCE: F.when(F.col("_median_sku").isNotNull(), F.lit("sku_median"))
                .when(F.col("_median_category").isNotNull(), F.lit("category_median"))
                .otherwise(F.lit("default")),
                "amount": F.coalesce("_median_sku", "_median_category", F.lit(0.0)),
            })
            .drop("_median_sku", "_median_category"))
    filled = known.unionByName(gaps.select(*known.columns))
    return filled.withColumn("amount", round_half_even(F.col("amount")).try_cast(MONEY))


def currency_mode(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The most frequent non-null currency of each batch (smallest on a tie), else the default."""
    mode = F.coalesce(F.mode("currency", deterministic=True), F.lit(DEFAULT_CURRENCY))
    return lines.groupBy(*within).agg(mode.alias("_fill_currency"))


def impute_currency(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Fill missing currencies with the batch mode; the one-row mode of a single batch is broadcast."""
    modes = currency_mode(lines, within)
    filled = lines.join(modes, list(within)) if within else lines.crossJoin(F.broadcast(modes))
    return filled.withColumn("currency", F.coalesce("currency", "_fill_currency")).drop("_fill_currency")


def fill_labels(lines: DataFrame) -> DataFrame:
    """'UNKNOWN', 'NO_PROMOTION' or 'NOT_INFORMED' in missing descriptive fields."""
    return lines.fillna({c: v for c, v in FILL_LABELS.items() if c in lines.columns})


def unit_price(amount: Column, qty: Column) -> Column:
    """Amount over quantity rounded half to even, as decimal(12,2); null unless qty > 0."""
    return F.when(qty > 0, round_half_even(amount.cast("double") / qty)).cast(MONEY)


def shipping_key(*cols: str) -> Column:
    """Fields joined by '|', a null written 'UNKNOWN'."""
    fields = cols or tuple(SHIPPING_KEY_FIELDS)
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in fields])


def add_derived(lines: DataFrame) -> DataFrame:
    """Calendar fields, unit price and the customer and shipping keys."""
    derived = calendar_columns("order_date")
    derived["ticket_promedio"] = unit_price(F.col("amount"), F.col("qty"))
    derived["customer_nk"] = customer_key("b2b")
    derived["shipping_nk"] = shipping_key()
    return lines.withColumns(derived)


@dataclass
class CleanResult:
    """Clean lines (33 columns plus internal ones) and the one-row cleaning report."""

    lines: DataFrame
    report: DataFrame

    def table(self) -> DataFrame:
        """The 33-column clean table."""
        return self.lines.select(*CLEAN_COLUMNS)


def clean_lines(raw: DataFrame, cut_lineage: bool = True, within: Sequence[str] = (),
                columns: Sequence[str] | None = None) -> DataFrame:
    """Raw report lines to clean lines; keeps ``_pos``, ``_raw_date`` and ``amount_source``.

    The deduplicated lines feed five consumers (known amounts, gaps, two
    median tables and the currency mode).  With ``cut_lineage`` the parsed and
    the deduplicated lines are each written once to the session's scratch
    folder (``spark.checkpoint.dir``) and read back, so parsing and the
    deduplication run once, and a lost executor re-reads these tables instead
    of re-running them.

    ``columns`` names the descriptive columns that the caller needs; others
    are left out before anything is shuffled.
    """
    typed = type_report(raw, within)
    if columns is not None:
        typed = typed.select(*dict.fromkeys([*within, *NEEDED_FOR_CLEANING, *columns, POSITION]))
    if cut_lineage:
        from salesmart.session import materialize
        deduped = materialize(dedupe_written_lines(materialize(typed, "parsed_lines"), within), "deduplicated_lines")
    else:
        deduped = dedupe_lines(typed, within)
    imputed = impute_currency(impute_amounts(deduped, within), within)
    return add_derived(fill_labels(imputed))


def cleaning_report(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """One row of cleaning counters from the raw lines and the clean lines.

    All counters of the clean side come from one aggregate over the final
    lines: a line whose ``amount_source`` is not 'given' had no parseable
    amount before imputation.
    """
    inputs = raw.agg(F.count(F.lit(1)).alias("input_rows"))
    kept = lines.agg(
        F.count(F.lit(1)).alias("rows_after_cleaning"),
        F.count_if(F.col(AMOUNT_SOURCE) != F.lit("given")).alias("missing_amount_before"),
        F.count_if(F.col("amount").isNull()).alias("missing_amount_after"),
        F.count_if(F.col("ship_country").isNull()).alias("missing_shipping_country_after"),
        F.count_if(F.col("qty") == 0).alias("qty_zero_rows"),
        F.count_if(F.col("order_date").isNull()).alias("invalid_dates"),
    )
    return F.broadcast(inputs).crossJoin(kept).select(
        F.col("input_rows").cast("long"),
        F.col("rows_after_cleaning").cast("long"),
        (F.col("input_rows") - F.col("rows_after_cleaning")).cast("long").alias("duplicate_rows_removed"),
        F.col("missing_amount_before").cast("long"),
        F.col("missing_amount_after").cast("long"),
        F.col("missing_shipping_country_after").cast("long"),
        F.col("qty_zero_rows").cast("long"),
        F.col("invalid_dates").cast("long"),
    )


def clean_sales(raw: DataFrame) -> CleanResult:
    """Clean a raw report: the clean lines and the cleaning report."""
    lines = clean_lines(raw)
    return CleanResult(lines=lines, report=cleaning_report(raw, lines))


def quality_counts(raw: DataFrame) -> DataFrame:
    """The cleaning report alone, from the columns that it needs and without imputing amounts.

    Every gap is filled by imputation, so only a given amount too large for
    the clean table can be missing afterwards.
    """
    columns = [*LINE_KEY, "ship_country", POSITION]
    lines = dedupe_lines(type_report(raw).select(*columns))
    given = F.col("amount").isNotNull()
    counted = fill_labels(lines).withColumns({
        AMOUNT_SOURCE: F.when(given, F.lit("given")).otherwise(F.lit("missing")),
        "amount": F.when(given, round_half_even(F.col("amount"))).otherwise(F.lit(0.0)).try_cast(MONEY)})
    return cleaning_report(raw, counted)
