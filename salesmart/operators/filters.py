"""The three definitions of a sale, and the row checks of the quick raw totals.

* not cancelled: status present and not starting with 'cancelled' (any case);
  zero amounts and quantities stay;
* effective: not cancelled, with positive amount and quantity;
* analytical: status null or not containing 'cancel' anywhere, with positive
  amount and quantity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import is_number


def is_not_cancelled(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & ~F.lower(s).startswith("cancelled")


def is_effective(status: Column | str = "status", amount: str = "amount",
                 quantity: str = "quantity") -> Column:
    return is_not_cancelled(status) & (F.col(amount) > 0) & (F.col(quantity) > 0)


def is_analytical(status: Column | str = "status", amount: str = "amount", qty: str = "qty") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    no_cancel = F.coalesce(~F.lower(s).contains("cancel"), F.lit(True))
    return no_cancel & (F.col(amount) > 0) & (F.col(qty) > 0)


def not_cancelled(df: DataFrame, status: str = "status") -> DataFrame:
    return df.filter(is_not_cancelled(status))


def effective_sales(df: DataFrame, status: str = "status", amount: str = "amount",
                    quantity: str = "quantity") -> DataFrame:
    return df.filter(is_effective(status, amount, quantity))


def analytical_sales(clean: DataFrame) -> DataFrame:
    return clean.filter(is_analytical())


def amount_ok(amount: Column | str = "amount") -> Column:
    """Amount text is present and a finite ASCII decimal number (spaces allowed around it)."""
    return is_number(amount)


def units_ok(sku: Column | str = "sku", qty: Column | str = "qty") -> Column:
    """SKU text present and non-empty; quantity text only ASCII digits."""
    s = F.col(sku) if isinstance(sku, str) else sku
    q = F.col(qty) if isinstance(qty, str) else qty
    return F.coalesce((F.length(s) > 0) & q.rlike(r"^[0-9]+\z"), F.lit(False))


def valid_raw_rows(raw: DataFrame) -> DataFrame:
    """Flags of the quick raw totals for every stored row."""
    return raw.select("index", amount_ok().alias("amount_ok"), units_ok().alias("units_ok"))
