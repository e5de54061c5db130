"""The star schema as DataFrames, and the fact-to-dimension joins every report shares."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Star:
    """The five star tables."""

    fact_ventas: DataFrame
    dim_producto: DataFrame
    dim_cliente: DataFrame
    dim_envio: DataFrame
    dim_tiempo: DataFrame

    @classmethod
    def of(cls, tables: dict[str, DataFrame]) -> "Star":
        return cls(**{k: tables[k] for k in
                      ("fact_ventas", "dim_producto", "dim_cliente", "dim_envio", "dim_tiempo")})

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_producto": self.dim_producto, "dim_cliente": self.dim_cliente,
                "dim_envio": self.dim_envio, "dim_tiempo": self.dim_tiempo,
                "fact_ventas": self.fact_ventas}

    def register_views(self) -> None:
        """Expose the five tables to ``spark.sql`` under their names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def lines(self, shipping: list[str] = ("status",), product: list[str] | None = None,
              calendar: bool = False, customer: list[str] | None = None,
              fact: list[str] = ("amount", "quantity")) -> DataFrame:
        """Facts inner-joined to the dimensions a report needs, with only the needed columns.

        ``product`` and ``customer`` name the columns to take from those
        dimensions (an empty list still joins them); None skips the join.
        Facts lacking a dimension row are left out, as an inner join does.
        The date dimension (one row per calendar day) and the customer
        dimension (one row per segment) are broadcast; the shipping and
        product dimensions grow with the data, so Spark's adaptive execution
        picks broadcast or a shuffle join (with skew splitting) from their
        measured size.
        """
        keys = self._keys(product, calendar, customer)
        df = self._dated(self.fact_ventas.select(*dict.fromkeys([*keys, *fact])), calendar)
        return self._described(df, shipping, product, customer)

    def sums(self, shipping: list[str] = ("status",), product: list[str] | None = None,
             calendar: bool = False, customer: list[str] | None = None, positive: bool = False) -> DataFrame:
        """As :meth:`lines`, but summed by dimension keys and month before the dimensions are joined.

        ``lines``, ``amount`` and ``quantity`` hold the sums, so that large
        dimensions meet partial sums instead of facts.  With ``positive``,
        only facts with a positive amount and quantity are summed.
        """
        keys = self._keys(product, calendar, customer)
        df = self.fact_ventas.select(*keys, "amount", "quantity")
        df = self._dated(df.filter("amount > 0 and quantity > 0") if positive else df, calendar)
        sums = df.groupBy(*[k for k in keys if k != "date"], *(["mes"] if calendar else [])).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"))
        return self._described(sums, shipping, product, customer)

    @staticmethod
    def _keys(product: list[str] | None, calendar: bool, customer: list[str] | None) -> list[str]:
        return ["id_envio", *(["sku"] if product is not None else []), *(["date"] if calendar else []),
                *(["cliente_id"] if customer is not None else [])]

    def _dated(self, df: DataFrame, calendar: bool) -> DataFrame:
        """Facts of known dates with their month ('YYYY-MM')."""
        if not calendar:
            return df
        df = df.join(F.broadcast(self.dim_tiempo.select("date", "year", "month")), "date")
        return df.withColumn("mes", F.format_string("%04d-%02d", F.col("year"), F.col("month")))

    def _described(self, df: DataFrame, shipping: list[str], product: list[str] | None,
                   customer: list[str] | None) -> DataFrame:
        df = df.join(self.dim_envio.select("id_envio", *shipping), "id_envio")
        if product is not None:
            df = df.join(self.dim_producto.select("sku", *product), "sku")
        if customer is not None:
            df = df.join(F.broadcast(self.dim_cliente.select("cliente_id", *customer)), "cliente_id")
        return df
