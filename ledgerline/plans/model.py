"""The sales model: raw order rows split into an order-line fact and two dimensions.

* ``order_lines`` – one row per distinct line: the ten line fields with dates
  parsed and money rounded to cents.  Re-delivered records and copies under
  another record number collapse into one line.  ``sale_region`` is the
  line's own ship-to region (smallest non-NULL region of the rows giving it),
  so regional totals credit each line exactly once.
* ``customers`` / ``products`` – the distinct customer-and-address and product
  tuples, as delivered.  A customer id has one row per name, segment or
  address variant, so joining lines to ``customers`` on the id alone repeats
  lines (the ``*_fanout`` reports reproduce that on purpose).
* labels – one row per id: the smallest (name, segment, region) or
  (name, category, sub-category) tuple, NULL after any value.  Reports join
  lines to labels, never to the dimension tables, so every line counts once.

Every report is a function of a :class:`SalesModel`.  The :func:`query`
decorator also lets it be called as ``report(spark, folder)`` on a folder
holding ``order_rows.parquet``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date
from ledgerline.functions.money import TOTAL, to_cents
from ledgerline.sources.tables import Files, read_raw, table_path, tasks_for

LINE_KEY = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "sales",
    "quantity",
    "discount",
    "profit",
]
LINE_COLUMNS = LINE_KEY + ["sale_region"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment", "city", "state", "region", "country"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category"]

#: Ids with more than one in so many raw rows are frequent: their labels go to the lines.
FREQUENT_SHARE = 1000


def line_fields(raw: DataFrame, *extra: str) -> DataFrame:
    """Map each raw row to its ten line fields (parsed, rounded) plus ``extra`` raw columns."""
    return raw.select(
        "order_id",
        parse_date("order_date").alias("order_date"),
        parse_date("ship_date").alias("ship_date"),
        "ship_mode",
        "customer_id",
        "product_id",
        to_cents("sales").alias("sales"),
        "quantity",
        to_cents("discount").alias("discount"),
        to_cents("profit").alias("profit"),
        *extra,
    )


def build_order_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines with their own sales region.

    The rows are shuffled once, by order_id: a part of the line key, so copies of a
    line still meet, and the fact comes out partitioned the way reports aggregate it
    next, by order and anything else, which then need no shuffle of their own.  An
    order holds a handful of lines, so no partition gets a large customer's history,
    and there are as many partitions as the raw rows fill.
    """
    return (
        line_fields(raw, "region")
        .repartition(tasks_for(raw), "order_id")
        .groupBy(*LINE_KEY)
        .agg(F.min("region").alias("sale_region"))
    )


def build_customers(raw: DataFrame) -> DataFrame:
    """Distinct (customer_id, name, segment, city, state, region, country) tuples."""
    return raw.select(*CUSTOMER_COLUMNS).distinct()


def build_products(raw: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name, category, sub_category) tuples."""
    return raw.select(*PRODUCT_COLUMNS).distinct()


def smallest_tuple(*cols: str) -> Column:
    """Aggregate: the smallest tuple of ``cols`` compared field by field, NULL after values."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.min(F.struct(*parts))


def customer_labels(raw: DataFrame) -> DataFrame:
    """One row per non-NULL customer id with its label name, segment and region, and its raw rows."""
    return (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(smallest_tuple("customer_name", "segment", "region").alias("_l"), F.count(F.lit(1)).alias("raw_rows"))
        .select("customer_id", "_l.customer_name", "_l.segment", "_l.region", "raw_rows")
    )


def product_labels(raw: DataFrame) -> DataFrame:
    """One row per non-NULL product id with its label name, category and sub-category, and its raw rows."""
    return (
        raw.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(smallest_tuple("product_name", "category", "sub_category").alias("_l"), F.count(F.lit(1)).alias("raw_rows"))
        .select("product_id", "_l.product_name", "_l.category", "_l.sub_category", "raw_rows")
    )


class SalesModel:
    """Raw rows plus the lazily built fact, dimensions and labels."""

    def __init__(
        self,
        raw: DataFrame,
        late: DataFrame | None = None,
        lines: DataFrame | None = None,
        customers: DataFrame | None = None,
        products: DataFrame | None = None,
    ):
        self.raw = raw
        self.late = late
        # Materialised model tables, when the caller has them, replace the
        # plans that would rebuild them from the raw rows.
        self._given = {"lines": lines, "customers": customers, "products": products}

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SalesModel:
        """Model over ``<folder>/order_rows.parquet`` (and ``late_rows`` when present)."""
        late_path = table_path(folder, "late_rows")
        late = read_raw(spark, folder, "late_rows") if Files(spark, late_path).exists(late_path) else None
        return cls(read_raw(spark, folder, "order_rows"), late)

    @property
    def spark(self) -> SparkSession:
        return self.raw.sparkSession

    @cached_property
    def lines(self) -> DataFrame:
        given = self._given["lines"]
        return build_order_lines(self.raw) if given is None else given

    @cached_property
    def customers(self) -> DataFrame:
        given = self._given["customers"]
        return build_customers(self.raw) if given is None else given

    @cached_property
    def products(self) -> DataFrame:
        given = self._given["products"]
        return build_products(self.raw) if given is None else given

    @cached_property
    def customer_labels(self) -> DataFrame:
        return customer_labels(self.raw).drop("raw_rows")

    @cached_property
    def product_labels(self) -> DataFrame:
        return product_labels(self.raw).drop("raw_rows")

    def raw_rows_per(self, key: str) -> DataFrame:
        """How many raw rows hold each id: tells joins which ids have very many lines."""
        return self.raw.groupBy(key).agg(F.count(F.lit(1)).alias("n"))

    def customer_orders(self) -> DataFrame:
        """Per (customer, order) pre-aggregate of the lines with a customer.

        Aggregating by (customer, order) first spreads a huge customer over many
        tasks; the per-customer roll-up then moves one row per order.
        """
        return (
            self.lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "order_id")
            .agg(
                F.sum("sales").alias("order_sales"),
                F.count("sales").alias("sales_lines"),
                F.sum("profit").alias("order_profit"),
                F.count(F.lit(1)).alias("lines"),
            )
        )

    def customer_stats(self) -> DataFrame:
        """One row per customer: totals, distinct orders, label columns."""
        per_customer = self.customer_orders().groupBy("customer_id").agg(
            F.sum("order_sales").cast(TOTAL).alias("total_sales"),
            F.sum("order_profit").cast(TOTAL).alias("total_profit"),
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("sales_lines").alias("sales_lines"),
            F.sum("lines").alias("lines"),
        )
        return per_customer.join(self.customer_labels, "customer_id", "left")

    def with_labels(self, lines: DataFrame, labels: DataFrame, key: str) -> DataFrame:
        """``lines`` with the label of their id; rows whose id has none have NULLs.

        An id with many lines would send them all to one task.  So ids with more
        than one in ``FREQUENT_SHARE`` raw rows, of which there can't be more than
        that, are sent to the lines instead; only the other lines are shuffled by id.
        """
        names = [c for c in labels.columns if c not in (key, "raw_rows")]
        frequent = F.col("raw_rows") * FREQUENT_SHARE > self.raw.agg(F.count(F.lit(1))).scalar()
        few = labels.where(frequent).select(F.col(key).alias("_few_id"), F.struct(*names).alias("_few"))
        rest = labels.where(~frequent).select(F.col(key).alias("_rest_id"), F.struct(*names).alias("_rest"))
        # Lines that have their label, or can't get one, are spread by their order; they need no match.
        own = F.coalesce(F.when(F.col("_few").isNull(), F.col(key)), F.col("order_id"))
        label = F.coalesce("_few", F.when(F.col(key) == F.col("_rest_id"), F.col("_rest")))
        return (
            lines.join(F.broadcast(few), F.col(key) == F.col("_few_id"), "left")
            .withColumn("_own", own)
            .join(rest, F.col("_own") == F.col("_rest_id"), "left")
            .withColumn("_label", label)
            .select(*lines.columns, *[F.col("_label").getField(c).alias(c) for c in names])
        )

    def lines_with_customer_label(self, lines: DataFrame | None = None) -> DataFrame:
        """Lines (all, or those given) with a customer id and the customer's label."""
        lines = self.lines if lines is None else lines
        return self.with_labels(lines.where(F.col("customer_id").isNotNull()), customer_labels(self.raw), "customer_id")

    def lines_with_product_label(self, lines: DataFrame | None = None) -> DataFrame:
        """Lines (all, or those given) with a product id and the product's label."""
        lines = self.lines if lines is None else lines
        return self.with_labels(lines.where(F.col("product_id").isNotNull()), product_labels(self.raw), "product_id")


def query(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a report take either a :class:`SalesModel` or ``(spark, folder)``."""

    @functools.wraps(fn)
    def run(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            folder, *rest = args
            return fn(SalesModel.load(source, folder), *rest, **kwargs)
        return fn(source, *args, **kwargs)

    return run


__all__ = [
    "LINE_KEY",
    "LINE_COLUMNS",
    "CUSTOMER_COLUMNS",
    "PRODUCT_COLUMNS",
    "SalesModel",
    "build_customers",
    "build_order_lines",
    "build_products",
    "customer_labels",
    "line_fields",
    "product_labels",
    "query",
    "smallest_tuple",
]
