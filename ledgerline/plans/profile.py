"""Setup checks and one-row summaries of the data set.

``row_counts`` is the setup check run after every model build.  The other
reports summarise the data in one row or a handful of rows; any exact order
statistic they need (a median, deciles) comes from the distributed ranking
operator rather than a single-task sort or a collect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL, mean_half_up, ratio_half_up
from ledgerline.operators.ranking import global_row_number, rank_by
from ledgerline.plans.customers import customer_totals, customer_totals_fanout
from ledgerline.plans.model import SalesModel, query
from ledgerline.plans.sales import category_profitability, regional_performance, yearly_trend
from ledgerline.sources.tables import pin


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"))


def counts_of(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One (tbl, rows) row per named table."""
    parts = [_count(df).select(F.lit(name).alias("tbl"), "rows") for name, df in tables]
    return reduce(DataFrame.unionByName, parts)


@query
def row_counts(m: SalesModel) -> DataFrame:
    """Rows in the raw table and in the customers, products and order_lines tables."""
    return counts_of(
        [("order_rows", m.raw), ("customers", m.customers), ("products", m.products), ("order_lines", m.lines)]
    )


def _rows_and_distinct(df: DataFrame, *cols: str):
    """Rows of a table and distinct values of some columns, all from one reading."""
    return df.agg(F.struct(F.count(F.lit(1)).alias("rows"), *[F.countDistinct(c).alias(c) for c in cols])).scalar()


@query
def dataset_profile(m: SalesModel) -> DataFrame:
    """Row counts, distinct ids, categories, regions and date range in one row.

    Lines have the customer and product ids of the model's other two tables, which
    are shorter, so ids are counted there.
    """
    customers = _rows_and_distinct(m.customers, "customer_id", "region")
    products = _rows_and_distinct(m.products, "product_id", "category")
    return m.lines.agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.countDistinct("order_id").alias("orders"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    ).select(
        m.raw.agg(F.count(F.lit(1))).scalar().alias("raw_rows"),
        "line_rows",
        "orders",
        customers.getField("customer_id").alias("customer_ids"),
        customers.getField("rows").alias("customer_rows"),
        products.getField("product_id").alias("product_ids"),
        products.getField("rows").alias("product_rows"),
        products.getField("category").alias("categories"),
        customers.getField("region").alias("regions"),
        "first_date",
        "last_date",
    )


@query
def line_value_summary(m: SalesModel) -> DataFrame:
    """Lines with sales, their mean, how many exceed it, and the largest line."""
    lines = m.lines.where(F.col("sales").isNotNull())
    stats = lines.agg(F.sum("sales").alias("s"), F.count(F.lit(1)).alias("n")).withColumn("a", mean_half_up("s", "n"))
    total, count, avg = stats.select("s").scalar(), stats.select("n").scalar(), stats.select("a").scalar()
    above = F.count(F.when(F.col("sales") * count > total, 1))
    out = lines.agg(F.count(F.lit(1)).alias("lines"), above.alias("_above"), F.max("sales").alias("max_sales"))
    has = F.col("lines") > 0
    return out.select(
        "lines",
        avg.alias("avg_sales"),
        F.when(has, F.col("_above")).alias("lines_above"),
        F.when(has, ratio_half_up("_above", "lines", 1, factor=100)).alias("pct_above"),
        F.col("max_sales").cast("decimal(18,2)").alias("max_sales"),
    )


def _median(values: DataFrame, col: str):
    """Exact median of a non-NULL column as a scalar expression (mean of the middle two)."""
    numbered = global_row_number(values.select(col), [F.col(col).asc()], "_pos")
    n = F.col("_rows_total")
    middle = numbered.where(
        (F.col("_pos") == F.floor((n + 1) / 2)) | (F.col("_pos") == F.floor(n / 2) + 1)
    )
    return middle.agg(mean_half_up(F.sum(col), F.count(F.lit(1)))).scalar()


@query
def customer_value_summary(m: SalesModel, fanout: bool = False) -> DataFrame:
    """How concentrated revenue is: mean and median customer totals, share above the mean.

    With ``fanout`` the totals are those of ``customer_totals_fanout``.
    """
    source = customer_totals_fanout(m) if fanout else customer_totals(m)
    totals = source.where(F.col("total_sales").isNotNull()).select("total_sales")
    stats = totals.agg(F.sum("total_sales").alias("s"), F.count(F.lit(1)).alias("n"))
    total, count = stats.select("s").scalar(), stats.select("n").scalar()
    is_above = F.col("total_sales") * count > total
    out = totals.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(is_above, 1)).alias("customers_above"),
        F.sum(F.when(is_above, F.col("total_sales"))).alias("_above_sales"),
        F.max("total_sales").alias("_max"),
        F.sum("total_sales").alias("_sum"),
    )
    return out.select(
        "customers",
        mean_half_up("_sum", "customers").alias("avg_total"),
        F.when(F.col("customers") > 0, _median(totals, "total_sales")).alias("median_total"),
        "customers_above",
        ratio_half_up("customers_above", "customers", 1, factor=100).alias("pct_above"),
        ratio_half_up(F.coalesce("_above_sales", F.lit(0)), "_sum", 1, factor=100).alias("revenue_pct_above"),
        ratio_half_up(F.col("_max") * F.col("customers"), "_sum", 1).alias("top_to_avg_ratio"),
    )


@query
def totals_reconciliation(m: SalesModel) -> DataFrame:
    """Total sales seen through the main reports against the line total.

    All reports start from the same lines, which are worked out once.
    """
    m = SalesModel(m.raw, lines=pin(m.lines))
    views = [
        ("lines", m.lines),
        ("years", yearly_trend(m)),
        ("regions", regional_performance(m)),
        ("customers", customer_totals(m)),
        ("categories", category_profitability(m)),
    ]
    col = {"lines": "sales"}
    parts = [
        df.agg(F.sum(col.get(name, "total_sales")).cast(TOTAL).alias("total_sales")).select(
            F.lit(name).alias("view"), "total_sales"
        )
        for name, df in views
    ]
    unioned = reduce(DataFrame.unionByName, parts)
    line_total = m.lines.agg(F.sum("sales").cast(TOTAL)).scalar()
    return unioned.select(
        "view",
        "total_sales",
        (F.coalesce(line_total, F.lit(0)) - F.coalesce("total_sales", F.lit(0))).cast(TOTAL).alias("missing"),
    )


@query
def revenue_concentration(m: SalesModel, groups: int = 10) -> DataFrame:
    """Share of revenue held by each tenth of customers, largest first, and the running share."""
    totals = customer_totals(m).where(F.col("total_sales").isNotNull()).select("customer_id", "total_sales")
    cut = rank_by(totals, "total_sales", ["customer_id"], rank=None, ntile=("decile", groups))
    per = cut.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_sales").cast(TOTAL).alias("total_sales")
    )
    # At most ``groups`` rows: single-task windows here are bounded.
    everything = F.sum("total_sales").over(Window.partitionBy(F.lit(1)))
    running = F.sum("total_sales").over(Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    return per.select("decile", "customers", "total_sales", everything.alias("_all"), running.alias("_run")).select(
        "decile",
        "customers",
        "total_sales",
        ratio_half_up("total_sales", "_all", 1, factor=100).alias("share_pct"),
        ratio_half_up("_run", "_all", 1, factor=100).alias("cumulative_pct"),
    )


@query
def customer_value_summary_fanout(m: SalesModel) -> DataFrame:
    """Revenue concentration over (id, name, segment) totals that repeat lines per customer row."""
    return customer_value_summary(m, fanout=True)
