"""Sales reports by product, time, place and discount.

Distinct order counts are always taken in two steps: first aggregate per
(group, order_id), which spreads the work by order, then count per group with
map-side partial aggregation.  A group that holds a large share of all lines
(one region, one year, one category) therefore never lands in one task.
Rankings here rank bounded sets (regions, states, products of a category), so
Spark's window functions suffice.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL, mean_half_up, ratio_half_up
from ledgerline.operators.joins import salted_join
from ledgerline.plans.customers import largest_order_per_customer
from ledgerline.plans.model import LINE_KEY, SalesModel, line_fields, product_labels, query
from ledgerline.sources.tables import pin, tasks_for


def _join_small(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join two per-group results on ``keys``, NULL matching NULL."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _margin(profit: str, sales: str) -> Column:
    return ratio_half_up(profit, sales, 1, factor=100)


def _grouped_with_orders(df: DataFrame, keys: list[str], extra=()) -> DataFrame:
    """Per group: distinct orders, lines, units, sales and profit (two-step distinct)."""
    per_order = df.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("sales").alias("_sales"),
        F.count("sales").alias("_sales_n"),
        F.sum("profit").alias("_profit"),
        *extra,
    )
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_units").alias("units"),
        F.sum("_sales").cast(TOTAL).alias("total_sales"),
        F.sum("_sales_n").alias("sales_lines"),
        F.sum("_profit").cast(TOTAL).alias("total_profit"),
    )


@query
def category_profitability(m: SalesModel, fanout: bool = False) -> DataFrame:
    """Orders, units, sales, profit and margin per category and sub-category of the product label.

    ``fanout=True`` gives :func:`category_profitability_fanout`.
    """
    if fanout:
        return category_profitability_fanout(m)
    g = _grouped_with_orders(m.lines_with_product_label(), ["category", "sub_category"])
    return g.select(
        "category",
        "sub_category",
        "orders",
        F.col("units").alias("units_sold"),
        "total_sales",
        "total_profit",
        _margin("total_profit", "total_sales").alias("profit_margin_pct"),
    )


@query
def category_profitability_fanout(m: SalesModel) -> DataFrame:
    """Category margins with each line counted once per product row of its id."""
    rows = m.products.where(F.col("product_id").isNotNull()).groupBy("product_id", "category", "sub_category").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    # An order has few lines of a sub-category, so they are moved before they are added up.
    per_cso = (
        m.lines.join(rows, "product_id")
        .select("category", "sub_category", "order_id", "quantity", "sales", "profit", "_rows")
        .repartition(tasks_for(m.raw), "order_id")
        .groupBy("category", "sub_category", "order_id")
        .agg(
            F.sum(F.col("quantity") * F.col("_rows")).alias("q"),
            F.sum(F.col("sales") * F.col("_rows")).alias("s"),
            F.sum(F.col("profit") * F.col("_rows")).alias("p"),
        )
    )
    g = per_cso.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("q").alias("units_sold"),
        F.sum("s").cast(TOTAL).alias("total_sales"),
        F.sum("p").cast(TOTAL).alias("total_profit"),
    )
    return g.select("*", _margin("total_profit", "total_sales").alias("profit_margin_pct"))


@query
def yearly_trend(m: SalesModel) -> DataFrame:
    """Orders, sales, mean line value and profit per calendar year of the order date."""
    g = _grouped_with_orders(m.lines.withColumn("year", F.year("order_date")), ["year"])
    return g.select(
        "year",
        "orders",
        "total_sales",
        mean_half_up("total_sales", "sales_lines").alias("avg_order_sales"),
        "total_profit",
    )


@query
def monthly_sales_trend(m: SalesModel) -> DataFrame:
    """Orders, lines, units, sales and profit per calendar month of the order date."""
    dated = m.lines.withColumn("year", F.year("order_date")).withColumn("month", F.month("order_date"))
    g = _grouped_with_orders(dated, ["year", "month"])
    return g.select("year", "month", "orders", "lines", "units", "total_sales", "total_profit")


@query
def yearly_growth(m: SalesModel) -> DataFrame:
    """Sales per year against the calendar year before, with the growth in percent."""
    years = yearly_trend(m).where(F.col("year").isNotNull()).select("year", "total_sales")
    prev = years.select((F.col("year") + 1).alias("year"), F.col("total_sales").alias("prev_year_sales"))
    j = years.join(prev, "year", "left")
    growth = ratio_half_up(F.col("total_sales") - F.col("prev_year_sales"), "prev_year_sales", 1, factor=100)
    return j.select("year", "total_sales", "prev_year_sales", growth.alias("growth_pct"))


def _regional(lines: DataFrame, region: str) -> DataFrame:
    g = _grouped_with_orders(lines.withColumnRenamed(region, "region"), ["region"])
    customers = (
        lines.where(F.col("customer_id").isNotNull())
        .select(F.col(region).alias("region"), "customer_id")
        .distinct()
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    out = _join_small(g, customers, ["region"], "left")
    w = Window.orderBy(F.col("total_sales").desc_nulls_last())
    return out.select(
        "region",
        F.coalesce("customer_count", F.lit(0)).alias("customer_count"),
        F.col("orders").alias("order_count"),
        "total_sales",
        "total_profit",
        F.rank().over(w).alias("region_rank"),
    )


@query
def regional_performance(m: SalesModel, fanout: bool = False) -> DataFrame:
    """Customers, orders, sales and profit per sales region, each line in its own region.

    ``fanout=True`` gives :func:`regional_performance_fanout`.
    """
    if fanout:
        return regional_performance_fanout(m)
    return _regional(m.lines, "sale_region")


@query
def regional_performance_fanout(m: SalesModel) -> DataFrame:
    """Regional totals crediting every region where a customer has an address with all its lines."""
    rows = m.customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "region").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_co = m.customer_orders()
    per_cr_o = salted_join(per_co, rows, "customer_id", m.raw_rows_per("customer_id"))
    by_order = per_cr_o.groupBy("region", "order_id").agg(
        F.sum(F.col("order_sales") * F.col("_rows")).alias("s"),
        F.sum(F.col("order_profit") * F.col("_rows")).alias("p"),
    )
    g = by_order.groupBy("region").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("s").cast(TOTAL).alias("total_sales"),
        F.sum("p").cast(TOTAL).alias("total_profit"),
    )
    customers = per_cr_o.select("region", "customer_id").distinct().groupBy("region").agg(
        F.count(F.lit(1)).alias("customer_count")
    )
    out = _join_small(g, customers, ["region"])
    w = Window.orderBy(F.col("total_sales").desc_nulls_last())
    return out.select(
        "region", "customer_count", "order_count", "total_sales", "total_profit", F.rank().over(w).alias("region_rank")
    )


@query
def state_performance(m: SalesModel) -> DataFrame:
    """Sales and profit per ship-to state, each line credited once to its own state."""
    dealt = line_fields(m.raw, "state").repartition(tasks_for(m.raw), "order_id")
    lines = dealt.groupBy(*LINE_KEY).agg(F.min("state").alias("state"))
    g = _grouped_with_orders(lines, ["state"])
    # Lines without a customer are left out by the count, not before, so that lines are moved once for both.
    customers = lines.select("state", "customer_id").distinct().groupBy("state").agg(F.count("customer_id").alias("customers"))
    out = _join_small(g, customers, ["state"], "left")
    w = Window.orderBy(F.col("total_sales").desc_nulls_last())
    return out.select(
        "state",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        "orders",
        "total_sales",
        "total_profit",
        F.rank().over(w).alias("state_rank"),
    )


@query
def segment_performance(m: SalesModel) -> DataFrame:
    """Customers, orders, sales, profit and sales per customer for each label segment."""
    segments = m.customer_labels.select("customer_id", "segment")
    per_co = salted_join(m.customer_orders(), segments, "customer_id", m.raw_rows_per("customer_id"))
    orders = per_co.groupBy("segment", "order_id").agg(F.count(F.lit(1)).alias("_c")).groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders")
    )
    stats = m.customer_stats().groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_sales").cast(TOTAL).alias("total_sales"),
        F.sum("total_profit").cast(TOTAL).alias("total_profit"),
    )
    out = _join_small(stats, orders, ["segment"])
    return out.select(
        "segment",
        "customers",
        "orders",
        "total_sales",
        "total_profit",
        mean_half_up("total_sales", "customers").alias("sales_per_customer"),
    )


@query
def discount_profitability(m: SalesModel) -> DataFrame:
    """Lines, loss-making lines, sales, profit and margin at each discount level."""
    g = m.lines.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("profit") < 0, 1)).alias("loss_lines"),
        F.sum("sales").cast(TOTAL).alias("total_sales"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
    )
    return g.select("*", _margin("total_profit", "total_sales").alias("margin_pct"))


@query
def customer_category_mix(m: SalesModel) -> DataFrame:
    """Each customer's sales per product category and that category's share of the customer."""
    cc = (
        m.lines_with_product_label()
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "category")
        .agg(F.sum("sales").cast(TOTAL).alias("category_sales"))
    )
    # A customer has one row per category: the window is bounded by the category count.
    per_customer = F.sum("category_sales").over(Window.partitionBy("customer_id"))
    return cc.select(
        "customer_id",
        "category",
        "category_sales",
        ratio_half_up(F.col("category_sales"), per_customer, 1, factor=100).alias("share_pct"),
    )


def _product_totals(m: SalesModel) -> DataFrame:
    return (
        m.lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("sales").cast(TOTAL).alias("total_sales"),
            F.sum("profit").cast(TOTAL).alias("total_profit"),
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("discount").alias("_disc_sum"),
            F.count("discount").alias("_disc_n"),
        )
        .join(m.product_labels, "product_id")
    )


@query
def top_products_per_category(m: SalesModel, max_rank: int = 3) -> DataFrame:
    """The best-selling products of each label category, ties at the limit kept."""
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last())
    return (
        _product_totals(m)
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= max_rank)
        .select("category", "product_id", "product_name", "total_sales", "units", "rank")
    )


@query
def loss_making_products(m: SalesModel) -> DataFrame:
    """Products whose lifetime profit is negative, with sales and mean discount."""
    return (
        _product_totals(m)
        .where(F.col("total_profit") < 0)
        .select(
            "product_id",
            "product_name",
            "category",
            "sub_category",
            "lines",
            "total_sales",
            "total_profit",
            mean_half_up("_disc_sum", "_disc_n", precision=20).alias("avg_discount"),
        )
    )


@query
def order_totals(m: SalesModel) -> DataFrame:
    """One row per order: customer, date, line count, units, sales and profit."""
    return m.lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("sales").cast(TOTAL).alias("order_sales"),
        F.sum("profit").cast(TOTAL).alias("order_profit"),
    )


@query
def ship_mode_lead_times(m: SalesModel) -> DataFrame:
    """Lead time from order to shipment per ship mode: mean, extremes, early shipments."""
    lead = F.datediff("ship_date", "order_date")
    g = m.lines.withColumn("_lead", lead).groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_lead").alias("dated_lines"),
        F.sum("_lead").alias("_lead_sum"),
        F.min("_lead").alias("min_days"),
        F.max("_lead").alias("max_days"),
        F.count(F.when(F.col("_lead") < 0, 1)).alias("early_lines"),
    )
    return g.select(
        "ship_mode",
        "lines",
        "dated_lines",
        mean_half_up("_lead_sum", "dated_lines", precision=20).alias("avg_days"),
        "min_days",
        "max_days",
        "early_lines",
    )


@query
def basket_size_distribution(m: SalesModel) -> DataFrame:
    """Number of orders and their mean value by lines per order."""
    orders = m.lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_per_order"), F.sum("sales").alias("s"))
    g = orders.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("s").cast(TOTAL).alias("total_sales")
    )
    return g.select("*", mean_half_up("total_sales", "orders").alias("avg_order_sales"))


# Category names with a column of their own in the region matrix.
MATRIX_CATEGORIES = ("Home", "Office", "Electronics", "Garden")


@query
def region_category_matrix(m: SalesModel) -> DataFrame:
    """Sales per sales region with one column per product category and one for the rest."""
    per_product = m.lines.groupBy("sale_region", "product_id").agg(F.sum("sales").alias("sales"))
    lines = per_product.join(m.product_labels.select("product_id", "category"), "product_id", "left")
    sums = [
        F.coalesce(F.sum(F.when(F.col("category") == c, F.col("sales"))), F.lit(0)).cast(TOTAL).alias(f"{c.lower()}_sales")
        for c in MATRIX_CATEGORIES
    ]
    other = F.when(~F.coalesce(F.col("category").isin(*MATRIX_CATEGORIES), F.lit(False)), F.col("sales"))
    return lines.groupBy(F.col("sale_region").alias("region")).agg(
        *sums, F.coalesce(F.sum(other), F.lit(0)).cast(TOTAL).alias("other_sales")
    )


@query
def largest_orders_by_category(m: SalesModel, n: int = 5) -> DataFrame:
    """Product categories making up the ``n`` largest customer orders."""
    top = (
        largest_order_per_customer(m)
        .orderBy(F.col("highest_order_value").desc_nulls_last(), F.col("customer_id"))
        .limit(n)
        .select("customer_id", F.col("best_order_id").alias("order_id"))
    )
    lines = m.lines_with_product_label().join(top, ["customer_id", "order_id"], "left_semi")
    per_order = lines.groupBy("category", "sub_category", "customer_id", "order_id").agg(F.sum("sales").alias("s"))
    return per_order.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("s").cast(TOTAL).alias("total_sales")
    )


@query
def product_pairs_in_orders(m: SalesModel, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    Only products that themselves appear in ``min_orders`` orders can form such
    a pair, so the pairing step sees only those; pairs are formed within an
    order and counted with map-side partial aggregation.
    """
    items = m.lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    frequent = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    )
    all_orders = m.lines.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    return counted.select(
        "product_a", "product_b", "orders", (F.col("orders") * 100.0 / all_orders).cast("double").alias("support_pct")
    )


@query
def category_seasonality(m: SalesModel) -> DataFrame:
    """Each label category's monthly sales and their share of that category's year.

    One row per (category, year, month) with dated lines; a (category, year)
    window holds at most twelve rows.
    """
    per_product = (
        m.lines.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.sum("sales").alias("sales"))
    )
    monthly = (
        per_product.join(m.product_labels.select("product_id", "category"), "product_id")
        .groupBy("category", "year", "month")
        .agg(F.sum("sales").cast(TOTAL).alias("month_sales"))
    )
    year_total = F.sum("month_sales").over(Window.partitionBy("category", "year"))
    return monthly.select(
        "category", "year", "month", "month_sales", ratio_half_up(F.col("month_sales"), year_total, 1, factor=100).alias("share_pct")
    )


@query
def ship_mode_margin(m: SalesModel) -> DataFrame:
    """Sales, profit, margin and mean lead time per ship mode and customer segment (label)."""
    lead = F.datediff("ship_date", "order_date")
    per_customer = m.lines.where(F.col("customer_id").isNotNull()).groupBy("ship_mode", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.sum(lead).alias("lead_sum"),
        F.count(lead).alias("lead_n"),
    )
    labelled = per_customer.join(m.customer_labels.select("customer_id", "segment"), "customer_id")
    g = labelled.groupBy("ship_mode", "segment").agg(
        F.sum("lines").alias("lines"),
        F.sum("sales").cast(TOTAL).alias("total_sales"),
        F.sum("profit").cast(TOTAL).alias("total_profit"),
        F.sum("lead_sum").alias("_lead_sum"),
        F.sum("lead_n").alias("_lead_n"),
    )
    return g.select(
        "ship_mode",
        "segment",
        "lines",
        "total_sales",
        "total_profit",
        _margin("total_profit", "total_sales").alias("margin_pct"),
        mean_half_up("_lead_sum", "_lead_n", precision=20).alias("avg_lead_days"),
    )


@query
def sales_subtotals(m: SalesModel) -> DataFrame:
    """Sales, orders and customers by region, category and year, with every subtotal and the grand total.

    ``by_region``, ``by_category`` and ``by_year`` tell a column left out of a subtotal
    from a missing value.  Lines are reduced to one row per customer and order before
    they are counted for each of the eight levels.
    """
    keys = ["region", "category", "year"]
    levels = [f"by_{k}" for k in keys]
    lines = m.lines.select("*", F.col("sale_region").alias("region"), F.year("order_date").alias("year"))
    labelled = m.with_labels(lines, product_labels(m.raw).select("product_id", "category", "raw_rows"), "product_id")
    fine = pin(
        labelled.groupBy(*keys, "customer_id", "order_id").agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    )

    def levels_of(k: Column) -> Column:
        """The rows that what was sold under the three keys ``k`` counts for."""
        return F.array(
            *[
                F.struct(
                    *[F.lit(c in kept).alias(f"by_{c}") for c in keys],
                    *[F.when(F.lit(c in kept), k.getField(c)).alias(c) for c in keys],
                )
                for kept in _subsets(keys)
            ]
        )

    def distinct(column: str, name: str) -> DataFrame:
        # One row per customer or order, with its few keys: so it is moved once, not once a level.
        known = fine.where(F.col(column).isNotNull()).groupBy(column).agg(F.collect_set(F.struct(*keys)).alias("_keys"))
        counted = F.array_distinct(F.flatten(F.transform("_keys", levels_of)))
        return known.select(F.inline(counted)).groupBy(*levels, *keys).agg(F.count(F.lit(1)).alias(name))

    sums = fine.groupBy(*keys).agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    sums = sums.select("sales", "profit", F.inline(levels_of(F.struct(*keys))))
    parts = [sums, distinct("customer_id", "customers"), distinct("order_id", "orders")]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        .groupBy(*levels, *keys)
        .agg(
            F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            F.sum("sales").cast(TOTAL).alias("total_sales"),
            F.sum("profit").cast(TOTAL).alias("total_profit"),
        )
    )


def _subsets(names: list[str]) -> list[tuple[str, ...]]:
    return [kept for n in range(len(names) + 1) for kept in combinations(names, n)]
