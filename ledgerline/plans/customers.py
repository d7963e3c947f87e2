"""Customer value reports: totals, thresholds, rankings, top and bottom lists.

Every report counts each order line once, attributes it to the line's
customer id and labels the customer with its smallest (name, segment, region)
tuple.  Totals are built from a (customer, order) pre-aggregate, so a customer
holding a large share of all lines is summed by many tasks.

Whole-population rankings use :func:`ledgerline.operators.rank_by`, which
never gathers all customers into one task.  Top-k lists use a sort with a
limit, which Spark runs as a per-partition top-k.

The ``*_fanout`` variants reproduce the arithmetic of joining lines to every
customer-address row on the id alone (each line counted once per row).  They
compute it as ``line total x number of matching rows`` instead of emitting the
repeated pairs, unless the output itself is the repeated pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL, mean_half_up
from ledgerline.operators.joins import salted_join
from ledgerline.operators.ranking import rank_by
from ledgerline.operators.running import running_total
from ledgerline.plans.model import SalesModel, query


# Lines that tie on date, order, product and sales may be numbered in any
# order; the remaining line fields make the numbering reproducible.
_LINE_TIE_BREAK = ["ship_date", "ship_mode", "quantity", "discount", "profit"]


def _neg(c: str):
    return -F.col(c)


@query
def lines_above_average(m: SalesModel, fanout: bool = False) -> DataFrame:
    """Lines whose sales exceed the mean line value, with customer and product names.

    The mean is the unrounded average of non-NULL line sales; the test is
    ``sales * count > sum``, exact in decimals.  ``fanout=True`` gives
    :func:`lines_above_average_fanout`.
    """
    if fanout:
        return lines_above_average_fanout(m)
    lines = m.lines
    total, count, avg = _line_mean(lines)
    above = lines.where(
        F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & (F.col("sales") * count > total)
    )
    return m.lines_with_product_label(m.lines_with_customer_label(above)).select(
        "order_id",
        "customer_id",
        "product_id",
        "customer_name",
        "product_name",
        "sales",
        avg.alias("avg_sales"),
    )


@query
def lines_above_average_fanout(m: SalesModel) -> DataFrame:
    """Above-average lines repeated once per matching customer row and product row."""
    lines = m.lines
    total, count, avg = _line_mean(lines)
    above = lines.where(F.col("sales") * count > total)
    per_customer, per_product = m.raw_rows_per("customer_id"), m.raw_rows_per("product_id")
    named = salted_join(above, m.customers.select("customer_id", "customer_name"), "customer_id", per_customer)
    named = salted_join(named, m.products.select("product_id", "product_name"), "product_id", per_product)
    return named.select("order_id", "customer_name", "product_name", "sales", avg.alias("avg_sales"))


@query
def largest_line_per_customer(m: SalesModel) -> DataFrame:
    """Each customer's largest line; ties go to the smallest order id."""
    best = (
        m.lines.where(F.col("customer_id").isNotNull() & F.col("sales").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct(_neg("sales").alias("neg"), F.col("order_id"))).alias("_b"))
    )
    return best.join(m.customer_labels, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        F.col("_b.order_id").alias("order_id"),
        (-F.col("_b.neg")).cast("decimal(18,2)").alias("highest_order_sales"),
    )


@query
def customer_totals(m: SalesModel, fanout: bool = False) -> DataFrame:
    """Lifetime sales and distinct orders per customer, each line counted once.

    ``fanout=True`` gives :func:`customer_totals_fanout`.
    """
    if fanout:
        return customer_totals_fanout(m)
    return m.customer_stats().select("customer_id", "customer_name", "segment", "total_sales", "total_orders")


def _scalars(df: DataFrame, value: str):
    """Sum, non-NULL count and rounded mean of ``value`` as scalar subqueries.

    The rounded mean is computed inside the one-row aggregate, so each scalar
    appears once in the plan however often an expression uses it.
    """
    agg = df.agg(F.sum(value).alias("s"), F.count(value).alias("n")).withColumn("a", mean_half_up("s", "n"))
    return agg.select("s").scalar(), agg.select("n").scalar(), agg.select("a").scalar()


def _line_mean(lines: DataFrame):
    return _scalars(lines, "sales")


def _mean_of_totals(stats: DataFrame):
    return _scalars(stats, "total_sales")


@query
def customers_above_average(m: SalesModel, fanout: bool = False) -> DataFrame:
    """Customers whose total exceeds the unrounded mean of customer totals.

    With ``fanout`` the groups are (id, name, segment) of customer rows with
    repeated-line totals.
    """
    stats = fanout_stats(m, _BY_NAME) if fanout else m.customer_stats()
    total, count, avg = _mean_of_totals(stats)
    return stats.where(F.col("total_sales") * count > total).select(
        "customer_id",
        "customer_name",
        "segment",
        "total_sales",
        avg.alias("avg_total_sales"),
    )


@query
def customer_ranking(m: SalesModel, strategy: str = "distributed", fanout: bool = False) -> DataFrame:
    """Every customer ranked by lifetime sales: rank, dense rank and quartile.

    ``fanout=True`` gives :func:`customer_ranking_fanout`.
    """
    if fanout:
        return customer_ranking_fanout(m, strategy=strategy)
    stats = m.customer_stats().select("customer_id", "customer_name", "segment", "region", "total_sales")
    ranked = rank_by(
        stats,
        "total_sales",
        ["customer_id"],
        rank="sales_rank",
        dense_rank="dense_rank",
        ntile=("quartile", 4),
        strategy=strategy,
    )
    return ranked.select(
        "customer_id", "customer_name", "segment", "region", "total_sales", "sales_rank", "dense_rank", "quartile"
    )


@query
def bucketed_customer_ranking(m: SalesModel) -> DataFrame:
    """The customer ranking computed without moving all customers to one task."""
    return customer_ranking(m, strategy="distributed")


@query
def purchase_sequence(m: SalesModel, strategy: str = "hierarchical", fanout: bool = False) -> DataFrame:
    """Each customer's lines numbered in date order with a running sales total.

    ``fanout=True`` gives :func:`purchase_sequence_fanout`.
    """
    if fanout:
        return purchase_sequence_fanout(m, strategy=strategy)
    lines = m.lines.where(F.col("customer_id").isNotNull())
    seq = running_total(
        lines,
        ["customer_id"],
        ["order_date", "order_id"],
        [F.col(c).asc_nulls_first() for c in ["product_id", "sales", *_LINE_TIE_BREAK]],
        "sales",
        sequence_name="order_sequence",
        strategy=strategy,
    )
    return m.lines_with_customer_label(seq).select(
        "customer_id",
        "customer_name",
        "order_id",
        "product_id",
        "order_date",
        "sales",
        "order_sequence",
        "running_total",
    )


@query
def top_ranked_customers(m: SalesModel, max_rank: int = 3, fanout: bool = False) -> DataFrame:
    """Customers ranked ``max_rank`` or better by lifetime sales, ties kept.

    The rank filter sits directly on the window, so Spark keeps only each
    partition's leading rows before the single-partition ranking step.  With
    ``fanout`` the groups are (id, name, segment) of customer rows.
    """
    stats = fanout_stats(m, _BY_NAME) if fanout else m.customer_stats()
    w = Window.orderBy(F.col("total_sales").desc_nulls_last())
    return (
        stats.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= max_rank)
        .select("customer_id", "customer_name", "segment", "total_orders", "total_sales", "rank")
    )


@query
def customer_scorecard(m: SalesModel, strategy: str = "distributed", fanout: bool = False) -> DataFrame:
    """Orders, mean line value, sales and profit per customer, with two ranks and a quartile.

    With ``fanout`` there is one row per (id, name, segment, region) of
    customer rows, with repeated-line totals; the line mean is unchanged.
    """
    keys = _BY_REGION if fanout else _BY_ID
    stats = (fanout_stats(m, _BY_REGION) if fanout else m.customer_stats()).withColumn(
        "avg_order_value", mean_half_up("total_sales", "sales_lines")
    )
    ranked = rank_by(stats, "total_sales", keys, rank="sales_rank", ntile=("sales_quartile", 4), strategy=strategy)
    ranked = rank_by(ranked, "total_profit", keys, rank="profit_rank", strategy=strategy)
    return ranked.select(
        "customer_id",
        "customer_name",
        "segment",
        "region",
        "total_orders",
        "avg_order_value",
        "total_sales",
        "total_profit",
        "sales_rank",
        "profit_rank",
        "sales_quartile",
    )


@query
def top_customers(m: SalesModel, n: int = 5, fanout: bool = False) -> DataFrame:
    """The ``n`` customers with the largest totals; ties at the cut go to the smaller id.

    With ``fanout`` each id's totals count its lines once per customer row.
    """
    stats = fanout_stats(m, _BY_ID) if fanout else m.customer_stats()
    top = stats.orderBy(F.col("total_sales").desc_nulls_last(), F.col("customer_id")).limit(n)
    w = Window.orderBy(F.col("total_sales").desc_nulls_last())
    return top.select(
        "customer_id",
        "customer_name",
        "segment",
        "region",
        F.col("total_orders").alias("orders"),
        "total_sales",
        "total_profit",
        F.rank().over(w).alias("rank"),
    )


@query
def bottom_customers(m: SalesModel, n: int = 5, fanout: bool = False) -> DataFrame:
    """The ``n`` customers with the smallest totals (NULL first), ranked from the bottom.

    With ``fanout`` each id's totals count its lines once per customer row.
    """
    stats = fanout_stats(m, _BY_ID) if fanout else m.customer_stats()
    bottom = stats.orderBy(F.col("total_sales").asc_nulls_first(), F.col("customer_id")).limit(n)
    w = Window.orderBy(F.col("total_sales").asc_nulls_first())
    return bottom.select(
        "customer_id",
        "customer_name",
        "segment",
        F.col("total_orders").alias("orders"),
        "total_sales",
        F.rank().over(w).alias("rank_from_bottom"),
    )


@query
def single_order_customers(m: SalesModel) -> DataFrame:
    """Customers whose lines carry exactly one distinct order id."""
    return m.customer_stats().where(F.col("total_orders") == 1).select(
        "customer_id",
        "customer_name",
        "segment",
        "region",
        F.col("total_orders").alias("order_count"),
        "total_sales",
    )


@query
def customer_gap_to_average(m: SalesModel, strategy: str = "distributed", fanout: bool = False) -> DataFrame:
    """Customers above the rounded mean total, by how much, ranked among themselves.

    With ``fanout`` each id's totals count its lines once per customer row.
    """
    stats = fanout_stats(m, _BY_ID) if fanout else m.customer_stats()
    _, _, avg = _mean_of_totals(stats)
    above = stats.where(F.col("total_sales") > avg).select(
        "customer_id",
        "customer_name",
        "segment",
        "total_sales",
        avg.alias("avg_customer_sales"),
        (F.col("total_sales") - avg).cast(TOTAL).alias("above_avg_by"),
    )
    return rank_by(above, "total_sales", ["customer_id"], rank="rank", strategy=strategy)


@query
def largest_order_per_customer(m: SalesModel) -> DataFrame:
    """Each customer's highest-value order (lines summed per order id)."""
    best = (
        m.customer_orders()
        .groupBy("customer_id")
        .agg(
            F.min(
                F.struct(
                    F.col("order_sales").isNull().alias("missing"),
                    _neg("order_sales").alias("neg"),
                    F.col("order_id"),
                )
            ).alias("_b")
        )
    )
    return best.join(m.customer_labels, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "segment",
        F.col("_b.order_id").alias("best_order_id"),
        (-F.col("_b.neg")).cast(TOTAL).alias("highest_order_value"),
    )


# --- fan-out parity ----------------------------------------------------------


def fanout_stats(m: SalesModel, keys: list[str]) -> DataFrame:
    """Per group of customer rows (``keys`` start with customer_id): repeated-line totals.

    Joining lines to every customer row of their id counts each line once per
    row; a group of r rows therefore holds r times the id's sums.  Distinct
    order counts and per-line means are unchanged by the repetition.  Label
    columns not in ``keys`` come from the id's label.
    """
    rows = m.customers.where(F.col("customer_id").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = m.customer_orders().groupBy("customer_id").agg(
        F.sum("order_sales").alias("_s"),
        F.sum("order_profit").alias("_p"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("sales_lines").alias("sales_lines"),
    )
    out = rows.join(per_id, "customer_id").select(
        *keys,
        (F.col("_s") * F.col("_rows")).cast(TOTAL).alias("total_sales"),
        (F.col("_p") * F.col("_rows")).cast(TOTAL).alias("total_profit"),
        "total_orders",
        (F.col("sales_lines") * F.col("_rows")).alias("sales_lines"),
    )
    missing = [c for c in ("customer_name", "segment", "region") if c not in keys]
    if missing:
        out = out.join(m.customer_labels.select("customer_id", *missing), "customer_id", "left")
    return out


_BY_ID = ["customer_id"]
_BY_NAME = ["customer_id", "customer_name", "segment"]
_BY_REGION = ["customer_id", "customer_name", "segment", "region"]


def _customer_line_totals(m: SalesModel) -> DataFrame:
    """Per customer id: summed sales/profit and distinct orders of its lines."""
    return m.customer_orders().groupBy("customer_id").agg(
        F.sum("order_sales").alias("id_sales"),
        F.sum("order_profit").alias("id_profit"),
        F.count(F.lit(1)).alias("id_orders"),
    )


@query
def customer_totals_fanout(m: SalesModel) -> DataFrame:
    """Totals per (id, name, segment) of customer rows, each line counted once per row."""
    rows = m.customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "customer_name", "segment").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return rows.join(_customer_line_totals(m), "customer_id").select(
        "customer_id",
        "customer_name",
        "segment",
        (F.col("id_sales") * F.col("_rows")).cast(TOTAL).alias("total_sales"),
        F.col("id_orders").alias("total_orders"),
    )


@query
def customer_ranking_fanout(m: SalesModel, strategy: str = "distributed") -> DataFrame:
    """Ranking per (id, name, segment, region) of customer rows with repeated-line totals."""
    keys = ["customer_id", "customer_name", "segment", "region"]
    rows = m.customers.where(F.col("customer_id").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    totals = rows.join(_customer_line_totals(m), "customer_id").select(
        *keys, (F.col("id_sales") * F.col("_rows")).cast(TOTAL).alias("total_sales")
    )
    ranked = rank_by(
        totals, "total_sales", keys, rank="sales_rank", dense_rank="dense_rank", ntile=("quartile", 4), strategy=strategy
    )
    return ranked.select(*keys, "total_sales", "sales_rank", "dense_rank", "quartile")


@query
def purchase_sequence_fanout(m: SalesModel, strategy: str = "hierarchical") -> DataFrame:
    """Purchase sequence over (line, customer row) pairs, numbering each repeat.

    Only lines are put in order.  A customer with k rows has k pairs for each of its
    lines, so a pair's place and running total follow from those of its line, and the
    pairs themselves are formed last and never moved.
    """
    line = ["customer_id", "order_date", "order_id", "product_id", "sales"]
    # Lines equal in these columns mix their pairs: all with the first customer row come first.
    alike = m.lines.where(F.col("customer_id").isNotNull()).groupBy(*line).agg(F.count(F.lit(1)).alias("_lines"))
    tail = [F.col(c).asc_nulls_first() for c in ("product_id", "sales")]
    seq = running_total(
        alike, ["customer_id"], ["order_date", "order_id"], tail, "sales", "_last", "_total", strategy, copies="_lines"
    )
    # Customer rows are ordered by name first, and nothing else of them is returned.
    every = Window.partitionBy("customer_id")
    before = every.orderBy(F.col("customer_name").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    names = (
        m.customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_rows_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .withColumn("_all_rows", F.sum("_rows").over(every))
    )
    pairs = salted_join(seq, names, "customer_id", m.raw_rows_per("customer_id"))
    place = F.sequence(
        F.col("_rows_before") * F.col("_lines") + 1, (F.col("_rows_before") + F.col("_rows")) * F.col("_lines")
    )
    own = F.coalesce("sales", F.lit(0))
    total_before = (F.col("_total") - own * F.col("_lines").cast("int")).cast(TOTAL)
    return (
        pairs.withColumn("_pairs_before", (F.col("_last") - F.col("_lines")) * F.col("_all_rows"))
        .withColumn("_total_before", (total_before * F.col("_all_rows").cast("int")).cast(TOTAL))
        .withColumn("_place", F.explode(place))
        .select(
            "customer_id",
            "customer_name",
            "order_id",
            "order_date",
            "sales",
            (F.col("_pairs_before") + F.col("_place")).cast("int").alias("order_sequence"),
            (F.col("_total_before") + own * F.col("_place").cast("int")).cast(TOTAL).alias("running_total"),
        )
    )


@query
def customers_above_average_fanout(m: SalesModel) -> DataFrame:
    """Above-average customers over (id, name, segment) groups of customer rows, lines repeated per row."""
    return customers_above_average(m, fanout=True)


@query
def top_ranked_customers_fanout(m: SalesModel) -> DataFrame:
    """Top-ranked (id, name, segment) groups of customer rows, lines repeated per row."""
    return top_ranked_customers(m, fanout=True)


@query
def customer_scorecard_fanout(m: SalesModel) -> DataFrame:
    """Scorecard per (id, name, segment, region) of customer rows, lines repeated per row."""
    return customer_scorecard(m, fanout=True)


@query
def top_customers_fanout(m: SalesModel) -> DataFrame:
    """The five largest customer ids by totals that repeat lines once per customer row."""
    return top_customers(m, fanout=True)


@query
def bottom_customers_fanout(m: SalesModel) -> DataFrame:
    """The five smallest customer ids by totals that repeat lines once per customer row."""
    return bottom_customers(m, fanout=True)


@query
def customer_gap_to_average_fanout(m: SalesModel) -> DataFrame:
    """Gap to the rounded mean over customer ids with lines repeated per customer row."""
    return customer_gap_to_average(m, fanout=True)
