"""Products bought together, in sets of any size."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import salted_join
from ledgerline.plans.model import SalesModel, query
from ledgerline.sources.tables import pin


@query
def basket_rules(m: SalesModel, min_orders: int = 3) -> DataFrame:
    """Which product customers ``added`` to those ``given`` in an order, for sets in ``min_orders`` orders or more.

    Sets are found by frequent-pattern growth, which forms none that is too rare.
    ``lift`` compares the share of orders with ``given`` that also hold ``added``
    with the share of all orders that do.
    """
    per_order = m.lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    baskets = pin(per_order.select(F.array_sort("items").alias("items")))
    n_orders = baskets.count()
    least = (min_orders - 0.5) / max(n_orders, min_orders)
    sets = FPGrowth(itemsCol="items", minSupport=least).fit(baskets.where(F.size("items") > 0)).freqItemsets
    sets = pin(sets.where(F.col("freq") >= min_orders).select(F.array_sort("items").alias("items"), "freq"))

    rules = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("added"))
    rules = rules.select(F.array_remove("items", F.col("added")).alias("given"), "added", F.col("freq").alias("orders"))
    # Whatever is in a frequent set is frequent itself, so both counts are there.
    with_given = sets.select(F.col("items").alias("given"), F.col("freq").alias("_given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("added"), F.col("freq").alias("_added"))
    counted = salted_join(rules.join(with_given, "given"), alone, "added", rules.groupBy("added").agg(F.count("*").alias("n")))
    confidence = F.col("orders") * 100.0 / F.col("_given")
    return counted.select(
        "given",
        "added",
        "orders",
        confidence.alias("confidence_pct"),
        (confidence / (F.col("_added") * 100.0 / n_orders)).alias("lift"),
    )
