"""Customer identity resolution: ids that likely belong to one customer.

Two customer ids are linked when some row of each has the same normalised
name (Unicode NFC, case-folded, blanks collapsed) at the same postal code;
clusters are the connected groups of links.  The cluster id is the smallest
customer id of the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL
from ledgerline.functions.text import name_key
from ledgerline.operators.components import connected_components
from ledgerline.operators.joins import salted_join
from ledgerline.plans.model import SalesModel, query
from ledgerline.sources.tables import pin


def _named_places(m: SalesModel) -> DataFrame:
    """Distinct customer ids with the key of a name and the postal code that some row has with them."""
    usable = m.raw.dropna(subset=["customer_id", "customer_name", "postal_code"])
    # Normalise each distinct name once rather than once per row.
    names = usable.select("customer_name").distinct().withColumn("name_key", name_key("customer_name"))
    places = usable.select("customer_id", "customer_name", "postal_code").distinct().join(names, "customer_name")
    return places.select("customer_id", "name_key", "postal_code").distinct()


@query
def customer_identity_clusters(m: SalesModel) -> DataFrame:
    """Every customer id with its cluster id and cluster size."""
    ids = m.raw.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("entity")).distinct()
    links = _named_places(m).select(F.col("customer_id").alias("entity"), F.struct("name_key", "postal_code").alias("key"))
    comp = connected_components(ids, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("entity").alias("customer_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def _one_slip_apart(a: str, b: str) -> Column:
    """True if adding, removing, replacing or swapping with its neighbour one character turns ``a`` into ``b``."""
    swapped = F.expr(
        f"exists(sequence(1, greatest(char_length({a}) - 1, 1)), i -> {b} = concat("
        f"substring({a}, 1, i - 1), substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2)))"
    )
    return (F.col(a) != F.col(b)) & ((F.levenshtein(a, b, 1) == 1) | swapped)


@query
def misspelt_customers(m: SalesModel) -> DataFrame:
    """Pairs of customer ids at one postal code whose names differ by one typing slip, unless known to belong together.

    Names one slip apart are equal once the right character is left out of each, or of
    the longer one.  So each name is looked up under all its shortened forms, and only
    names that share one at a postal code are compared.
    """
    places = pin(_named_places(m))
    names = places.select("postal_code", "name_key").distinct()
    shortened = F.expr(
        "transform(sequence(1, greatest(char_length(name_key), 1)),"
        " i -> concat(substring(name_key, 1, i - 1), substring(name_key, i + 1)))"
    )
    forms = names.withColumn("_form", F.explode(F.array_distinct(F.concat(F.array("name_key"), shortened))))
    a, b = (forms.select("postal_code", "_form", F.col("name_key").alias(n)) for n in ("_a", "_b"))
    slips = (
        a.join(b, ["postal_code", "_form"]).where(F.col("_a") < F.col("_b")).select("postal_code", "_a", "_b").distinct()
    ).where(_one_slip_apart("_a", "_b"))

    def with_id(rows: DataFrame, name: str, customer: str) -> DataFrame:
        return rows.join(places.select("postal_code", F.col("name_key").alias(name), F.col("customer_id").alias(customer)), ["postal_code", name])

    both = with_id(with_id(slips, "_a", "_ca"), "_b", "_cb").where(F.col("_ca") != F.col("_cb"))
    ordered = both.select(
        F.least("_ca", "_cb").alias("customer_a"),
        F.greatest("_ca", "_cb").alias("customer_b"),
        F.when(F.col("_ca") < F.col("_cb"), F.struct(F.col("_a").alias("a"), F.col("_b").alias("b")))
        .otherwise(F.struct(F.col("_b").alias("a"), F.col("_a").alias("b")))
        .alias("_names"),
    )
    pairs = ordered.groupBy("customer_a", "customer_b").agg(F.min("_names").alias("_names"))
    clusters = customer_identity_clusters(m).select("customer_id", "cluster_id")
    for side in ("a", "b"):
        own = clusters.select(F.col("customer_id").alias(f"customer_{side}"), F.col("cluster_id").alias(f"_cluster_{side}"))
        pairs = pairs.join(own, f"customer_{side}")
    return pairs.where("_cluster_a <> _cluster_b").select(
        "customer_a", "customer_b", F.col("_names.a").alias("name_a"), F.col("_names.b").alias("name_b")
    )


def _filled(*columns: str):
    """True where none of the columns is NULL or blank."""
    return F.forall(F.array(*columns), lambda c: F.coalesce(c.rlike(r"(?U)\S"), F.lit(False)))


@query
def customer_master(m: SalesModel) -> DataFrame:
    """One record per cluster of customer ids: its ids, newest name, segment and whole address, and lifetime sales.

    Rows are reduced to one per customer id, and lines to one per order, before
    they meet the clusters.
    """
    address = ["city", "state", "postal_code", "region"]
    newest = {"customer_name": ["customer_name"], "segment": ["segment"], "address": address}
    per_id = (
        m.raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*[F.max(F.when(_filled(*cols), F.struct("loaded_at", "row_id", *cols))).alias(k) for k, cols in newest.items()])
    )
    clusters = customer_identity_clusters(m).select("customer_id", "cluster_id")
    people = (
        clusters.join(per_id, "customer_id")
        .groupBy("cluster_id")
        .agg(F.sort_array(F.collect_set("customer_id")).alias("customer_ids"), *[F.max(k).alias(k) for k in newest])
    )
    sales = (
        salted_join(m.customer_orders(), clusters, "customer_id", m.raw_rows_per("customer_id"))
        .groupBy("cluster_id", "order_id")
        .agg(F.sum("order_sales").alias("_s"))
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("_s").cast(TOTAL).alias("total_sales"))
    )
    return people.join(sales, "cluster_id", "left").select(
        "cluster_id",
        "customer_ids",
        "customer_name.customer_name",
        "segment.segment",
        *[F.col(f"address.{c}") for c in address],
        "orders",
        "total_sales",
    )
