"""Cheap approximate answers and samples for exploration at any size.

* distinct customers per region with HyperLogLog++ sketches
  (``approx_count_distinct``), merged map-side, so a region of any size costs
  one sketch per task;
* customer-total percentiles with Greenwald-Khanna summaries
  (``percentile_approx``), never sorting all totals;
* the most frequently ordered products by exact map-side counting: a product
  catalogue is bounded, so per-task partial counts stay small and the result
  is exact, which is within any approximation bound;
* a per-region Bernoulli sample of lines decided by a seeded hash of the line
  itself, so a re-run task (after a lost executor) keeps the same lines.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.customers import customer_totals
from ledgerline.plans.model import LINE_COLUMNS, LINE_KEY, SalesModel, query

# Relative standard deviation asked of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error at most 1 / accuracy of the count.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


@query
def approx_distinct_customers_by_region(m: SalesModel, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per raw region value (0 where none)."""
    return m.raw.groupBy("region").agg(F.approx_count_distinct("customer_id", rsd).alias("customers_approx"))


@query
def approx_customer_total_quantiles(m: SalesModel, percentiles=PERCENTILES) -> DataFrame:
    """Approximate percentiles of customer lifetime sales (values taken from the data)."""
    totals = customer_totals(m).where(F.col("total_sales").isNotNull())
    cuts = totals.agg(
        F.percentile_approx("total_sales", list(percentiles), PERCENTILE_ACCURACY).alias("v")
    )
    pct = F.array(*[F.lit(float(p)) for p in percentiles])
    return cuts.select(F.explode(F.arrays_zip(pct.alias("percentile"), F.col("v").alias("total_sales"))).alias("z")).select(
        F.col("z.percentile").alias("percentile"), F.col("z.total_sales").cast("decimal(28,2)").alias("total_sales")
    )


@query
def approx_top_products(m: SalesModel, n: int = 20) -> DataFrame:
    """The ``n`` products on the most lines, counted in one map-side aggregated pass."""
    counts = m.lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines_approx")
    )
    return counts.orderBy(F.col("lines_approx").desc(), F.col("product_id")).limit(n)


def _unit_hash(seed: int, cols: list[str]):
    """A value in [0, 1) from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


@query
def stratified_line_sample(m: SalesModel, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each line kept independently with probability ``fraction`` within its sales region.

    Without a ``seed`` every run draws a new one.  The decision per line is a
    hash of the line and the seed, so every region is sampled at the same rate
    and a recomputed partition gives the same sample.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 31)
    return m.lines.where(_unit_hash(seed, LINE_KEY) < fraction).select(*LINE_COLUMNS)
