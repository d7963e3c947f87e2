"""How many different customers bought in any period, from stored daily summaries.

Each day's customers are kept as a sketch (HyperLogLog) of a few kilobytes at most.
Sketches can be merged, and merging overlapping periods counts nobody twice, so any
period is answered from the days' sketches without reading a line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.model import SalesModel
from ledgerline.sources.tables import new_work_folder, read_table, write_table

#: Binary logarithm of a sketch's registers: a standard error of 0.8 per cent.
SKETCH_SIZE = 14
PERIODS = (7, 30, 90, 365)
TABLE = "daily_customers"


def daily_customers(lines: DataFrame) -> DataFrame:
    """A sketch of the customers of each day with order lines."""
    known = lines.where("customer_id is not null and order_date is not null")
    return known.groupBy(F.col("order_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")
    )


def store_daily_customers(lines: DataFrame, namespace: str) -> None:
    write_table(daily_customers(lines), namespace, TABLE)


def customers_between(spark: SparkSession, namespace: str, first: dt.date, last: dt.date) -> int:
    """About how many different customers bought from the first day to the last."""
    days = read_table(spark, namespace, TABLE).where(F.col("day").between(first, last))
    merged = days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n")).first()
    return merged.n or 0


def active_by_day(days: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Customers of the periods that end with each day, from the days' sketches.

    Sketches of 2, 4, 8 and so on days are merged from two of half the length; a
    period is the union of the two longest that fit at its ends.  There is one row
    for each day of the calendar, however many customers there are, so one task
    can hold them all.
    """
    span = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    merged = span.join(days, "day", "left")
    in_order = Window.orderBy("day")

    def union(a: str, days_back: int):
        """What the sketch holds, or held so many days ago."""
        before = F.lag(a, days_back).over(in_order)
        return F.coalesce(F.hll_union(a, before), a, before)

    length, found = 1, []
    for period in sorted(periods):
        while 2 * length <= period:
            merged = merged.withColumn("customers", union("customers", length))
            length *= 2
        merged = merged.withColumn(f"_{period}", F.hll_sketch_estimate(union("customers", period - length)))
        found.append(
            F.struct(
                F.lit(period).alias("period_days"),
                F.coalesce(f"_{period}", F.lit(0).cast("long")).alias("customers_approx"),
            )
        )
    return merged.select("day", F.inline(F.array(*found)))


def active_customers(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Customers of the week, month, quarter and year up to each day, within 5 per cent.

    Writes the days' sketches as table ``daily_customers`` and reads them back.
    """
    ns = namespace or new_work_folder(spark, "activity")
    store_daily_customers(SalesModel.load(spark, folder).lines, ns)
    return active_by_day(read_table(spark, ns, TABLE))
