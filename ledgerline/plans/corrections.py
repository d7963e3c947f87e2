"""Merging a later correction batch into the current record table.

A record is identified by its ``row_id``; the version with the greatest
``loaded_at`` wins.  The merge is a single aggregation by ``row_id`` over both
inputs, so it is idempotent and order-free: merging a batch twice, or in
pieces in any order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date, utc_date
from ledgerline.functions.money import TOTAL
from ledgerline.plans.model import LINE_KEY, SalesModel, build_order_lines, line_fields, query
from ledgerline.sources.tables import RAW_COLUMNS, RECORD_COLUMNS, tasks_for


def latest_versions(*tables: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One row per row_id: the row with the greatest loaded_at across ``tables``.

    Only ``columns`` are moved and returned.
    """
    rows = reduce(DataFrame.unionByName, [t.select(*RAW_COLUMNS) for t in tables])
    payload = [c for c in RAW_COLUMNS if c in columns and c not in ("row_id", "loaded_at")]
    # Few records come twice, so sorting rows before they are moved would take memory for nothing.
    latest = rows.repartition(tasks_for(rows), "row_id").groupBy("row_id").agg(F.max(F.struct("loaded_at", *payload)).alias("_v"))
    return latest.select(*[c if c == "row_id" else F.col(f"_v.{c}").alias(c) for c in columns])


def _require_late(m: SalesModel) -> DataFrame:
    if m.late is None:
        raise ValueError("this report needs a correction batch (late_rows)")
    return m.late


@query
def merge_late_rows(m: SalesModel) -> DataFrame:
    """Current records after upserting the correction batch: latest version per row_id."""
    return latest_versions(m.raw, _require_late(m))


@query
def order_lines_after_corrections(m: SalesModel) -> DataFrame:
    """The order-line fact rebuilt from the current records after the merge."""
    return build_order_lines(merge_late_rows(m))


@query
def late_rows_change_log(m: SalesModel) -> DataFrame:
    """For each record the batch restates, the changed fields and old and new sales."""
    old = latest_versions(m.raw)
    new = latest_versions(_require_late(m))
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in RECORD_COLUMNS])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in RECORD_COLUMNS])
    j = o.join(n, F.col("o_row_id") == F.col("n_row_id"))
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in sorted(RECORD_COLUMNS)])
    )
    return (
        j.select(
            F.col("o_row_id").alias("row_id"),
            changed.alias("changed"),
            F.col("o_sales").alias("old_sales"),
            F.col("n_sales").alias("new_sales"),
        )
        .where(F.size("changed") > 0)
    )


@query
def restated_months(m: SalesModel) -> DataFrame:
    """Sales and profit of each month before and after the correction batch, with lines added and removed.

    Lines without a readable order date share one row.  Both sets of lines are
    told apart in a single grouping by the line key.
    """
    before = line_fields(m.raw).withColumn("_set", F.lit(1))
    after = line_fields(merge_late_rows(m)).withColumn("_set", F.lit(2))
    # Moved by order first: few lines of a file are alike, so there is little to add up before.
    both = before.unionByName(after).repartition("customer_id", "order_id")
    lines = both.groupBy(*LINE_KEY).agg(F.bit_or("_set").alias("_sets"))
    was, stays = F.col("_sets") != 2, F.col("_sets") != 1

    def total(c, where):
        return F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0)).cast(TOTAL)

    sums = lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        total("sales", was).alias("sales_before"),
        total("sales", stays).alias("sales_after"),
        total("profit", was).alias("profit_before"),
        total("profit", stays).alias("profit_after"),
        F.count(F.when(~was, 1)).alias("lines_added"),
        F.count(F.when(~stays, 1)).alias("lines_removed"),
    )
    return sums.select(
        "year",
        "month",
        "sales_before",
        "sales_after",
        (F.col("sales_after") - F.col("sales_before")).cast(TOTAL).alias("sales_change"),
        "profit_before",
        "profit_after",
        (F.col("profit_after") - F.col("profit_before")).cast(TOTAL).alias("profit_change"),
        "lines_added",
        "lines_removed",
    )


@query
def customer_segment_history(m: SalesModel) -> DataFrame:
    """Periods in which each customer belonged to a segment, from the current records' order dates.

    On a day with several segments, that of the greatest row id counts.  The last
    period of a customer has no end.
    """
    current = latest_versions(m.raw, _require_late(m), columns=["row_id", "customer_id", "segment", "order_date"])
    dated = current.select("customer_id", "segment", "row_id", parse_date("order_date").alias("valid_from"))
    days = (
        dated.dropna(subset=["customer_id", "segment", "valid_from"])
        .groupBy("customer_id", "valid_from")
        .agg(F.max_by("segment", "row_id").alias("segment"))
    )
    # One row per customer and day, however many lines the customer has.
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    starts = days.withColumn("_before", F.lag("segment").over(in_order)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("segment"))
    )
    return starts.select("customer_id", "segment", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


@query
def sales_as_reported(m: SalesModel) -> DataFrame:
    """Sales and profit of each order month as the books stood at every month end.

    A version of a record holds from the month it was loaded in until a month with a
    newer one; a line is in the books while any record's version gives it.  So each
    line comes and goes a few times at most, and running sums over these changes give
    all months' books without building any of them.
    """
    raw = m.raw.select(*RAW_COLUMNS).unionByName(_require_late(m).select(*RAW_COLUMNS))
    # In each month only a record's last version counts.
    versions = raw.withColumn("_since", _month_number(utc_date("loaded_at"))).groupBy("row_id", "_since")
    payload = [c for c in RAW_COLUMNS if c not in ("row_id", "loaded_at")]
    last = versions.agg(F.max(F.struct("loaded_at", *payload)).alias("_v"))
    next_one = F.lead("_since").over(Window.partitionBy("row_id").orderBy("_since"))
    months = raw.agg(*[_month_number(utc_date(f("loaded_at"))).cast("int").alias(n) for n, f in (("a", F.min), ("z", F.max))])
    end = months.select(F.col("z") + 1).scalar()
    held = last.select("_since", F.coalesce(next_one, end).alias("_until"), *[F.col(f"_v.{c}").alias(c) for c in payload])

    # Versions that give the same line without a break between them count once.
    spans = line_fields(held, "_since", "_until").groupBy(*LINE_KEY, "_since").agg(F.max("_until").alias("_until"))
    in_order = Window.partitionBy(*LINE_KEY).orderBy("_since")
    before = F.max("_until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = (
        spans.withColumn("_new", F.coalesce(F.col("_since") > before, F.lit(True)).cast("int"))
        .withColumn("_span", number)
        .groupBy(*LINE_KEY, "_span")
        .agg(F.min("_since").alias("_since"), F.max("_until").alias("_until"))
    )
    changes = (
        joined.select(
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            "sales",
            "profit",
            F.inline(
                F.array(
                    F.struct(F.col("_since").alias("_at"), F.lit(1).alias("_sign")),
                    F.struct(F.col("_until").alias("_at"), F.lit(-1).alias("_sign")),
                )
            ),
        )
        .groupBy("year", "month", "_at")
        .agg(F.sum("_sign").alias("lines"), *[F.sum(F.col(c) * F.col("_sign")).alias(c) for c in ("sales", "profit")])
    )
    # From here on there is a row for each pair of months at most.
    books = Window.partitionBy("year", "month").orderBy("_at")
    so_far = books.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stands = changes.select(
        "year",
        "month",
        F.sum("lines").over(so_far).alias("lines"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(TOTAL).alias(f"total_{c}") for c in ("sales", "profit")],
        F.col("_at").alias("_first"),
        (F.coalesce(F.lead("_at").over(books), end) - 1).alias("_last"),
    ).where("lines > 0 and _first <= _last")
    month_end = F.last_day(F.make_date((F.col("_m") / 12).cast("int"), F.col("_m") % 12 + 1, F.lit(1)))
    return stands.withColumn("_m", F.explode(F.sequence("_first", "_last"))).select(
        month_end.alias("as_of"), "year", "month", "lines", "total_sales", "total_profit"
    )
