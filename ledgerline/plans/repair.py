"""Repairing raw rows from other rows: missing ids and postal codes, diverging names and regions.

The usual value for a clue is its most frequent one over all rows, the smallest
of equally frequent ones.  A second repair changes nothing.

What to change is found from the few columns that repairs read and write; whole
rows are moved once, to meet their copies and their changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import filled
from ledgerline.sources.tables import RAW_COLUMNS, new_work_folder, pin, read_raw, read_table, write_table

ROW = ("row_id", "loaded_at")
REPAIRED = ("customer_id", "customer_name", "region", "postal_code", "product_id")
#: What repairs read, and what they leave alone.
CLUES = (*REPAIRED, "order_id", "state", "city", "product_name")
OTHERS = tuple(c for c in RAW_COLUMNS if c not in (*ROW, *CLUES))

#: A clue that more than one in so many rows hold is frequent: its usual value goes to the rows.
FREQUENT_SHARE = 1000


def with_usual(rows: DataFrame, value: str, *clue: str, only_missing: bool = False) -> DataFrame:
    """Those ``rows`` whose ``value`` is not the usual one of their ``clue`` columns, with that as ``new_value``.

    Rows without a usual value are left out, with ``only_missing`` also those that have a value.
    """
    known = F.when(filled(value).isNotNull(), F.struct(-F.col("_n"), F.col(value).alias("value")))
    usual = (
        rows.dropna(subset=list(clue))
        .groupBy(*clue, value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*clue)
        .agg(F.min(known).getField("value").alias("new_value"), F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_values"))
        # Where all rows agree there is nothing to change.
        .where((F.col("_values") > 1) & F.col("new_value").isNotNull())
        .drop("_values")
    )
    usual = pin(usual)
    frequent = F.col("_n") * FREQUENT_SHARE > rows.agg(F.count(F.lit(1))).scalar()
    few, rest = F.broadcast(usual.where(frequent).drop("_n")), usual.where(~frequent).drop("_n")
    asked = rows.where(filled(value).isNull()) if only_missing else rows
    # Only rows with a rare clue are shuffled by it.
    found = asked.join(few, list(clue)).unionByName(asked.join(few, list(clue), "left_anti").join(rest, list(clue)))
    return found.where(~F.col(value).eqNullSafe(F.col("new_value")))


def _changes(clues: DataFrame) -> DataFrame:
    """Row, column and new value of each change but the trimming of customer ids."""
    clues = clues.withColumn("customer_id", filled("customer_id"))
    ids = with_usual(clues.select(*ROW, "order_id", "customer_id", "customer_name"), "customer_id", "order_id", only_missing=True)
    # Names follow the repaired customer id.
    named = clues.where(F.col("customer_id").isNotNull()).select(*ROW, "customer_id", "customer_name")
    named = named.unionByName(ids.select(*ROW, F.col("new_value").alias("customer_id"), "customer_name"))
    found = {
        "customer_id": ids,
        "customer_name": with_usual(named, "customer_name", "customer_id"),
        "region": with_usual(clues.select(*ROW, "state", "region"), "region", "state"),
        "postal_code": with_usual(
            clues.select(*ROW, "state", "city", "postal_code"), "postal_code", "state", "city", only_missing=True
        ),
        "product_id": with_usual(
            clues.select(*ROW, "product_name", "product_id"), "product_id", "product_name", only_missing=True
        ),
    }
    parts = [rows.select(*ROW, F.lit(c).alias("column"), "new_value") for c, rows in found.items()]
    return reduce(DataFrame.unionByName, parts)


def repair_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows, repaired, with ``changes``: column, old and new value of each change.

    Customer ids lose outer white space and, where missing, come from their order;
    names follow the customer id and regions the state; missing postal codes come
    from the state and city, missing product ids from the product name.
    """
    # Of rows equal in ROW the smallest counts, here and below, should they differ elsewhere.
    clues = raw.select(*ROW, F.struct(*CLUES).alias("_row")).repartition(*ROW).groupBy(*ROW).agg(F.min("_row").alias("_row"))
    work = new_work_folder(raw.sparkSession, "repair")
    write_table(clues.select(*ROW, "_row.*"), work, "clues")
    changes = _changes(read_table(raw.sparkSession, work, "clues"))
    rows = raw.select(*ROW, F.struct(*CLUES, *OTHERS).alias("_row")).unionByName(changes, allowMissingColumns=True)
    new = {c: F.max(F.when(F.col("column") == c, F.col("new_value"))) for c in REPAIRED}
    rows = (
        rows.repartition(*ROW)
        .groupBy(*ROW)
        .agg(F.min("_row").alias("_row"), *[value.alias(f"_new_{c}") for c, value in new.items()])
        .select(*ROW, "_row.*", *[f"_new_{c}" for c in REPAIRED])
        .withColumns({f"_old_{c}": F.col(c) for c in REPAIRED})
        .withColumn("customer_id", filled("customer_id"))
        .withColumns({c: F.coalesce(f"_new_{c}", c) for c in REPAIRED})
    )
    change = [
        F.when(
            ~F.col(c).eqNullSafe(F.col(f"_old_{c}")),
            F.struct(F.lit(c).alias("column"), F.col(f"_old_{c}").alias("old_value"), F.col(c).alias("new_value")),
        )
        for c in REPAIRED
    ]
    return rows.select(*RAW_COLUMNS, F.array_compact(F.array(*change)).alias("changes"))


def repair_raw_rows(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Write the table ``repaired_rows`` and, one row per changed value, ``repair_log``; return the repaired rows."""
    ns = namespace or new_work_folder(spark, "repair")
    write_table(repair_rows(read_raw(spark, folder)), ns, "repaired_rows")
    repaired = read_table(spark, ns, "repaired_rows")
    write_table(repaired.select("row_id", "loaded_at", F.inline("changes")), ns, "repair_log")
    return repaired.select(*RAW_COLUMNS)
