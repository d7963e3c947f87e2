"""Keeping the sales model current without building it anew.

A model row (a customer, product or order line) stands for all current records that
give it.  The kept tables count those records, so a correction batch has to touch
only the rows that its own records gave before or give now: one comes in with its
first record and goes with its last.

A kept model lies in generations.  Each has base tables, which are never changed, and
a log of moves: for every corrected record its old version with sign -1 and its new
one with sign 1.  Taking in a batch means adding its moves, one write that holds for
all three tables at once; so after a stop a batch is either in or not, and running it
again ends the same way.  Readers add up the moves for the few rows they touch.
:func:`compact_model` folds the moves into the base tables of a new generation.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.corrections import latest_versions
from ledgerline.plans.model import CUSTOMER_COLUMNS, LINE_KEY, PRODUCT_COLUMNS, line_fields
from ledgerline.sources.tables import (
    RAW_COLUMNS,
    Files,
    append_rows,
    new_work_folder,
    read_log,
    read_raw,
    read_table,
    table_exists,
    tasks_for,
    write_table,
)

#: The columns that tell a model row from others of its table.
KEYS = {"customers": CUSTOMER_COLUMNS, "products": PRODUCT_COLUMNS, "order_lines": LINE_KEY}


def _generations(spark: SparkSession, namespace: str) -> list[str]:
    names = Files(spark, namespace).list_names(namespace)
    return sorted(f"{namespace}/{n}" for n in names if n.startswith("generation-"))


def _current_generation(spark: SparkSession, namespace: str) -> str:
    """The newest generation whose last table, the records, is complete."""
    for generation in reversed(_generations(spark, namespace)):
        if table_exists(spark, generation, "records"):
            return generation
    raise FileNotFoundError(f"no kept model in {namespace}")


def _write_generation(tables: dict[str, DataFrame], records: DataFrame, namespace: str) -> None:
    folder = f"{namespace}/generation-{len(_generations(records.sparkSession, namespace)):08d}"
    for name, rows in tables.items():
        write_table(rows, folder, name)
    write_table(records, folder, "records")


def _given(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per model row ``given``, the number of records that give it by their region, and whether it ``was`` there."""
    by_region = rows.groupBy(*keys, "_region").agg(F.sum("_n").alias("_n"), F.max("_was").alias("_was"))
    return by_region.groupBy(*keys).agg(
        F.collect_list(F.struct("_region", "_n")).alias("given"), F.max("_was").alias("was")
    )


def _giving(records: DataFrame, name: str, n: str, was: bool) -> DataFrame:
    """The model row that each record gives, with its region and how often it counts."""
    rows = records.withColumn("_region", F.col("region")).withColumn("_n", F.expr(n).cast("long"))
    rows = line_fields(rows, "_region", "_n") if name == "order_lines" else rows.select(*KEYS[name], "_region", "_n")
    return rows.withColumn("_was", F.lit(was))


def _moved(base: DataFrame, moves: DataFrame, name: str) -> DataFrame:
    """``base`` with the moves added up.  Only rows that a move touches are grouped; the others pass through."""
    keys, change = KEYS[name], _giving(moves, name, "sign", False)
    touched = change.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    hit = base.join(touched, same, "left_semi").select(*keys, "was", F.inline("given"))
    hit = hit.select(*keys, "_region", "_n", F.col("was").alias("_was"))
    rest = base.join(touched, same, "left_anti")
    return rest.select(*keys, "given", "was").unionByName(_given(hit.unionByName(change), keys))


def _records_given() -> Column:
    return F.aggregate("given", F.lit(0).cast("long"), lambda total, x: total + x["_n"])


def start_model(raw: DataFrame, namespace: str) -> None:
    """Begin a kept model with the rows that any version of the raw records gives."""
    spark, tasks = raw.sparkSession, tasks_for(raw)
    # Whole records are moved once, to find the latest version of each, and then read for every table.
    latest_first = Window.partitionBy("row_id").orderBy(F.desc("loaded_at"), *[F.desc(c) for c in RAW_COLUMNS])
    versions = raw.select(*RAW_COLUMNS).repartition(tasks, "row_id")
    work = new_work_folder(spark, "versions")
    versions.withColumn("current", (F.row_number().over(latest_first) == 1).cast("int")).write.parquet(work)
    versions = spark.read.parquet(work)

    def rows(name: str) -> DataFrame:
        # Rows of older versions count nothing: they stay until the first batch is taken in.
        counted = _giving(versions, name, "current", True)
        # Few lines are alike, so there is little to add up before they are moved.
        counted = counted.repartition(tasks, "order_id") if name == "order_lines" else counted
        return _given(counted, KEYS[name]).drop("was")

    _write_generation({name: rows(name) for name in KEYS}, versions.where("current = 1").select(*RAW_COLUMNS), namespace)


def _rows(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """The model rows as they stand, with ``given`` and ``was``."""
    generation = _current_generation(spark, namespace)
    base, moves = read_table(spark, generation, name).withColumn("was", F.lit(True)), read_log(spark, generation, "moves")
    if moves is None:
        return base
    giving = F.filter("given", lambda x: x["_n"] > 0)
    rows = _moved(base, moves, name).select(*KEYS[name], giving.alias("given"), F.lit(True).alias("was"))
    return rows.where(F.size("given") > 0)


def kept_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """The customers, products or order_lines of a kept model as they stand now."""
    rows = _rows(spark, namespace, name)
    region = F.array_min("given._region").alias("sale_region")
    return rows.select(*KEYS[name], region) if name == "order_lines" else rows.select(*KEYS[name])


def current_records(spark: SparkSession, namespace: str) -> DataFrame:
    """The latest version of every record that a kept model has taken in."""
    generation = _current_generation(spark, namespace)
    base, moves = read_table(spark, generation, "records"), read_log(spark, generation, "moves")
    if moves is None:
        return base
    new = latest_versions(moves.where("sign = 1"))
    return base.join(new.select("row_id"), "row_id", "left_anti").select(*RAW_COLUMNS).unionByName(new)


def take_in(batch: DataFrame, namespace: str) -> DataFrame:
    """Bring a kept model up to date with a batch of new or corrected records.

    Records that are no newer than the known ones change nothing, so batches can
    come again, in pieces and in any order.  Returns per table its rows before and
    after, and those added and removed.
    """
    spark = batch.sparkSession
    before = {name: _rows(spark, namespace, name) for name in KEYS}
    new = latest_versions(batch)
    old = current_records(spark, namespace).join(new.select("row_id", F.col("loaded_at").alias("_at")), "row_id")
    newer = new.join(old.where("loaded_at >= _at").select("row_id"), "row_id", "left_anti")
    older = old.where("loaded_at < _at").select(*RAW_COLUMNS)
    moves = newer.withColumn("sign", F.lit(1)).unionByName(older.withColumn("sign", F.lit(-1)))
    # Written before they are read again: the report must see what the log has.
    work = new_work_folder(spark, "moves")
    moves.write.parquet(work)
    moves = spark.read.parquet(work)
    append_rows(moves, _current_generation(spark, namespace), "moves")

    def report(name: str) -> DataFrame:
        stays = _records_given() > 0
        return _moved(before[name], moves, name).agg(
            F.lit(name).alias("tbl"),
            F.count_if("was").alias("rows_before"),
            F.count_if(stays & ~F.col("was")).alias("rows_added"),
            F.count_if(F.col("was") & ~stays).alias("rows_removed"),
            F.count_if(stays).alias("rows_after"),
        )

    return reduce(DataFrame.unionAll, [report(name) for name in KEYS])


def compact_model(spark: SparkSession, namespace: str) -> None:
    """Fold all moves into the base tables of a new generation, so that readers have none to add up."""
    tables = {name: _rows(spark, namespace, name).drop("was") for name in KEYS}
    _write_generation(tables, current_records(spark, namespace), namespace)


def update_sales_model(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Take the correction batch ``late_rows`` into the model of ``order_rows``; report what changed per table.

    The model is started if ``namespace`` has none.
    """
    ns = namespace or new_work_folder(spark, "kept-model")
    if not any(table_exists(spark, g, "records") for g in _generations(spark, ns)):
        start_model(read_raw(spark, folder), ns)
    return take_in(read_raw(spark, folder, "late_rows"), ns)
