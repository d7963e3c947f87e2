"""Scheduled jobs that write tables: model build, reload, publishing, quarantine, merges.

A namespace is a folder of tables.  Every table is written all-or-nothing
(:func:`ledgerline.sources.tables.write_table`), which is what makes the jobs
restartable: after a stop at any point each table is either complete or
absent, complete tables are kept and missing ones are rebuilt.

Each job has a DataFrame-level form (``*_into``: inputs and a namespace) and a
``(spark, folder)`` form that reads the source tables and, unless given a
namespace, writes into a fresh folder under the session's shared work folder.
The ``(spark, folder)`` forms return what they wrote, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import behaviour, customers, pricing, profile, quality, sales
from ledgerline.plans.corrections import latest_versions
from ledgerline.plans.model import SalesModel, build_customers, build_order_lines, build_products
from ledgerline.plans.profile import counts_of
from ledgerline.plans.quality import clean_rows, quarantine_reasons
from ledgerline.sources.tables import (
    RAW_COLUMNS,
    current_version,
    new_work_folder,
    read_raw,
    read_table,
    table_exists,
    tasks_for,
    write_table,
)

RAW_TABLE = "order_rows"
MODEL_TABLES = ("customers", "products", "order_lines")
_BUILDERS = {"customers": build_customers, "products": build_products, "order_lines": build_order_lines}


def _namespace(spark: SparkSession, namespace: str | None, purpose: str) -> str:
    return namespace or new_work_folder(spark, purpose)


def load_raw_into(raw: DataFrame, namespace: str) -> None:
    """Replace the namespace's raw table with ``raw``."""
    write_table(raw.select(*RAW_COLUMNS), namespace, RAW_TABLE, replace=True)


def model_row_counts(raw: DataFrame, namespace: str) -> DataFrame:
    """Row counts of the raw table and the three model tables as they stand."""
    spark = raw.sparkSession
    return counts_of([(RAW_TABLE, raw), *((name, read_table(spark, namespace, name)) for name in MODEL_TABLES)])


def build_model_into(raw: DataFrame, namespace: str, replace: bool = False) -> DataFrame:
    """Create each model table from ``raw`` where absent (or always, with ``replace``).

    Safe to rerun after a stop: a table is complete or absent, never partial.
    """
    for name in MODEL_TABLES:
        if replace or not table_exists(raw.sparkSession, namespace, name):
            write_table(_BUILDERS[name](raw), namespace, name, replace=replace)
    return model_row_counts(raw, namespace)


def current_raw(spark: SparkSession, folder: str, namespace: str) -> DataFrame:
    """The namespace's raw table if it has one of its own, else that of ``folder``, read in place."""
    if table_exists(spark, namespace, RAW_TABLE):
        return read_table(spark, namespace, RAW_TABLE).select(*RAW_COLUMNS)
    return read_raw(spark, folder)


def build_sales_model(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Entry job: create the customers, products and order_lines tables where absent; report row counts."""
    ns = _namespace(spark, namespace, "sales-model")
    return build_model_into(current_raw(spark, folder, ns), ns)


def restart_model_build(spark: SparkSession, namespace: str) -> DataFrame:
    """Rerun the model build over a namespace whose previous build may have stopped midway."""
    return build_model_into(read_table(spark, namespace, RAW_TABLE), namespace)


def reload_raw_and_rebuild(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Build over ``order_rows``, then replace the raw table with ``late_rows`` and rebuild every model table."""
    ns = _namespace(spark, namespace, "reload")
    build_sales_model(spark, folder, ns)
    load_raw_into(read_raw(spark, folder, "late_rows"), ns)
    return build_model_into(read_table(spark, ns, RAW_TABLE), ns, replace=True)


def _model_table(spark: SparkSession, folder: str, name: str, namespace: str | None) -> DataFrame:
    ns = _namespace(spark, namespace, name)
    write_table(_BUILDERS[name](read_raw(spark, folder)), ns, name, replace=True)
    return read_table(spark, ns, name)


def customers_table(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Write the customers table (distinct customer-and-address tuples) and return it."""
    return _model_table(spark, folder, "customers", namespace)


def products_table(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Write the products table (distinct product tuples) and return it."""
    return _model_table(spark, folder, "products", namespace)


def order_lines_table(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Write the order_lines fact and return it."""
    return _model_table(spark, folder, "order_lines", namespace)


def model_from_namespace(raw: DataFrame, namespace: str) -> SalesModel:
    """A :class:`SalesModel` over the tables that a model build wrote from ``raw``."""
    spark = raw.sparkSession
    return SalesModel(
        raw,
        lines=read_table(spark, namespace, "order_lines"),
        customers=read_table(spark, namespace, "customers"),
        products=read_table(spark, namespace, "products"),
    )


# Reports of the scheduled run, by output table name.
REPORTS = {
    "customer_totals": customers.customer_totals,
    "customer_scorecard": customers.customer_scorecard,
    "customer_ranking": customers.customer_ranking,
    "top_customers": customers.top_customers,
    "bottom_customers": customers.bottom_customers,
    "single_order_customers": customers.single_order_customers,
    "customers_above_average": customers.customers_above_average,
    "customer_gap_to_average": customers.customer_gap_to_average,
    "largest_order_per_customer": customers.largest_order_per_customer,
    "largest_line_per_customer": customers.largest_line_per_customer,
    "category_profitability": sales.category_profitability,
    "yearly_trend": sales.yearly_trend,
    "yearly_growth": sales.yearly_growth,
    "monthly_sales_trend": sales.monthly_sales_trend,
    "regional_performance": sales.regional_performance,
    "segment_performance": sales.segment_performance,
    "customer_rfm_scores": behaviour.customer_rfm_scores,
    "cohort_retention": behaviour.cohort_retention,
    "dataset_profile": profile.dataset_profile,
    "totals_reconciliation": profile.totals_reconciliation,
    "lines_above_average": customers.lines_above_average,
    "purchase_sequence": customers.purchase_sequence,
    "top_ranked_customers": customers.top_ranked_customers,
    "line_value_summary": profile.line_value_summary,
    "customer_value_summary": profile.customer_value_summary,
    "revenue_concentration": profile.revenue_concentration,
    "customer_category_mix": sales.customer_category_mix,
    "top_products_per_category": sales.top_products_per_category,
    "largest_orders_by_category": sales.largest_orders_by_category,
    "region_category_matrix": sales.region_category_matrix,
    "state_performance": sales.state_performance,
    "discount_profitability": sales.discount_profitability,
    "customer_order_intervals": behaviour.customer_order_intervals,
    "new_vs_returning_by_month": behaviour.new_vs_returning_by_month,
    "customer_churn_flags": behaviour.customer_churn_flags,
    "customer_trailing_sales": behaviour.customer_trailing_sales,
    "customer_addresses": quality.customer_addresses,
    "category_seasonality": sales.category_seasonality,
    "sales_subtotals": sales.sales_subtotals,
    "ship_mode_margin": sales.ship_mode_margin,
    "discount_band_elasticity": pricing.discount_band_elasticity,
}


def check_counts(counts: DataFrame) -> None:
    """Stop a run whose model cannot come from its raw table: no table may outgrow it, none may be empty alone."""
    rows = {r.tbl: r.rows for r in counts.collect()}
    for name in MODEL_TABLES:
        if rows[name] > rows[RAW_TABLE] or (rows[name] == 0) != (rows[RAW_TABLE] == 0):
            raise RuntimeError(f"{name} has {rows[name]} rows for {rows[RAW_TABLE]} raw ones: rebuild the model")


def full_sales_report(
    spark: SparkSession, folder: str, namespace: str | None = None, parallel_reports: int = 4
) -> DataFrame:
    """The whole scheduled run: build the model, check counts, then write every report.

    Reports read the materialised model tables, so the raw rows are
    de-duplicated once.  Up to ``parallel_reports`` reports are computed at
    the same time (Spark runs jobs from several threads side by side), which
    keeps the cluster busy while small reports finish.  Returns (report, rows)
    for each table written, counted from what was written.
    """
    ns = _namespace(spark, namespace, "sales-report")
    counts = build_sales_model(spark, folder, ns)
    write_table(counts, f"{ns}/reports", "row_counts", replace=True)
    check_counts(read_table(spark, f"{ns}/reports", "row_counts"))
    raw = current_raw(spark, folder, ns)
    model = model_from_namespace(raw, ns)
    # Kept by order, as most reports add lines up by order first: they find them in place.
    lines = model.lines.repartition(tasks_for(raw), "order_id").persist()
    # Spark knows where kept lines are once all of them are.
    lines.count()
    model = SalesModel(raw, lines=lines, customers=model.customers, products=model.products)

    def write_report(item):
        name, report = item
        write_table(report(model), f"{ns}/reports", name, replace=True)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
            list(pool.map(write_report, REPORTS.items()))
    finally:
        lines.unpersist()
    names = ["row_counts", *REPORTS]
    return counts_of([(n, read_table(spark, f"{ns}/reports", n)) for n in names]).select(
        F.col("tbl").alias("report"), "rows"
    )


def publish_order_lines_by_year(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the order lines partitioned by order year (replacing earlier output); count per partition.

    Undated lines go to the NULL-year partition.  The rows are counted from the
    files read back.
    """
    ns = _namespace(spark, target, "published")
    lines = SalesModel.load(spark, folder).lines.withColumn("year", F.year("order_date"))
    write_table(lines, ns, "order_lines_by_year", replace=True, partition_by=["year"])
    back = read_table(spark, ns, "order_lines_by_year")
    return back.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("lines"))


def split_quarantine_into(raw: DataFrame, namespace: str) -> None:
    """Write ``quarantine`` (rows with reasons) and ``clean_rows`` (the rest) into ``namespace``."""
    flagged = quarantine_reasons(raw)
    write_table(
        flagged.where(F.size("reasons") > 0).select("row_id", "order_id", "loaded_at", "reasons"),
        namespace,
        "quarantine",
    )
    write_table(clean_rows(raw), namespace, "clean_rows")


def quarantine_invalid_rows_job(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Split the raw rows into a quarantine table and a clean raw table; return the quarantine."""
    ns = _namespace(spark, namespace, "quarantine")
    split_quarantine_into(read_raw(spark, folder), ns)
    return read_table(spark, ns, "quarantine")


def merge_late_rows_job(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Upsert the correction batch into the current record table and return the new table.

    The merged table becomes current only once it is complete, so readers see
    the old or the new version, never a mix, and a rerun starts from the last
    merged one.
    """
    ns = _namespace(spark, namespace, "records")
    merged = latest_versions(current_raw(spark, folder, ns), read_raw(spark, folder, "late_rows"))
    write_table(merged, ns, RAW_TABLE, replace=True)
    return read_table(spark, ns, RAW_TABLE).select(*RAW_COLUMNS)


def order_lines_after_corrections_job(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Merge the correction batch, then replace order_lines with lines rebuilt from the current records."""
    ns = _namespace(spark, namespace, "corrected")
    current = merge_late_rows_job(spark, folder, ns)
    write_table(build_order_lines(current), ns, "order_lines", replace=True)
    return read_table(spark, ns, "order_lines")


def publish_catalog_tables(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Store the raw and model tables under their names in the current catalog database, and describe them.

    The files lie in ``namespace``, by default a folder of the warehouse.  A name
    that exists is pointed at the new files once they are complete, so SQL readers
    find the old or the new table at any time.  Returns per table and column its
    position, type and number of filled values, as read back by name.
    """
    ns = namespace or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/sales_tables"
    load_raw_into(read_raw(spark, folder), ns)
    build_model_into(read_table(spark, ns, RAW_TABLE), ns, replace=True)
    described = []
    for name in (RAW_TABLE, *MODEL_TABLES):
        files = current_version(spark, ns, name)
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{files}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=files, source="parquet")
        table = spark.table(name)
        columns = [
            F.struct(
                F.lit(name).alias("tbl"),
                F.lit(i).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count(field.name).alias("filled"),
            )
            for i, field in enumerate(table.schema.fields, 1)
        ]
        described.append(table.agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionAll, described)
