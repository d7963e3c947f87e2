"""Large tables are dealt among more tasks, and whole rows are moved no more often than needed."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.plans.corrections import latest_versions
from ledgerline.plans.model import SalesModel, build_order_lines
from ledgerline.plans.sharing import shared_lines
from ledgerline.plans.upkeep import start_model
from ledgerline.sources import tables
from ledgerline.sources.tables import RAW_SCHEMA, read_raw

ROWS = 600


@pytest.fixture
def folder(spark, workdir):
    """Made-up order rows, two to an order."""

    def record(i):
        known = {"row_id": i, "order_id": f"O{i // 2}", "order_date": "1/5/2024", "customer_id": f"C{i % 50}"}
        known |= {"product_id": f"P{i % 7}", "region": "West", "loaded_at": dt.datetime(2024, 1, 6)}
        return tuple(known.get(f.name) for f in RAW_SCHEMA.fields)

    rows = spark.createDataFrame([record(i) for i in range(ROWS)], RAW_SCHEMA)
    rows.coalesce(1).write.parquet(f"{workdir}/order_rows.parquet")
    return workdir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [build_order_lines, latest_versions])
def test_larger_files_fill_more_tasks(spark, folder, monkeypatch, build):
    raw = read_raw(spark, folder)
    few = build(raw).rdd.getNumPartitions()
    monkeypatch.setattr(tables, "TASK_BYTES", 200)
    assert few == spark.sparkContext.defaultParallelism < 20 < build(raw).rdd.getNumPartitions()


def test_only_wanted_columns_of_records_are_moved(spark, folder):
    segments = latest_versions(read_raw(spark, folder), columns=["row_id", "segment"])
    assert segments.columns == ["row_id", "segment"] and "product_name" not in plan(segments)


def test_shared_lines_compare_records_once(spark, folder):
    raw = read_raw(spark, folder)
    shared = shared_lines(raw, b"made up for this test", crowd=1)
    assert shared.count() == ROWS and not set(shared.inputFiles()) & set(raw.inputFiles())


def test_a_kept_model_starts_with_one_reading(spark, folder, workdir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(region):
        read.add(1)
        return region

    start_model(read_raw(spark, folder).withColumn("region", counted("region")), f"{workdir}/model")
    assert read.value == ROWS


def test_reports_find_the_lines_of_an_order_together(spark, folder, monkeypatch):
    plans = []

    def lines_per_order(m):
        orders = m.lines.groupBy("sale_region", "order_id").count()
        plans.append(plan(orders))
        return orders

    monkeypatch.setattr(jobs, "REPORTS", {"lines_per_order": lines_per_order})
    written = {r.report: r.rows for r in jobs.full_sales_report(spark, folder).collect()}
    assert written["lines_per_order"] == ROWS // 2
    assert "ENSURE_REQUIREMENTS" not in plans[0]
