"""Customer masters, recommendations, repairs and named tables, checked against plain Python."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from oracle import data_dir
from ledgerline.plans import identity, jobs, repair
from ledgerline.plans.customers import customer_totals
from ledgerline.plans.model import SalesModel
from ledgerline.sources.tables import RAW_SCHEMA, read_raw, read_table


def _row(row_id, **fields):
    """A raw row made up for the test."""
    row = {
        "row_id": row_id, "order_id": f"O{row_id}", "order_date": "1/2/2021", "customer_id": f"C{row_id}",
        "customer_name": "Ann", "segment": "Retail", "city": "Town", "state": "ST", "postal_code": "01234",
        "region": "East", "product_id": "P1", "product_name": "Tray", "sales": Decimal(10), "quantity": 1,
        "profit": Decimal(1), "discount": Decimal(0), "loaded_at": dt.datetime(2021, 1, row_id),
    }
    return tuple((row | fields).get(c) for c in RAW_SCHEMA.names)


def test_master_takes_the_newest_whole_address(spark):
    rows = [
        _row(1),
        _row(2, city=" ", region="West"),  # newest name, but no whole address
        _row(3, customer_id="C9", customer_name="Bob", segment=None),
    ]
    got = identity.customer_master(SalesModel(spark.createDataFrame(rows, RAW_SCHEMA))).orderBy("cluster_id").collect()
    assert [tuple(r) for r in got] == [
        ("C1", ["C1", "C2"], "Ann", "Retail", "Town", "ST", "01234", "East", 2, Decimal(20)),
        ("C9", ["C9"], "Bob", None, "Town", "ST", "01234", "East", 1, Decimal(10)),
    ]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_masters_hold_every_customer_and_all_sales(spark, name):
    m = SalesModel.load(spark, data_dir(name))
    masters = identity.customer_master(m).collect()
    totals = {r.customer_id: r.total_sales for r in customer_totals(m).collect()}
    assert Counter(i for r in masters for i in r.customer_ids) == Counter(list(totals))
    assert sum(r.total_sales or 0 for r in masters) == sum(v or 0 for v in totals.values())
    assert all(r.customer_ids == sorted(r.customer_ids) for r in masters)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repairing_twice_changes_nothing_more(spark, workdir, name):
    folder = data_dir(name)
    repaired = repair.repair_raw_rows(spark, folder, workdir)
    assert repaired.count() == read_raw(spark, folder).select("row_id", "loaded_at").distinct().count()
    assert read_table(spark, workdir, "repair_log").count() > 0
    assert repair.repair_rows(repaired).where("size(changes) > 0").count() == 0


def test_named_tables_are_replaced_and_described(spark, workdir):
    folder = data_dir("odd")
    first = sorted(map(tuple, jobs.publish_catalog_tables(spark, folder, workdir).collect()))
    assert sorted(map(tuple, jobs.publish_catalog_tables(spark, folder, workdir).collect())) == first
    assert spark.table("order_rows").count() == read_raw(spark, folder).count()
    assert ("order_rows", 1, "row_id", "bigint", spark.table("order_rows").count()) in first
    jobs.publish_catalog_tables(spark, data_dir("sf0.001"), workdir)
    assert spark.sql("select * from order_rows").count() == read_raw(spark, data_dir("sf0.001")).count()
