import datetime as dt
import random
from collections import Counter

import pytest

from ledgerline.plans.corrections import latest_versions
from ledgerline.plans.model import build_customers, build_order_lines, build_products
from ledgerline.plans.upkeep import compact_model, current_records, kept_table, start_model, take_in, update_sales_model
from ledgerline.plans.upkeep_sql import UPDATE_SALES_MODEL_SQL
from ledgerline.sources.tables import RAW_SCHEMA, read_raw
from oracle import assert_same, data_dir

BUILDERS = {"customers": build_customers, "products": build_products, "order_lines": build_order_lines}


def rows(df):
    return Counter(map(tuple, df.collect()))


def assert_rebuilt(spark, namespace, records):
    """The kept tables equal those built anew from the records."""
    for name, build in BUILDERS.items():
        assert rows(kept_table(spark, namespace, name)) == rows(build(records)), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same(update_sales_model(spark, path), path, UPDATE_SALES_MODEL_SQL)


def test_pieces_in_any_order_equal_a_rebuild(spark, workdir):
    raw, late = (read_raw(spark, data_dir("odd"), t) for t in ("order_rows", "late_rows"))
    start_model(raw, workdir)
    assert_rebuilt(spark, workdir, raw)
    merged = latest_versions(raw, late)
    take_in(late.where("row_id % 3 = 1"), workdir)
    take_in(late.where("row_id % 3 <> 1 and day(loaded_at) > 10"), workdir)
    compact_model(spark, workdir)
    take_in(late.where("row_id % 3 <> 1 and day(loaded_at) <= 10"), workdir)
    assert_rebuilt(spark, workdir, merged)
    again = {r.tbl: r for r in take_in(late, workdir).collect()}
    assert all(r.rows_added == r.rows_removed == 0 and r.rows_before == r.rows_after for r in again.values())
    compact_model(spark, workdir)
    assert_rebuilt(spark, workdir, merged)
    assert rows(current_records(spark, workdir)) == rows(merged)


def record(row_id, day, **fields):
    """A made-up raw record."""
    known = {"row_id": row_id, "order_id": "O", "customer_id": "C", "product_id": "P", "loaded_at": dt.datetime(2024, 1, day)}
    return tuple((known | fields).get(f.name) for f in RAW_SCHEMA.fields)


def test_a_line_goes_with_its_last_record(spark, workdir):
    frame = lambda *records: spark.createDataFrame(list(records), RAW_SCHEMA)
    regions = lambda: sorted((r.quantity, r.sale_region) for r in kept_table(spark, workdir, "order_lines").collect())
    two = [record(1, 1, quantity=1, region="B"), record(2, 1, quantity=1, region="A")]
    start_model(frame(*two), workdir)
    assert regions() == [(1, "A")]
    take_in(frame(record(2, 2, quantity=5, region="A")), workdir)
    assert regions() == [(1, "B"), (5, "A")]
    report = take_in(frame(record(1, 3, quantity=5, region="C"), record(1, 2, quantity=9)), workdir).collect()
    assert regions() == [(5, "A")]
    assert [tuple(r) for r in report if r.tbl == "order_lines"] == [("order_lines", 2, 0, 1, 1)]


def test_a_stopped_batch_is_taken_in_again(spark, workdir):
    """Files of an unfinished write, here made by hand, don't count."""
    import glob
    import os

    raw = spark.createDataFrame([record(1, 1, quantity=1)], RAW_SCHEMA)
    batch = spark.createDataFrame([record(i, 5, quantity=i) for i in range(random.Random(1).randint(5, 9))], RAW_SCHEMA)
    start_model(raw, workdir)
    take_in(batch, workdir)
    (done,) = glob.glob(f"{workdir}/generation-*/moves/version-*/_SUCCESS")
    os.unlink(done)
    assert_rebuilt(spark, workdir, raw)
    take_in(batch, workdir)
    assert_rebuilt(spark, workdir, latest_versions(raw, batch))
