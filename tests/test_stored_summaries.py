"""Tables kept for later reports: lines in buckets, daily customers, and records to give away."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerline.plans.activity import PERIODS, TABLE, active_customers, customers_between
from ledgerline.plans.corrections import latest_versions
from ledgerline.plans.customers import customer_totals
from ledgerline.plans.model import SalesModel
from ledgerline.plans.sharing import CROWD, DETAILS, share_order_lines, shared_lines
from ledgerline.plans.stored_lines import stored_customer_totals
from ledgerline.sources.tables import RAW_SCHEMA, read_raw, read_table
from oracle import data_dir


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_totals_over_buckets_shuffle_no_lines(spark, workdir):
    folder = data_dir("odd")
    for _ in range(2):  # the second run replaces the first one's table
        got = stored_customer_totals(spark, folder, "bucket_test", workdir)
        assert rows(got) == rows(customer_totals(spark, folder))
    per_order = SalesModel(read_raw(spark, folder), lines=spark.table("bucket_test")).customer_orders()
    assert "Exchange" not in per_order._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE bucket_test")


def test_active_customers(spark, workdir):
    folder = data_dir("sf0.01")
    bought = defaultdict(set)
    known = SalesModel.load(spark, folder).lines.where("customer_id is not null and order_date is not null")
    for r in known.select("order_date", "customer_id").distinct().collect():
        bought[r.order_date].add(r.customer_id)
    got = {(r.day, r.period_days): r.customers_approx for r in active_customers(spark, folder, workdir).collect()}
    days = [min(bought) + dt.timedelta(i) for i in range((max(bought) - min(bought)).days + 1)]
    assert got.keys() == {(d, p) for d in days for p in PERIODS}

    def exact(last, n):
        return len(set().union(*[bought.get(last - dt.timedelta(i), set()) for i in range(n)]))

    for day in days[::23] + days[:10] + days[-1:]:
        for n in PERIODS:
            assert abs(got[day, n] - exact(day, n)) <= max(1, 0.05 * exact(day, n))
    assert "customer_id" not in read_table(spark, workdir, TABLE).columns
    a, z = days[100], days[333]
    assert abs(customers_between(spark, workdir, a, z) - exact(z, 234)) <= 0.05 * exact(z, 234)
    assert customers_between(spark, workdir, dt.date(1999, 1, 1), dt.date(1999, 2, 1)) == 0


def told_by_hand(records, crowd=CROWD):
    now = {r.row_id: {c: r[c] for c in DETAILS} for r in records}
    who = {r.row_id: (r.customer_id or "").strip() or None for r in records}

    def small():
        groups = defaultdict(set)
        for i, told in now.items():
            groups[tuple(told.values())].add(who[i])
        return {i for i, told in now.items() if len(groups[tuple(told.values())] - {None}) < crowd}

    for column in DETAILS:
        for i in small():
            now[i][column] = None
    out = small()
    return {i: tuple(told[c] for c in DETAILS) for i, told in now.items() if i not in out}


def test_shared_lines_single_nobody_out(spark):
    for folder in map(data_dir, ("odd", "sf0.001")):
        raw = read_raw(spark, folder)
        got = shared_lines(raw, b"a secret made up for the test").collect()
        records = latest_versions(raw).collect()
        assert {r.row_id: tuple(r[c] for c in DETAILS) for r in got} == told_by_hand(records)
        assert len(got) == len({r.row_id for r in got}) > 0
        ids = {r.row_id: (r.customer_id and r.customer_id.strip() or None, r.order_id) for r in records}
        for column, place in (("customer_key", 0), ("order_key", 1)):
            pairs = {(ids[r.row_id][place], r[column]) for r in got}
            assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
            assert all((a is None) == (b is None) for a, b in pairs)


def test_pseudonyms_are_keyed_hashes(spark):
    import hashlib
    import hmac

    fields = {"row_id": 1, "order_id": "O", "customer_id": " é ", "loaded_at": dt.datetime(2024, 1, 1)}
    raw = spark.createDataFrame([tuple(fields.get(f.name) for f in RAW_SCHEMA.fields)], RAW_SCHEMA)
    (row,) = shared_lines(raw, b"key", crowd=1).collect()
    assert row.customer_key == hmac.new(b"key", "customer:é".encode(), hashlib.sha256).hexdigest()
    one, two = (share_order_lines(spark, data_dir("sf0.001")).agg(F.max("order_key")).first()[0] for _ in range(2))
    assert one != two
