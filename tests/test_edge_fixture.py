"""Ten hand-made order rows covering the traps of the sales model.

The rows are made up for the test.  They contain a customer with three
addresses (C1), two customers with one name (C1, C5), a duplicate line (rows 5
and 6), tied totals (C3, C4), tied best lines (O1, O2), a product with two
names (P3), half-cent values (row 9), a zero-sales group (P4) and dates that
sort wrongly as text (rows 1-3).
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import customers as C
from ledgerline.plans import profile as P
from ledgerline.plans import sales as S
from ledgerline.plans.model import SalesModel
from ledgerline.sources.tables import RAW_SCHEMA

# row_id, order_id, order_date, customer_id, name, segment, city, region, product_id, product_name,
# category, sub_category, sales, quantity, profit  (made up for the test)
ROWS = [
    (1, "O1", "12/30/2020", "C1", "Ada", "Consumer", "Alder", "West", "P1", 'Café 12" tray, oak', "Home", "Kitchen", "100", 1, "10"),
    (2, "O2", "1/5/2021", "C1", "Ada", "Consumer", "Birch", "West", "P2", "Pen", "Office", "Writing", "100", 2, "20"),
    (3, "O3", "10/2/2021", "C1", "Ada", "Consumer", "Cedar", "East", "P1", 'Café 12" tray, oak', "Home", "Kitchen", "50", 1, "-5"),
    (4, "O4", "2/1/2021", "C2", "Bo", "Corporate", "Dale", "South", "P1", 'Café 12" tray, oak', "Home", "Kitchen", "150", 1, "15"),
    (5, "O4", "2/1/2021", "C2", "Bo", "Corporate", "Dale", "South", "P2", "Pen", "Office", "Writing", "150", 3, "30"),
    (6, "O4", "2/1/2021", "C2", "Bo", "Corporate", "Dale", "South", "P2", "Pen", "Office", "Writing", "150", 3, "30"),
    (7, "O5", "3/1/2021", "C3", "Cy", "Consumer", "Elm", "East", "P3", "Lamp", "Home", "Lighting", "200", 1, "40"),
    (8, "O6", "3/1/2021", "C4", "Di", "Consumer", "Fir", "Central", "P3", "Desk lamp", "Home", "Lighting", "200", 1, "-40"),
    (9, "O7", "4/1/2021", "C5", "Ada", "Corporate", "Gum", "South", "P2", "Pen", "Office", "Writing", "1.005", 1, "-0.005"),
    (10, "O8", "4/2/2021", "C6", "Ed", "Consumer", "Hazel", "West", "P4", "Leaflet", "Office", "Samples", "0", 1, "0"),
]


def raw_rows(spark, rows):
    out = []
    loaded = dt.datetime(2022, 1, 1, 2, 0)
    for r in rows:
        (rid, oid, od, cid, name, seg, city, region, pid, pname, cat, sub, sales, qty, profit) = r
        out.append(
            (rid, oid, od, od, "Standard", cid, name, seg, "US", city, city, "00501", region, pid, cat, sub, pname,
             Decimal(sales), qty, Decimal("0"), Decimal(profit), loaded)
        )
    return spark.createDataFrame(out, RAW_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return SalesModel(raw_rows(spark, ROWS))


def by(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_row_counts(model):
    assert by(P.row_counts(model), "tbl", "rows") == {
        "order_rows": (10,), "customers": (8,), "products": (5,), "order_lines": (9,)
    }


def test_half_cents_round_away_from_zero(model):
    row = model.lines.where("order_id = 'O7'").first()
    assert (row.sales, row.profit) == (Decimal("1.01"), Decimal("-0.01"))


def test_lines_above_average(model, spark):
    got = C.lines_above_average(model).collect()
    assert len(got) == 4 and {r.avg_sales for r in got} == {Decimal("105.67")}
    assert C.lines_above_average_fanout(model).count() == 6


def test_largest_line_ties_go_to_smallest_order(model):
    got = by(C.largest_line_per_customer(model), "customer_id", "order_id", "highest_order_sales")
    assert got["C1"] == ("O1", Decimal("100.00")) and got["C2"] == ("O4", Decimal("150.00"))


def test_customer_totals_each_line_once(model):
    got = by(C.customer_totals(model), "customer_id", "total_sales")
    assert [got[c][0] for c in ["C1", "C2", "C3", "C4", "C5", "C6"]] == [
        Decimal(x) for x in ["250.00", "300.00", "200.00", "200.00", "1.01", "0.00"]
    ]
    fan = by(C.customer_totals_fanout(model), "customer_id", "total_sales")
    assert fan["C1"] == (Decimal("750.00"),)


def test_thresholds(model):
    above = C.customers_above_average(model).collect()
    assert {r.customer_id for r in above} == {"C1", "C2", "C3", "C4"}
    assert {r.avg_total_sales for r in above} == {Decimal("158.50")}
    gap = C.customer_gap_to_average(model).collect()
    assert {r.customer_id for r in gap} == {"C1", "C2", "C3", "C4"}


@pytest.mark.parametrize("strategy", ["distributed", "window"])
def test_ranking_ties(model, strategy):
    rows = C.customer_ranking(model, strategy=strategy).collect()
    got = {r.customer_id: (r.sales_rank, r.dense_rank, r.quartile) for r in rows}
    assert got == {
        "C2": (1, 1, 1), "C1": (2, 2, 1), "C3": (3, 3, 2), "C4": (3, 3, 2), "C5": (5, 4, 3), "C6": (6, 5, 4)
    }


@pytest.mark.parametrize("strategy", ["hierarchical", "window"])
def test_purchase_sequence_uses_dates_not_text(model, strategy):
    rows = C.purchase_sequence(model, strategy=strategy).where("customer_id = 'C1'").collect()
    seq = sorted((r.order_sequence, r.order_id, r.running_total) for r in rows)
    assert seq == [(1, "O1", Decimal("100.00")), (2, "O2", Decimal("200.00")), (3, "O3", Decimal("250.00"))]
    fan = C.purchase_sequence_fanout(model, strategy=strategy).where("customer_id = 'C1'").collect()
    assert len(fan) == 9 and max(r.running_total for r in fan) == Decimal("750.00")


def test_top_and_bottom_cut_ties_by_id(model):
    assert [r.customer_id for r in C.top_customers(model, 3).orderBy("rank", "customer_id").collect()] == ["C2", "C1", "C3"]
    bottom = C.bottom_customers(model, 3).orderBy("rank_from_bottom").collect()
    assert [r.customer_id for r in bottom] == ["C6", "C5", "C3"]
    assert {r.customer_id for r in C.top_ranked_customers(model).collect()} == {"C1", "C2", "C3", "C4"}


def test_scorecard_line_mean(model):
    got = by(C.customer_scorecard(model), "customer_id", "avg_order_value")
    assert got["C1"] == (Decimal("83.33"),)


def test_single_orders_and_best_orders(model):
    assert {r.customer_id for r in C.single_order_customers(model).collect()} == {"C2", "C3", "C4", "C5", "C6"}
    best = by(C.largest_order_per_customer(model), "customer_id", "best_order_id", "highest_order_value")
    assert best["C1"] == ("O1", Decimal("100.00")) and best["C2"] == ("O4", Decimal("300.00"))


def test_categories_years_regions(model):
    cat = {(r.category, r.sub_category): r for r in S.category_profitability(model).collect()}
    assert cat[("Home", "Lighting")].total_sales == Decimal("400.00")
    assert cat[("Office", "Samples")].profit_margin_pct is None
    years = by(S.yearly_trend(model), "year", "orders", "total_sales")
    assert years == {2020: (1, Decimal("100.00")), 2021: (7, Decimal("851.01"))}
    regions = by(S.regional_performance(model), "region", "total_sales")
    assert regions == {
        "South": (Decimal("301.01"),), "East": (Decimal("250.00"),), "Central": (Decimal("200.00"),), "West": (Decimal("200.00"),)
    }
    fan = by(S.regional_performance_fanout(model), "region", "total_sales")
    assert fan["West"] == (Decimal("500.00"),) and fan["East"] == (Decimal("450.00"),)


def test_totals_reconcile(model):
    missing = by(P.totals_reconciliation(model), "view", "missing")
    assert all(v == (Decimal("0.00"),) for v in missing.values())


def test_two_thresholds_differ(spark):
    # Totals 1.00, 1.01 and 1.01 (made up for the test): two exceed the exact mean, none the rounded one.
    rows = [
        (i, f"O{i}", "1/1/2021", f"C{i}", f"N{i}", "Consumer", "X", "West", "P1", "Pen", "Office", "Writing", s, 1, "0")
        for i, s in [(1, "1.00"), (2, "1.01"), (3, "1.01")]
    ]
    m = SalesModel(raw_rows(spark, rows))
    assert C.customers_above_average(m).count() == 2
    assert C.customer_gap_to_average(m).count() == 0


def test_bad_input_is_tolerated(spark):
    # NULL customer id, NULL sales and an unparseable date (made up for the test).
    rows = [
        (1, "O1", "13/45/2020", None, "A", "Consumer", "X", "West", "P1", "Pen", "Office", "Writing", "5", 1, "1"),
        (2, "O2", "1/1/2021", "C2", "B", "Consumer", "X", "West", "P1", "Pen", "Office", "Writing", "5", 1, "1"),
    ]
    raw = raw_rows(spark, rows)
    raw = raw.withColumn("sales", raw.sales * (raw.row_id - 1))
    m = SalesModel(raw.union(raw.limit(0)))
    assert C.customer_totals(m).count() == 1
    assert S.yearly_trend(m).count() == 2


def test_empty_input(spark):
    m = SalesModel(spark.createDataFrame([], RAW_SCHEMA))
    assert C.customer_ranking(m).count() == 0
    assert P.row_counts(m).count() == 4


def test_fanout_reproduces_repeated_lines(model):
    above = C.customers_above_average(model, fanout=True).collect()
    assert {r.customer_id for r in above} == {"C1", "C2"} and {r.avg_total_sales for r in above} == {Decimal("241.84")}
    assert {r.customer_id for r in C.customer_gap_to_average(model, fanout=True).collect()} == {"C1", "C2"}
    ranking = C.customer_ranking(model, fanout=True).collect()
    got = sorted((r.sales_rank, r.dense_rank, r.quartile, r.customer_id, r.region) for r in ranking)
    assert got == [
        (1, 1, 1, "C1", "West"), (2, 2, 1, "C2", "South"), (3, 3, 2, "C1", "East"), (4, 4, 2, "C3", "East"),
        (4, 4, 3, "C4", "Central"), (6, 5, 3, "C5", "South"), (7, 6, 4, "C6", "West"),
    ]
    assert {r.customer_id for r in C.top_ranked_customers(model, fanout=True).collect()} == {"C1", "C2", "C3", "C4"}
    card = C.customer_scorecard(model, fanout=True).where("customer_id = 'C1'").collect()
    assert len(card) == 2 and {r.avg_order_value for r in card} == {Decimal("83.33")}
    assert [r.customer_id for r in C.top_customers(model, 3, fanout=True).orderBy("rank").collect()] == ["C1", "C2", "C3"]
    assert [r.customer_id for r in C.bottom_customers(model, 3, fanout=True).orderBy("rank_from_bottom").collect()] == [
        "C6", "C5", "C3"
    ]
    cat = {(r.category, r.sub_category): r for r in S.category_profitability(model, fanout=True).collect()}
    assert cat[("Home", "Lighting")].total_sales == Decimal("800.00")
    assert cat[("Office", "Samples")].profit_margin_pct is None
    regions = by(S.regional_performance(model, fanout=True), "region", "total_sales")
    assert regions == {
        "West": (Decimal("500.00"),), "East": (Decimal("450.00"),), "South": (Decimal("301.01"),), "Central": (Decimal("200.00"),)
    }
