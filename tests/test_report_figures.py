"""Sales, behaviour and quality reports against figures worked out by hand from ten made-up rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import model as M
from ledgerline.plans import sales as S
from test_edge_fixture import ROWS, by, raw_rows


@pytest.fixture(scope="module")
def model(spark):
    return M.SalesModel(raw_rows(spark, ROWS))


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_periods(model):
    months = rows(S.monthly_sales_trend(model), "year", "month", "orders", "lines", "units", "total_sales", "total_profit")
    assert (2021, 3, 2, 2, 2, D("400.00"), D("0.00")) in months and len(months) == 6
    # Nothing to compare the first year with.
    assert rows(S.yearly_growth(model), "year", "prev_year_sales", "growth_pct") == {
        (2020, None, None), (2021, D("100.00"), D("751.0"))
    }
    home = S.category_seasonality(model).where("category = 'Home' and year = 2021")
    assert rows(home, "month", "month_sales", "share_pct") == {
        (2, D("150.00"), D("25.0")), (3, D("400.00"), D("66.7")), (10, D("50.00"), D("8.3"))
    }


def test_discounts_segments_and_ship_modes(model):
    discounts = rows(S.discount_profitability(model), "lines", "loss_lines", "total_sales", "total_profit", "margin_pct")
    assert discounts == {(9, 3, D("951.01"), D("69.99"), D("7.4"))}
    # 301.01 over two customers is half a cent more than 150.50.
    assert rows(S.segment_performance(model), "segment", "customers", "orders", "total_sales", "sales_per_customer") == {
        ("Consumer", 4, 6, D("650.00"), D("162.50")), ("Corporate", 2, 2, D("301.01"), D("150.51"))
    }
    assert rows(S.ship_mode_margin(model), "segment", "lines", "total_sales", "total_profit", "margin_pct") == {
        ("Consumer", 6, D("650.00"), D("25.00"), D("3.8")), ("Corporate", 3, D("301.01"), D("44.99"), D("14.9"))
    }


def test_orders_and_baskets(model):
    orders = by(S.order_totals(model), "order_id", "lines", "units", "order_sales", "order_profit")
    assert orders["O4"] == (2, 4, D("300.00"), D("45.00"))
    assert rows(S.basket_size_distribution(model), "lines_per_order", "orders", "avg_order_sales") == {
        (1, 7, D("93.00")), (2, 1, D("300.00"))
    }
    assert rows(S.product_pairs_in_orders(model, min_orders=1), "product_a", "product_b", "orders", "support_pct") == {
        ("P1", "P2", 1, 12.5)
    }


def test_products_and_categories(model):
    # A customer whose sales come to nothing has no shares.
    mix = rows(S.customer_category_mix(model), "customer_id", "category", "share_pct")
    assert {("C1", "Home", D("60.0")), ("C1", "Office", D("40.0")), ("C6", "Office", None)} <= mix
    assert rows(S.top_products_per_category(model, max_rank=1), "category", "product_name", "total_sales") == {
        ("Home", "Desk lamp", D("400.00")), ("Office", "Pen", D("251.01"))
    }
    # Gain and loss of the lamp cancel out.
    assert S.loss_making_products(model).count() == 0
    assert by(S.region_category_matrix(model), "region", "home_sales", "office_sales", "other_sales") == {
        "West": (D("100.00"), D("100.00"), D("0.00")), "East": (D("250.00"), D("0.00"), D("0.00")),
        "South": (D("150.00"), D("151.01"), D("0.00")), "Central": (D("200.00"), D("0.00"), D("0.00")),
    }


@pytest.mark.parametrize("share", [1, 4, 1000])
def test_labels_do_not_depend_on_how_frequent_an_id_is(model, monkeypatch, share):
    monkeypatch.setattr(M, "FREQUENT_SHARE", share)
    # An order is named like a product here: it must not get that product's label.
    lines = model.lines.withColumn("order_id", F.when(F.col("order_id") == "O1", "P3").otherwise(F.col("order_id")))
    got = model.with_labels(lines.withColumn("product_id", F.when(F.col("product_id") != "P4", F.col("product_id"))),
                            M.product_labels(model.raw), "product_id")
    labels = {"P1": 'Café 12" tray, oak', "P2": "Pen", "P3": "Desk lamp", None: None}
    found = got.select("product_id", "product_name").collect()
    assert len(found) == 9 and all(r.product_name == labels[r.product_id] for r in found)
