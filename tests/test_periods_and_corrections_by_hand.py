"""Reports over periods, discounts, returns and corrections, against figures worked out by hand."""

import datetime as dt
from decimal import Decimal as D
from ledgerline.plans import corrections as R
from ledgerline.plans import sales as S
from ledgerline.plans.model import SalesModel
from test_cross_selling_and_names import raw_rows

DAY = dt.date


def records(spark, *rows, **shared):
    """Made-up records; each has a number, an order and a load time unless it says otherwise."""
    known = {"loaded_at": dt.datetime(2024, 1, 1), "product_id": "P", "category": "Home", "sub_category": "Lamps"}
    rows = [{"row_id": i, "order_id": f"O{i}"} | known | shared | r for i, r in enumerate(rows)]
    money = ("sales", "profit", "discount")
    return raw_rows(spark, [{k: D(v) if k in money else v for k, v in r.items()} for r in rows])


def all_rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: [(x is None, x) for x in r])


def test_subtotals(spark):
    raw = records(
        spark,
        {"order_id": "A", "customer_id": "C", "region": "East", "order_date": "1/1/2020", "sales": "10"},
        {"order_id": "B", "customer_id": "C", "region": "East", "order_date": "1/1/2021", "sales": "20"},
        {"order_id": "B", "product_id": None, "order_date": "1/1/2021", "sales": "5"},
    )
    got = {tuple(r)[:6]: (r.customers, r.orders, r.total_sales) for r in S.sales_subtotals(SalesModel(raw)).collect()}
    assert len(got) == 1 + 2 + 2 + 2 + 2 + 3 + 3 + 3
    assert got[False, False, False, None, None, None] == (1, 2, D("35.00"))
    assert got[True, False, False, "East", None, None] == (1, 2, D("30.00"))
    assert got[True, False, False, None, None, None] == (0, 1, D("5.00"))
    assert got[False, True, True, None, "Home", 2021] == (1, 1, D("20.00"))
    assert S.sales_subtotals(SalesModel(raw.limit(0))).count() == 0


def test_books_at_each_month_end(spark):
    """Two records give one line; first one, then the other is corrected to the same new line."""
    line = {"order_id": "A", "order_date": "1/2/2021", "profit": "1"}
    at = lambda month, day: dt.datetime(2021, month, day)
    raw = records(
        spark, line | {"row_id": 1, "sales": "10", "loaded_at": at(1, 5)}, line | {"row_id": 2, "sales": "10", "loaded_at": at(2, 3)}
    )
    late = records(
        spark, line | {"row_id": 1, "sales": "15", "loaded_at": at(3, 10)}, line | {"row_id": 2, "sales": "15", "loaded_at": at(5, 1)}
    )
    books = R.sales_as_reported(SalesModel(raw, late))
    assert [(r.as_of, r.year, r.month, r.lines, r.total_sales) for r in books.orderBy("as_of").collect()] == [
        (DAY(2021, 1, 31), 2021, 1, 1, D("10.00")),
        (DAY(2021, 2, 28), 2021, 1, 1, D("10.00")),
        (DAY(2021, 3, 31), 2021, 1, 2, D("25.00")),
        (DAY(2021, 4, 30), 2021, 1, 2, D("25.00")),
        (DAY(2021, 5, 31), 2021, 1, 1, D("15.00")),
    ]


def test_restated_months(spark):
    raw = records(spark, {"order_date": "1/2/2021", "sales": "10", "profit": "1"})
    late = records(
        spark,
        {"order_date": "1/2/2021", "sales": "15", "profit": "2"},
        {"order_date": "2/2/2021", "sales": "7", "profit": "1"},
        loaded_at=dt.datetime(2024, 2, 1),
    )
    assert [tuple(map(str, r)) for r in all_rows(R.restated_months(SalesModel(raw, late)))] == [
        ("2021", "1", "10.00", "15.00", "5.00", "1.00", "2.00", "1.00", "1", "1"),
        ("2021", "2", "0.00", "7.00", "7.00", "0.00", "1.00", "1.00", "1", "0"),
    ]


def test_segment_history(spark):
    days = [("1/1/2020", "Retail"), ("2/1/2020", "Retail"), ("3/1/2020", "Business"), ("4/1/2020", "Retail")]
    raw = records(spark, *[{"order_date": d, "segment": s} for d, s in days], customer_id="C")
    assert all_rows(R.customer_segment_history(SalesModel(raw, raw.limit(0)))) == [
        ("C", "Business", DAY(2020, 3, 1), DAY(2020, 4, 1)),
        ("C", "Retail", DAY(2020, 1, 1), DAY(2020, 3, 1)),
        ("C", "Retail", DAY(2020, 4, 1), None),
    ]
