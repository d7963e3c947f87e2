"""The refund audit over made-up sales and returns that land in any order."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.streaming.refunds import RETURNS_SCHEMA, RefundAudit
from test_cross_selling_and_names import raw_rows

DAY = dt.date(2021, 5, 1)
# order, product, units, sales
SALES = [
    ("A", "p", 2, "20"), ("A", "p", 2, "20"), ("A", "p", 1, "10"), ("A", None, 1, "1"),
    ("B", "p", 1, "10"), ("C", "p", None, "10"), ("D", "p", 1, "9.99"), ("E", "p", 5, "50"),
]
# number, order, product, units, refund
RETURNS = [
    (1, "A", "p", 3, "30"), (1, "A", "p", 3, "30"), (2, "B", "p", 2, None), (3, "C", "p", 9, "5"),
    (4, "D", "p", 1, "9.985"), (5, "D", "p", None, "0.005"), (6, "Z", "p", 1, "1"), (7, "A", None, 9, "9"),
]
FLAGGED = [("B", "p", 1, 2, D("10.00"), D("0.00"), DAY), ("D", "p", 1, 1, D("9.99"), D("10.00"), DAY)]


def tables(spark):
    sales = raw_rows(
        spark,
        [
            {"row_id": i, "order_id": o, "product_id": p, "quantity": n, "sales": D(s), "loaded_at": dt.datetime(2021, 1, 1)}
            for i, (o, p, n, s) in enumerate(SALES)
        ],
    )
    rows = [(i, o, p, DAY, n, D(m) if m else None, None) for i, o, p, n, m in RETURNS]
    return sales, spark.createDataFrame(rows, RETURNS_SCHEMA)


@pytest.mark.parametrize("order", ["sales first", "returns first", "mixed"])
def test_same_result_whichever_stream_is_ahead(spark, workdir, order):
    sales, returns = tables(spark)
    audit = RefundAudit(spark, f"{workdir}/sales", f"{workdir}/returns", f"{workdir}/state", files_per_batch=1)
    for wave in (0, 1):
        part = {
            "sales first": (F.lit(wave == 0), F.lit(wave == 1)),
            "returns first": (F.lit(wave == 1), F.lit(wave == 0)),
            "mixed": (F.col("row_id") % 2 == wave, F.col("return_id") % 2 == wave),
        }[order]
        sales.where(part[0]).write.mode("append").parquet(f"{workdir}/sales")
        returns.where(part[1]).write.mode("append").parquet(f"{workdir}/returns")
        audit.run()
    assert sorted(map(tuple, audit.flagged().collect())) == FLAGGED
    audit.run()
    assert audit.flagged().count() == 2


def test_flags_are_taken_back(spark, workdir):
    """Of order A only one unit was known to be sold when three came back."""
    sales, returns = tables(spark)
    audit = RefundAudit(spark, f"{workdir}/sales", f"{workdir}/returns", f"{workdir}/state")
    sales.where("order_id = 'A' and quantity = 1").write.parquet(f"{workdir}/sales")
    returns.where("order_id = 'A'").write.parquet(f"{workdir}/returns")
    audit.run()
    assert [r.units_sold for r in audit.flagged().collect()] == [1]
    sales.where("order_id = 'A' and quantity = 2").write.mode("append").parquet(f"{workdir}/sales")
    audit.run()
    assert audit.flagged().count() == 0
