"""Reading CSV export files directly, and normalising column names."""

from decimal import Decimal

import pytest

from ledgerline.sources.csv_files import normalize_columns, read_sales_csv

HEADER = "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
# Records made up for the test: a quoted comma and doubled quotes, a Latin-1
# accent, a blank line, a record with a missing field.
LINES = [
    HEADER,
    '1,O1,12/30/2020,12/30/2020,Standard,C1,Ada,Consumer,US,Alder,Alder,00501,West,P1,Home,Kitchen,"Café 12"" tray, oak",100,1,0,10',
    "",
    "2,O2,1/5/2021,1/5/2021,Standard,C1,Ada,Consumer,US,Birch,Birch,00501,West,P2,Office,Writing,Pen,1.005,2,0,-0.005",
    "3,O3,1/5/2021,1/5/2021,Standard,C1,Ada,Consumer,US,Birch,Birch,00501,West,P2,Office,Writing,Pen,1,2,0",
]


def test_read_sales_csv(spark, workdir):
    with open(f"{workdir}/export.csv", "wb") as fh:
        fh.write("\r\n".join(LINES).encode("latin-1"))
    rows = {r.row_id: r for r in read_sales_csv(spark, workdir).collect()}
    assert rows[1].product_name == 'Café 12" tray, oak' and rows[1].postal_code == "00501"
    assert rows[2].sales == Decimal("1.0050") and rows[2].order_date == "1/5/2021"
    assert rows[1]._malformed is None and rows[3]._malformed is not None


def test_each_file_has_its_own_layout(spark, workdir):
    swapped = HEADER.replace("Sales", "?").replace("Profit", "SALES").replace("?", "profit")
    record = "{},O,1/5/2021,,,C,A,,,,,,,P,,,Pen,{},2,0,{}"
    for name, lines in {
        "a": [HEADER, record.format(1, "10", "3"), record.format(2, "ten", "3")],
        "b": [swapped, record.format(3, "3", "10")],
        "c": ["Some,Other,File", record.format(4, "10", "3")],
    }.items():
        with open(f"{workdir}/{name}.csv", "w") as fh:
            fh.write("\n".join(lines))
    rows = {r.row_id: r for r in read_sales_csv(spark, workdir).collect()}
    assert (rows[1].sales, rows[1].profit, rows[1]._malformed) == (10, 3, None)
    assert (rows[3].sales, rows[3].profit, rows[3]._malformed) == (10, 3, None)
    assert rows[2].sales is None and rows[2]._malformed == "unreadable: sales"
    assert "no header" in rows[None]._malformed


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "` Sub-Category ` int, `Order ID` int")
    assert normalize_columns(df).columns == ["sub_category", "order_id"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`Order ID` int, `order_id` int"))
