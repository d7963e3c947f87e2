import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date
from ledgerline.functions.text import name_key
from ledgerline.sources.export_files import ParsedExport
from ledgerline.sources.tables import RECORD_COLUMNS


def test_months_and_days_have_two_digits_at_most(spark):
    texts = ["1/5/2021", "01/05/2021", "2021-01-05", "001/5/2021", "1/005/2021", "2021-1-5", "2/30/2021", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t")).collect()
    assert [r[0] for r in got] == [dt.date(2021, 1, 5)] * 3 + [None] * 5


def test_every_kind_of_blank_is_alike(spark):
    names = [("Ana  Mar\u00eda",), ("ana\u00a0mari\u0301a ",), ("\u2003ANA MAR\u00cdA",)]
    assert spark.createDataFrame(names, "n string").select(name_key("n")).distinct().count() == 1


def test_long_quoted_fields_are_read(spark):
    """Lines made up for the test: a very long field with quotes and commas, an open quote, a field too many."""
    name = 'x""y, ' * 10_000
    record = lambda i, product: f'{i},O,1/5/2021,,,C,A,,,,,,,P,,,{product},1,2,0,3'
    lines = [",".join(RECORD_COLUMNS), record(1, f'"{name}"'), record(2, '"open'), record(3, "Pen") + ",4"]
    rows = [("f", i + 1, line.encode()) for i, line in enumerate(lines)]
    parsed = ParsedExport(spark.createDataFrame(rows, "file_name string, line_no long, line binary"))
    assert parsed.records.select(F.length("product_name")).collect()[0][0] == 50_000
    assert {(r.line_no, r.reason) for r in parsed.quarantine.collect()} == {(3, "unterminated_quote"), (4, "field_count")}
