"""Parsing export files: headers, quoting, encodings, quarantine, incremental loads."""

import csv
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from oracle import data_dir
from ledgerline.sources import export_files as X
from ledgerline.sources.tables import RECORD_COLUMNS

HEADER = "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"


def record(row_id, name="Tray", sales="10.5", qty="2", extra=""):
    return (
        f"{row_id},OR-1,1/2/2021,1/3/2021,Ground,CU-1,Zoë Ng,Retail,Veridia,Town,State,01234,East,"
        f"P-1,Home,Kitchen,{name},{sales},{qty},0.1,1.25{extra}"
    )


# Export files made up for the test: (file, line_no, text).
FILES = {
    "a.csv": [
        HEADER + "\r",
        record(1, name='"Café 12"" tray, oak"') + "\r",
        "",
        "   ",
        record(2, name='"unterminated, oak'),
        record(3, extra=",surplus"),
        record(4, sales="ten"),
        record(5, qty="2.5"),
        record(6, name=""),
        record(6, name=""),
    ],
    "b.csv": [
        ",".join(f'" {h.upper()} "' for h in HEADER.split(",")),
        record(7),
    ],
    "c.csv": [
        HEADER.replace(" ", "_"),
        record(8),
    ],
    "bad_header.csv": [HEADER.replace("Profit", "Margin"), record(9)],
    "dup_header.csv": [HEADER.replace("Order ID", "Row ID"), record(10)],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (f, i + 1, text.encode("latin-1")) for f, texts in FILES.items() for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, line binary")


def test_headers_normalised(lines):
    got = {r.file_name: r for r in X.file_headers(lines).collect()}
    assert got["a.csv"].valid and got["b.csv"].valid and got["c.csv"].valid
    assert not got["bad_header.csv"].valid and not got["dup_header.csv"].valid
    assert got["b.csv"].header_names[0] == " ROW ID "
    assert got["a.csv"].normalized_names == RECORD_COLUMNS
    for r in got.values():
        again = [re.sub(r"[\s\-]", "_", n.strip(" ").lower()) for n in r.normalized_names]
        assert again == r.normalized_names


def test_records_quarantine_and_rejects(lines):
    parsed = X.ParsedExport(lines)
    recs = {(r.file_name, r.line_no): r for r in parsed.records.collect()}
    assert sorted(recs) == [("a.csv", 2), ("a.csv", 9), ("a.csv", 10), ("b.csv", 2), ("c.csv", 2)]
    first = recs[("a.csv", 2)]
    assert first.product_name == 'Café 12" tray, oak' and first.customer_name == "Zoë Ng"
    assert first.sales == Decimal("10.5000") and first.quantity == 2 and first.postal_code == "01234"
    assert recs[("a.csv", 9)].product_name is None
    quarantine = {(r.file_name, r.line_no): r.reason for r in parsed.quarantine.collect()}
    assert quarantine == {
        ("a.csv", 5): "unterminated_quote",
        ("a.csv", 6): "field_count",
        ("a.csv", 7): "bad_sales",
        ("a.csv", 8): "bad_quantity",
    }
    assert {r.file_name for r in parsed.rejected_files.collect()} == {"bad_header.csv", "dup_header.csv"}


def _brute_force(folder):
    def norm(n):
        return re.sub(r"[\s\-]", "_", n.strip(" ").lower())

    def split(text):
        try:
            rows = list(csv.reader([text], strict=True))
        except csv.Error:
            return None
        return rows[0] if rows else [""]

    files = {}
    for r in pq.read_table(f"{folder}/export_lines.parquet").to_pylist():
        text = r["line"].decode("latin-1")
        files.setdefault(r["file_name"], {})[r["line_no"]] = text[:-1] if text.endswith("\r") else text
    out = {}
    for fn, texts in files.items():
        header = split(texts.get(1, ""))
        if header is None or [norm(h) for h in header] != RECORD_COLUMNS:
            continue
        for ln, text in texts.items():
            if ln == 1 or not text.strip():
                continue
            fields = split(text)
            if fields is None or len(fields) != 21:
                continue
            vals = [None if v == "" else v for v in fields]
            try:
                for c, typ in [("row_id", int), ("quantity", int), ("sales", Decimal), ("discount", Decimal), ("profit", Decimal)]:
                    v = vals[RECORD_COLUMNS.index(c)]
                    if v is not None:
                        typ(v.strip())
            except (ValueError, InvalidOperation):
                continue
            out[(fn, ln)] = vals
    return out


def test_matches_brute_force_on_dirty_files(spark):
    folder = data_dir("odd")
    want = _brute_force(folder)
    got = {(r.file_name, r.line_no): r for r in X.ingest_export_files(spark, folder).collect()}
    assert set(got) == set(want)
    for key, vals in want.items():
        row = got[key]
        for c, v in zip(RECORD_COLUMNS, vals):
            if c in ("row_id", "quantity"):
                assert row[c] == (None if v is None else int(v))
            elif c in ("sales", "discount", "profit"):
                assert row[c] == (None if v is None else Decimal(v.strip()).quantize(Decimal("0.0001")))
            else:
                assert row[c] == v


def test_incremental_loads_each_file_once(spark, lines, workdir):
    ns = workdir + "/ns"
    first = lines.where("file_name in ('a.csv', 'bad_header.csv')")
    assert X.load_new_export_files(first, ns) is not None
    assert X.load_new_export_files(first, ns) is None  # nothing new
    # A run that stopped after writing its records but before logging them:
    # its folder is ignored and its files load whole on the next run.
    stopped = X.ParsedExport(lines.where("file_name = 'b.csv'")).records
    stopped.write.parquet(ns + "/raw_runs/run=stopped")
    assert X.load_new_export_files(lines, ns) is not None
    got = sorted((r.file_name, r.line_no) for r in X.loaded_records(spark, ns).collect())
    want = sorted((r.file_name, r.line_no) for r in X.parse_export_lines(lines).collect())
    assert got == want
