"""Ingest, calendar load and spreadsheet export round trips."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from bidlab.sources import export_csv, ingest_bids, load_holidays, read_csv_export

from builders import bid_rows


def test_ingest_partitions_distinct_ids(spark, scratch):
    bids = bid_rows(spark, [
        {"bid_id": 1, "Date": "2018/1/5"},
        {"bid_id": 1, "Date": "2018/1/5"},
        {"bid_id": 2, "Date": "2018/02/29"},
        {"bid_id": 3, "Date": None},
        {"bid_id": 4, "PP": None},
        {"bid_id": 5, "Date": "2018/03/07", "Price": float("nan")},
    ])
    clean, rejected = ingest_bids(bids, os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine"))
    accepted = {r.bid_id: r for r in clean.collect()}
    reasons = {r.bid_id: r.reason for r in rejected.collect()}
    assert set(accepted) == {1, 5}
    assert reasons == {2: "bad_date", 3: "bad_date", 4: "no_plant"}
    assert accepted[1].date == dt.date(2018, 1, 5)
    assert accepted[5].Price is None
    # a rerun replaces the output instead of appending to it
    clean2, _ = ingest_bids(bids, os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine"))
    assert clean2.count() == 2


def test_holiday_calendar_is_distinct_and_dateless_rows_drop(spark, scratch):
    rows = spark.createDataFrame(
        [(dt.date(2018, 1, 1), "national", None, "New year "),
         (dt.date(2018, 1, 1), "regional", "North", "Local"),
         (None, "national", None, "no date"),
         (dt.date(2018, 12, 25), "national", None, "Christmas")],
        "holiday date, kind string, region string, name string",
    )
    path = os.path.join(scratch, "holidays.parquet")
    rows.write.parquet(path)
    got = sorted(r.holiday for r in load_holidays(spark, path).collect())
    assert got == [dt.date(2018, 1, 1), dt.date(2018, 12, 25)]


def test_csv_export_round_trip(spark, scratch):
    schema = StructType([
        StructField("company", StringType()),
        StructField("Mc", DoubleType()),
        StructField("pr_1", DoubleType()),
    ])
    # made-up rows: a trailing space, a semicolon in text, nulls and awkward numbers
    rows = [("Alpha ", 41.27, 0.0001), ("Beta;Co", None, -12.5), (None, 1e7, 3.0)]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "export")
    export_csv(df, path)
    text = "".join(
        open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv")
    )
    assert "41,27" in text and "NA" in text and "company;Mc;pr_1" in text
    back = read_csv_export(spark, path, schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_quarantine_and_clean_cover_every_id(spark, sample_dir, scratch):
    from bidlab.sources import load_bids

    bids = load_bids(spark, f"{sample_dir}/bids.parquet")
    clean, rejected = ingest_bids(bids, os.path.join(scratch, "c"), os.path.join(scratch, "q"))
    ids = bids.select("bid_id").distinct()
    both = clean.select("bid_id").unionByName(rejected.select("bid_id"))
    assert both.count() == ids.count()
    assert both.distinct().count() == ids.count()
    assert clean.where(F.isnan("Price")).count() == 0


def _write_xlsx(path, rows, date1904=False):
    """A minimal workbook: shared strings for text, serial numbers for dates."""
    import zipfile

    strings, sheet_rows = [], []

    def s(v):
        if v not in strings:
            strings.append(v)
        return strings.index(v)

    letters = "ABCD"
    for i, row in enumerate(rows, start=1):
        cells = []
        for j, v in enumerate(row):
            ref = f"{letters[j]}{i}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="s"><v>{s(v)}</v></c>')
        sheet_rows.append(f'<row r="{i}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sheet = f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>'
    sst = f'<sst {ns}>' + "".join(f"<si><t>{x}</t></si>" for x in strings) + "</sst>"
    wb = f'<workbook {ns}><workbookPr date1904="{1 if date1904 else 0}"/></workbook>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/worksheets/sheet1.xml", sheet)


def test_holiday_workbook_round_trip(spark, scratch):
    # made-up calendar rows; 43101 is 2018-01-01 as a 1900-system day serial
    path = os.path.join(scratch, "holidays.xlsx")
    _write_xlsx(path, [
        ["holiday", "kind", "region", "name"],
        [43101, "national", None, "New year"],
        [43101, "regional", "North", "Local "],
        [None, "national", None, "no date"],
        [43459, "national", None, "Christmas"],
    ])
    rows = sorted(load_holidays(spark, path, fmt="xlsx").collect())
    assert [r.holiday for r in rows] == [dt.date(2018, 1, 1), dt.date(2018, 12, 25)]
