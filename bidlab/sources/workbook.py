"""Read the holiday calendar from an Excel workbook (``.xlsx``).

Spark has no Excel reader, so the workbook files are scanned with the
``binaryFile`` source and each file is decoded inside a task by
``mapInPandas``, using only the standard library: an ``.xlsx`` file is a zip
of XML parts. The first worksheet is read; its first row names the columns
(``holiday``, ``kind``, ``region``, ``name``, in any order). Dates may be
stored as day serials (1900 or 1904 date system) or as ISO text.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from bidlab.sources.schemas import HOLIDAYS_SCHEMA

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_COLUMNS = [f.name for f in HOLIDAYS_SCHEMA.fields]


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _first_sheet(z: zipfile.ZipFile) -> str:
    names = sorted(n for n in z.namelist() if n.startswith("xl/worksheets/sheet") and n.endswith(".xml"))
    return names[0]


def _uses_1904(z: zipfile.ZipFile) -> bool:
    try:
        root = ElementTree.fromstring(z.read("xl/workbook.xml"))
    except KeyError:
        return False
    pr = root.find("m:workbookPr", _NS)
    return pr is not None and pr.get("date1904") in ("1", "true")


def sheet_rows(content: bytes) -> list[list]:
    """Cell values of the first worksheet, row by row (strings or floats)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        root = ElementTree.fromstring(z.read(_first_sheet(z)))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, object] = {}
        for c in row.findall("m:c", _NS):
            kind, v = c.get("t"), c.find("m:v", _NS)
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None:
                value = None
            elif kind == "s":
                value = strings[int(v.text)]
            elif kind in ("str", "b", "e"):
                value = v.text
            else:
                value = float(v.text)
            cells[_col_index(c.get("r"))] = value
        if cells:
            rows.append([cells.get(i) for i in range(max(cells) + 1)])
    return rows


def _as_date(value, epoch: dt.date) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, float):
        return epoch + dt.timedelta(days=int(value))
    try:
        return dt.date.fromisoformat(str(value).strip()[:10])
    except ValueError:
        return None


def decode_workbook(content: bytes) -> pd.DataFrame:
    """Holiday rows of one workbook file."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        epoch = dt.date(1904, 1, 1) if _uses_1904(z) else dt.date(1899, 12, 30)
    rows = sheet_rows(content)
    if not rows:
        return pd.DataFrame({c: pd.Series(dtype=object) for c in _COLUMNS})
    header = [str(h).strip() if h is not None else "" for h in rows[0]]
    out = {c: [] for c in _COLUMNS}
    for r in rows[1:]:
        rec = dict(zip(header, r))
        out["holiday"].append(_as_date(rec.get("holiday"), epoch))
        for c in ("kind", "region", "name"):
            v = rec.get(c)
            out[c].append(None if v is None else str(v))
    return pd.DataFrame(out)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            yield decode_workbook(bytes(content))


def read_holiday_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Holiday rows from one ``.xlsx`` file or a folder of them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select("content").mapInPandas(_decode_batches, HOLIDAYS_SCHEMA)
