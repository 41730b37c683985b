"""Reading spreadsheet workbooks (Office Open XML) as Spark rows.

A workbook cannot be split, so the work is spread across files: each task
reads the workbooks of its input partition as streams of XML elements and
passes their rows on in small batches. It never holds a whole sheet, only the
shared strings of one workbook. Cell values come out as text, the way a person
reading the sheet sees them.
"""

from __future__ import annotations

import datetime as dt
import itertools
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Built-in number formats that display dates or times (ECMA-376 part 1,
# 18.8.30): 14-22 and 45-47 are date/time formats.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

# Day zero of the 1900 date system as spreadsheet programs count it.
EPOCH = dt.datetime(1899, 12, 30)

SCAN_SCHEMA = "path string, sheet string, linha bigint, cells map<string, string>"

#: Decoded rows that a task holds at once.
BATCH_ROWS = 1000

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _is_date_code(code: str) -> bool:
    """Does a custom number format display a date or time?"""
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", stripped, re.IGNORECASE))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in root.iterfind("m:numFmts/m:numFmt", NS)
    }
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_code(custom[fid])):
            out.add(i)
    return out


def _stream(z: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """Each element ``tag`` of a part as soon as it is read; it is dropped when the next one is asked for."""
    tag, above = f"{{{NS['m']}}}{tag}", []
    with z.open(part) as xml:
        for event, element in ET.iterparse(xml, ("start", "end")):
            if event == "start":
                above.append(element)
                continue
            above.pop()
            if element.tag == tag:
                yield element
                above[-1].remove(element)


def _text(el) -> str:
    """Concatenated text runs of a string item, leaving out phonetic runs."""
    parts = []
    t = el.find("m:t", NS)
    if t is not None:
        parts.append(t.text or "")
    for r in el.iterfind("m:r", NS):
        rt = r.find("m:t", NS)
        if rt is not None:
            parts.append(rt.text or "")
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text(si) for si in _stream(z, "xl/sharedStrings.xml", "si")]


def _sheet_paths(z: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> part name inside the archive."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    out = {}
    for s in wb.iterfind("m:sheets/m:sheet", NS):
        target = targets[s.get(f"{{{REL_NS}}}id")]
        out[s.get("name")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return out


def render_number(raw: str, is_date: bool) -> str:
    """Text of a numeric cell: a date for date styles, else the shortest number."""
    v = float(raw)
    if is_date:
        moment = EPOCH + dt.timedelta(days=v)
        moment = (moment + dt.timedelta(microseconds=500_000)).replace(microsecond=0)
        if v == int(v):
            return moment.strftime("%Y-%m-%d")
        return moment.strftime("%Y-%m-%d %H:%M:%S")
    if v.is_integer():
        return str(int(v))
    return repr(v)


def _cell_value(c, strings: list[str], date_styles: set[int]) -> str | None:
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find("m:is", NS)
        return None if is_ is None else _text(is_)
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if t == "s":
        return strings[int(v.text)]
    if t in ("str", "e"):
        return v.text
    if t == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    return render_number(v.text, int(c.get("s", "0")) in date_styles)


def read_sheet_rows(content: bytes | pa.Buffer, sheets: Sequence[str]) -> Iterator[tuple[str, int, dict[str, str]]]:
    """Yield ``(sheet, linha, {header: text})`` for the data rows of ``sheets``.

    The first row is the header; ``linha`` counts data rows from 0 by row
    number. Absent and empty cells are left out. A file that is not a
    workbook raises.
    """
    with zipfile.ZipFile(pa.BufferReader(content)) as z:
        strings = _shared_strings(z)
        date_styles = _date_styles(z)
        for name, part in _sheet_paths(z).items():
            if name not in sheets:
                continue
            header: dict[str, str] | None = None
            header_row = 0
            for row in _stream(z, part, "row"):
                cells = {}
                for c in row.iterfind("m:c", NS):
                    col = _CELL_REF.match(c.get("r")).group(1)
                    val = _cell_value(c, strings, date_styles)
                    if val is not None and val != "":
                        cells[col] = val
                rnum = int(row.get("r"))
                if header is None:
                    header, header_row = cells, rnum
                    continue
                named = {header[k]: v for k, v in cells.items() if k in header}
                yield name, rnum - header_row - 1, named


def _decode(sheets: Sequence[str]):
    schema = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("linha", pa.int64()), ("cells", pa.map_(pa.string(), pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (path.as_py(), sheet, linha, list(cells.items()))
            for files in batches
            for path, content in zip(files["path"], files["content"], strict=True)
            for sheet, linha, cells in read_sheet_rows(content.as_buffer(), sheets)
        )
        while batch := list(itertools.islice(rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)

    return run


def scan_workbooks(files: DataFrame, sheets: Sequence[str] = ("clientes", "enderecos")) -> DataFrame:
    """``path, sheet, linha, cells`` for every data row of the wanted sheets.

    ``files`` has ``path`` and ``content`` columns, as given by Spark's
    ``binaryFile`` source or a table of landed files.
    """
    return files.select("path", "content").mapInArrow(_decode(list(sheets)), SCAN_SCHEMA)


def read_binary_files(spark, glob: str) -> DataFrame:
    """Workbooks straight from storage with Spark's ``binaryFile`` source."""
    return spark.read.format("binaryFile").load(glob)
