"""Workbooks built here round-trip through the decoder."""

import io
import tracemalloc
import zipfile

import pandas as pd
import pyarrow as pa

from strata.plans import workbook_queries as wq
from strata.sources import workbooks
from strata.sources.workbooks import read_sheet_rows, render_number, scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook(sheets: dict) -> bytes:
    """A minimal .xlsx with shared strings, inline strings, numbers and a date style."""
    shared: list[str] = []
    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for col, val in zip("ABCDEFGH", row):
                ref = f"{col}{r}"
                if val is None:
                    continue
                if isinstance(val, tuple) and val[0] == "date":
                    cells.append(f'<c r="{ref}" s="1"><v>{val[1]}</v></c>')
                elif isinstance(val, tuple) and val[0] == "inline":
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{val[1]}</t></is></c>')
                elif isinstance(val, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{val}</v></c>')
                else:
                    shared.append(val)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = (
            f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
        )
    sheet_list = "".join(
        f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1)
    )
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1)
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{sheet_list}</sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN}">' + "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared) + "</sst>",
        )
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()


# Made-up sheet rows for the test.
SHEETS = {
    "clientes": [
        ["id_cliente", "nome", "data_nascimento", "cpf", "observacao"],
        [5000000, " Ana ", ("date", 33007), 12345678910, None],
        ["007", ("inline", "Bia"), "1990-2-5", "123.456.789-10", "nota"],
        [1.5, None, ("date", 45000.5), None, None],
    ],
    "instrucoes": [["texto"], ["ignore me"]],
    "enderecos": [["id_endereco", "cep"], [10, "12345-678"]],
}


def test_decoder_renders_cells_as_text():
    got = list(read_sheet_rows(make_workbook(SHEETS), ["clientes", "enderecos"]))
    assert got[0] == ("clientes", 0, {"id_cliente": "5000000", "nome": " Ana ", "data_nascimento": "1990-05-14",
                                      "cpf": "12345678910"})
    assert got[1] == ("clientes", 1, {"id_cliente": "007", "nome": "Bia", "data_nascimento": "1990-2-5",
                                      "cpf": "123.456.789-10", "observacao": "nota"})
    assert got[2] == ("clientes", 2, {"id_cliente": "1.5", "data_nascimento": "2023-03-15 12:00:00"})
    assert got[3] == ("enderecos", 0, {"id_endereco": "10", "cep": "12345-678"})
    assert len(got) == 4


def test_render_number():
    assert render_number("3", False) == "3"
    assert render_number("0.1", False) == "0.1"
    assert render_number("45000", True) == "2023-03-15"


def test_decoded_rows_in_memory_are_bounded(monkeypatch):
    """Many workbooks of one batch are decoded as their rows are asked for."""
    decoded = []
    monkeypatch.setattr(workbooks, "read_sheet_rows", lambda *args: (decoded.append(r) or r for r in read_sheet_rows(*args)))
    monkeypatch.setattr(workbooks, "BATCH_ROWS", 70)
    sheet = [["id_cliente"], *[[i] for i in range(50)]]
    files = pa.table({"path": [f"{i}.xlsx" for i in range(40)], "content": [make_workbook({"clientes": sheet})] * 40})
    passed = 0
    for batch in workbooks._decode(["clientes"])(iter(files.to_batches())):
        passed += len(batch)
        assert len(batch) <= 70 and len(decoded) == passed
    assert passed == 2000


def test_rows_of_a_large_sheet_are_dropped_once_read():
    content = make_workbook({"clientes": [["id_cliente", "nome"], *[[i, ("inline", "x" * 100)] for i in range(20_000)]]})
    tracemalloc.start()
    assert sum(1 for _ in read_sheet_rows(content, ["clientes"])) == 20_000
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2_000_000


def test_scan_on_spark(spark):
    pdf = pd.DataFrame({"path": ["a.xlsx", "b.xlsx"], "content": [make_workbook(SHEETS)] * 2})
    files = spark.createDataFrame(pdf, "path string, content binary")
    out = scan_workbooks(files)
    assert out.count() == 8
    conformed = wq.sheet_rows(out, "clientes", ["id_cliente", "email"], ["observacao"])
    row = conformed.where("path = 'b.xlsx' AND linha = 1").first()
    assert (row.id_cliente, row.email, row.observacao) == ("007", None, "nota")


def test_landed_workbooks(spark, sf001):
    scanned = wq.workbook_scan(spark, sf001)
    counts = wq.ingest_workbooks(spark, sf001).collect()
    by_sheet = {(r.path, r.entity): r for r in counts}
    for r in counts:
        assert r.accepted + r.rejected == r.input_rows
    n = scanned.where("sheet = 'clientes'").count()
    assert sum(r.input_rows for (p, e), r in by_sheet.items() if e == "cliente") == n
