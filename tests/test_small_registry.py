"""Reports over a small registry of three deliveries, against rows written by hand.

All people, addresses and numbers here are made up for these tests.
"""

import datetime as dt
import hashlib
import hmac
import itertools
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import age_years
from strata.plans import jobs as J
from strata.plans import load_queries as lq
from strata.plans import stage_queries as sq
from strata.plans import validation_queries as vq
from strata.sources.layers import workspace
from strata.sources.sheets import CUSTOMER_COLUMNS, Sheets

from helpers import FEB, JAN


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_versions_count_new_and_rewritten_customers(spark, folder):
    assert found(sq.stage_load_history(spark, folder)) == [
        (0, 1, JAN, 2, 0, 2), (1, 2, FEB, 1, 2, 3), (2, 3, FEB, 0, 3, 3),
    ]
    assert found(sq.stage_initial_load(spark, folder), "id_cliente", "status") == [(1, "ativo"), (2, "ativo")]
    assert found(sq.stage_as_of_version(spark, folder, 1), "id_endereco") == [(10,), (12,)]
    with pytest.raises(ValueError):
        sq.stage_as_of_version(spark, folder, 3)


def test_a_late_record_changes_the_past_only(spark, folder):
    assert found(sq.stage_changes(spark, folder)) == [(1, 1, ["status"])]
    assert found(sq.status_transitions(spark, folder)) == [(1, "ativo", "inativo", 1)]
    first = sq.customer_history(spark, folder).where("id_cliente = 1")
    times = [dt.datetime(2023, 12, 1, 10), dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 2, 1, 10)]
    assert found(first, "valid_from", "valid_to", "email", "status") == [
        (times[0], times[1], "antes@correio.test", "ativo"),
        (times[1], times[2], "tq@correio.test", "ativo"),
        (times[2], None, "tq@correio.test", "inativo"),
    ]


def test_upsert_takes_the_later_load_whole(spark, folder):
    assert found(sq.stage_upsert(spark, folder), "id_cliente", "status") == [(1, "inativo"), (2, "ativo"), (3, "ativo")]


def test_every_row_is_traced(spark, folder):
    assert found(lq.trace_rows(spark, folder)) == [
        ("cliente", 1, 0, "superseded", 2, 0), ("cliente", 1, 1, "mart", 1, 1),
        ("cliente", 2, 0, "stage", 2, 0), ("cliente", 2, 1, "mart", 2, 1),
        ("cliente", 3, 0, "superseded", 2, 0), ("cliente", 3, 1, "rejected", None, None), ("cliente", 3, 2, "rejected", None, None),
        ("endereco", 1, 0, "stage", 1, 0), ("endereco", 2, 0, "rejected", None, None), ("endereco", 2, 1, "mart", 2, 1),
    ]


def test_rejects_and_offending_rows(spark, folder):
    month = dt.date(2024, 2, 1)
    assert found(vq.rejects_by_reason(spark, folder)) == [
        (month, "cliente", "cpf", "formato inválido", 1, 2, 0.5),
        (month, "cliente", "data_nascimento", "formato inválido", 1, 2, 0.5),
        (month, "cliente", "nome", "campo obrigatório", 1, 2, 0.5),
        (month, "cliente", "status", "valor inválido", 1, 2, 0.5),
        (month, "endereco", "id_cliente", "cliente inexistente", 1, 1, 1.0),
    ]
    assert found(lq.offending_addresses(spark, folder)) == [(2, 1, "cep", "12", " 70311-045 ")]
    assert found(vq.late_parent_addresses(spark, folder)) == [(2, 0, "2", True, False)]
    assert found(vq.validation_summary(spark, folder)) == [
        ("cliente", 1, 2, 0), ("cliente", 2, 2, 0), ("cliente", 3, 1, 2), ("endereco", 1, 1, 0), ("endereco", 2, 1, 1),
    ]


def test_late_addresses_are_replayed_once(spark, folder):
    layout = J.Layout(workspace(spark, "test"))
    J.full_load(spark, Sheets.read(spark, folder), layout)
    for _ in range(2):
        mart = J.replay_late_addresses(spark, layout)
        assert found(mart, "id_cliente", "id_endereco") == [(2, 11), (3, 12)]
        assert found(J.read_raw(spark, layout, "enderecos"), "batch_id", "linha") == [(1, 0), (2, 0), (2, 1)]
        assert J.read_rejects(spark, layout, "enderecos").isEmpty()
        assert J.stage_table(spark, layout, "enderecos").history().count() == 4


def test_slips_of_format_are_repaired(spark, folder):
    layout = J.Layout(workspace(spark, "test"))
    J.ingest(spark, Sheets.read(spark, folder), layout)
    repaired = J.repair_rejected_customers(spark, layout)
    assert found(repaired, "id_cliente", "cpf", "data_nascimento", "status", "data_processamento", "repaired") == [
        ("4", "907.315.248-66", "1980-02-03", "ativo", FEB, ["cpf", "data_nascimento", "status"])
    ]
    assert J.read_raw(spark, layout, "clientes").count() == 6
    assert found(J.read_rejects(spark, layout, "clientes"), "linha") == [(2,)]


def test_leap_day_birthdays(spark):
    born = spark.createDataFrame([(dt.date(2000, 2, 29),)], "born date")
    ages = [born.select(age_years("born", dt.date(2023, 2, day))).first()[0] for day in (27, 28)]
    assert ages == [22, 23]


def test_formats_of_cells(spark, folder):
    formats = vq.cell_formats(spark, folder)
    dates = formats.where("coluna = 'data_nascimento'")
    assert found(dates.where("batch_id = 3"), "formato", "n", "is_new") == [("9/9/9999", 1, True), ("9999-99-99", 2, False)]
    assert found(dates.where("batch_id = 1"), "formato", "n", "is_new") == [("9999-99-99", 2, True)]
    assert found(formats.where("coluna = 'nome' and formato is null"), "batch_id", "n", "is_new") == [(3, 1, True)]
    assert found(formats.where("coluna = 'cep' and batch_id = 2"), "formato", "n", "is_new") == [(" 99999-999 ", 1, True), ("99999-999", 1, False)]


def test_formats_equal_a_plain_count(spark, odd):
    def form(cell):
        if cell is None:
            return None
        kinds = [unicodedata.category(c) for c in cell]
        runs = itertools.groupby(zip(cell, kinds, strict=True), lambda x: x[1][0] in "LM")
        return "".join("a" if letters else "".join("9" if k == "Nd" else c for c, k in run) for letters, run in runs)

    expected = Counter()
    for row in Sheets.read(spark, odd).distinct_customers().collect():
        expected.update((row.batch_id, c, form(row[c])) for c in CUSTOMER_COLUMNS)
    counted = vq.cell_formats(spark, odd).where("entity = 'cliente'").collect()
    assert {(r.batch_id, r.coluna, r.formato): r.n for r in counted} == expected
