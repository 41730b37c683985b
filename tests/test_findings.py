"""Reports that look for faults, over sheets that hold some. All rows are made up for these tests."""

import datetime as dt

import pytest

from strata.plans import load_queries as lq
from strata.plans import stage_queries as sq
from strata.plans.registry import Flow
from strata.sources.sheets import Sheets

from helpers import rows
from test_rules import addresses, customers


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    """Addresses whose owner has an id too large to be a customer's, and a taxpayer number that must not be there."""
    path = str(tmp_path_factory.mktemp("faulty"))
    customers(
        spark,
        {"linha": 0},
        {"linha": 1, "id_cliente": "1.5"},
        {"linha": 2, "id_cliente": "2", "cpf": "123.456.789-10"},
        {"linha": 3, "id_cliente": "3", "cpf": "12345678910"},
    ).write.parquet(f"{path}/customer_sheet.parquet")
    addresses(
        spark,
        {"linha": 0, "bairro": None, "cidade": None, "estado": None},
        {"linha": 1, "id_endereco": "11", "bairro": "", "cidade": "Recife", "estado": " "},
        {"linha": 2, "id_endereco": "12", "id_cliente": "3"},
    ).write.parquet(f"{path}/address_sheet.parquet")
    spark.createDataFrame(
        [(1, dt.date(2024, 1, 10), "a.xlsx", None)], "batch_id long, data_processamento date, source_file string, received_at timestamp"
    ).write.parquet(f"{path}/load_batches.parquet")
    return path


def test_orphans_are_found(spark, faulty, monkeypatch):
    assert sq.orphan_rows(spark, faulty).count() == 0
    assert sq.orphan_count(spark, faulty).first().orphans == 0
    # Customer 1 goes missing from the stage table.
    whole = Flow.stage_customers
    monkeypatch.setattr(Flow, "stage_customers", lambda self: whole(self).where("id_cliente != 1"))
    assert rows(sq.orphan_rows(spark, faulty).collect()) == [(10, 1, 1, 0), (11, 1, 1, 1)]
    assert sq.orphan_count(spark, faulty).first().orphans == 2


def test_forbidden_taxpayer_numbers_are_found(spark, faulty, monkeypatch):
    def violations():
        return [(r.table_name, r.column_name, r.violations, r.passed) for r in lq.check_forbidden_values(spark, faulty).collect()]

    # The unmasked number is rejected on the way in.
    assert violations() == [("raw_clientes", "cpf", 0, True)]
    # Were rejected rows landed as well, the check would see it.
    monkeypatch.setattr(Flow, "raw_customers", lambda self: self.customers().join(self.sheets.load_dates(), "batch_id"))
    assert violations() == [("raw_clientes", "cpf", 1, False)]


def test_raw_holds_the_accepted_customers(spark, faulty):
    landed = lq.raw_append(spark, faulty)
    expected = Flow(Sheets.read(spark, faulty)).raw_customers()
    assert rows(landed.collect()) == rows(expected.collect()) and landed.count() == 3
