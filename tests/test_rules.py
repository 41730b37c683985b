"""Row rules on small rows built here, including odd values."""

import pytest
from pyspark.sql import functions as F

from strata.functions.parse import is_calendar_date, is_datetime, text_to_int, text_to_timestamp
from strata.functions.text import blank, strip_space
from strata.operators.validation import error_texts, is_valid, reasons, split
from strata.plans import registry as R
from strata.plans.rules import cep_ok, cpf_ok, email_ok

CUSTOMER_COLS = ["batch_id", "linha", "id_cliente", "nome", "email", "cpf", "data_nascimento", "status", "data_evento"]
ADDRESS_COLS = [
    "batch_id", "linha", "id_endereco", "id_cliente", "cep", "logradouro", "numero",
    "complemento", "bairro", "cidade", "estado", "data_evento",
]
SCHEMA_C = ", ".join(f"{c} {'bigint' if c in ('batch_id', 'linha') else 'string'}" for c in CUSTOMER_COLS)
SCHEMA_A = ", ".join(f"{c} {'bigint' if c in ('batch_id', 'linha') else 'string'}" for c in ADDRESS_COLS)

# A made-up customer that passes every rule.
GOOD_CUSTOMER = dict(
    batch_id=1, linha=0, id_cliente="1", nome="Teresa Quintanilha", email="tq@correio.test",
    cpf="907.315.248-66", data_nascimento="1977-06-23", status="ativo", data_evento="2024-01-10 10:00:00",
)
# A made-up address of that customer that passes every rule.
GOOD_ADDRESS = dict(
    batch_id=1, linha=0, id_endereco="10", id_cliente="1", cep="70311-045", logradouro="Travessa das Palmeiras",
    numero="27B", complemento=None, bairro=None, cidade="Olinda", estado="PE",
    data_evento="2024-01-15 12:00:00",
)


def customers(spark, *changes):
    rows = [tuple({**GOOD_CUSTOMER, "linha": i, **ch}[c] for c in CUSTOMER_COLS) for i, ch in enumerate(changes)]
    return spark.createDataFrame(rows, SCHEMA_C)


def addresses(spark, *changes):
    rows = [tuple({**GOOD_ADDRESS, "linha": i, **ch}[c] for c in ADDRESS_COLS) for i, ch in enumerate(changes)]
    return spark.createDataFrame(rows, SCHEMA_A)


def test_valid_customer_is_accepted(spark):
    acc, rej = split(R.validate_customers(customers(spark, {})))
    assert (acc.count(), rej.count()) == (1, 0)


def test_unmasked_cpf_is_rejected(spark):
    acc, rej = split(R.validate_customers(customers(spark, {"cpf": "12345678910"})))
    assert acc.count() == 0
    assert "cpf: formato inválido" in rej.first().motivo_rejeicao


def test_missing_name_is_rejected(spark):
    _, rej = split(R.validate_customers(customers(spark, {"nome": None})))
    assert "nome: campo obrigatório" in rej.first().motivo_rejeicao


def test_every_failing_field_is_listed_in_rule_order(spark):
    v = R.validate_customers(customers(spark, {"id_cliente": " ", "cpf": None, "status": "ATIVO", "email": "a@@b.c"}))
    assert v.select(reasons()).first()[0] == (
        "id_cliente: campo obrigatório; cpf: campo obrigatório; status: valor inválido; email: formato inválido"
    )


def test_address_rules(spark):
    vc = R.validate_customers(customers(spark, {}, {"id_cliente": "2"}))
    va = R.validate_addresses(
        addresses(spark, {}, {"id_cliente": "999"}, {"cep": "12345678"}, {"id_endereco": None},
                  {"id_cliente": "01"}, {"data_evento": "2024-01-15"}),
        vc,
    )
    got = {r.linha: r.m for r in va.select("linha", reasons().alias("m")).collect()}
    assert got[0] is None
    assert got[1] == "id_cliente: cliente inexistente"
    assert got[2] == "cep: cep inválido"
    assert got[3] == "id_endereco: campo obrigatório"
    assert got[4] == "id_cliente: cliente inexistente"
    assert got[5] == "data_evento: data inválida"


def test_owner_must_be_accepted_in_the_same_delivery(spark):
    vc = R.validate_customers(customers(spark, {"batch_id": 2}))
    va = R.validate_addresses(addresses(spark, {}), vc)
    assert va.select(error_texts()).first()[0] == ["id_cliente: cliente inexistente"]


def test_parent_repeated_does_not_multiply_children(spark):
    vc = R.validate_customers(customers(spark, {}, {}, {}))
    va = R.validate_addresses(addresses(spark, {}), vc)
    assert va.count() == 1 and va.where(is_valid()).count() == 1


@pytest.mark.parametrize(
    "value,expected",
    [
        (None, True), ("", True), ("\t  ", True), ("NaN", False), (" x ", False), ("　", True),
        ("!", False), ("~", False), ("\x7f", False), ("\x00", False), ("é", False), ("\x1f", True), ("\xa0", True),
    ],
)
def test_blank(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(blank("v")).first()[0] is expected


@pytest.mark.parametrize(
    "value,ok",
    [
        ("907.315.248-66", True),
        (" 907.315.248-66\n", True),
        ("١٢٣.456.789-10", True),  # Arabic-Indic digits
        ("123.456.789-1", False),
        ("12345678910", False),
        (None, False),
    ],
)
def test_cpf_mask(spark, value, ok):
    df = spark.createDataFrame([(value,)], "v string")
    assert bool(df.select(F.coalesce(cpf_ok(F.col("v")), F.lit(False))).first()[0]) is ok


@pytest.mark.parametrize(
    "value,ok",
    [("70311-045", True), ("１２３４５-678", True), ("12345 678", False), ("1234-678", False)],
)
def test_cep_mask(spark, value, ok):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(cep_ok(F.col("v"))).first()[0] is ok


@pytest.mark.parametrize(
    "value,ok",
    [(None, True), ("", True), ("a b@c.d", True), (" a@b.c ", True), ("   ", False), ("a@b", False),
     ("a@@b.c", False), ("@b.c", False), ("a@.c", False)],
)
def test_email(spark, value, ok):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(email_ok(F.col("v"))).first()[0] is ok


@pytest.mark.parametrize(
    "value,ok",
    [("1990-1-5", True), ("1990-02-30", False), ("2000-02-29", True), ("1999-02-29", False),
     (" 1990-01-05", False), ("1990-01-05 00:00:00", False), ("05/01/1990", False), ("2099-12-31", True)],
)
def test_calendar_date(spark, value, ok):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(is_calendar_date("v")).first()[0] is ok


@pytest.mark.parametrize(
    "value,ok",
    [("2024-1-5 1:2:3", True), ("2024-02-31 10:00:00", False), ("2024-01-05", False),
     ("2024-01-05T10:00:00", False), ("2024-01-05 10:00", False), ("2024-01-05 24:00:00", False),
     (" 2024-01-05 10:00:00", False), ("2024-01-05 10:00:00.5", False)],
)
def test_datetime(spark, value, ok):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(is_datetime("v")).first()[0] is ok


@pytest.mark.parametrize(
    "value,expected",
    [(" 12 ", 12), ("012", 12), ("12.5", 12), ("123.0", 123), ("-7", -7), ("abc", None),
     ("9999999999", None), ("1 2", None), (None, None), ("12.", 12)],
)
def test_text_to_int(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(text_to_int("v")).first()[0] == expected


def test_text_to_timestamp(spark):
    import datetime as dt

    vals = ["2024-01-05", " 2024-1-5T3:4 ", "2024-01-05 10:00:00.123456789", "2024-02-31", "05/01/2024", "text"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(text_to_timestamp("v")).collect()]
    assert got == [
        dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 3, 4), dt.datetime(2024, 1, 5, 10, 0, 0, 123456),
        None, None, None,
    ]


def test_strip_keeps_inner_text(spark):
    df = spark.createDataFrame([("  a b\t\n",)], "v string")
    assert df.select(strip_space("v")).first()[0] == "a b"


def test_validation_has_no_python_evaluation(spark):
    v = R.validate_addresses(addresses(spark, {}), R.validate_customers(customers(spark, {})))
    plan = v._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_line_end_after_a_number_is_no_number(spark):
    from strata.functions.parse import text_to_int

    rows = spark.createDataFrame([("12\u0085",), ("12\n",), (" 12 ",)], "v string")
    assert [r[0] for r in rows.select(text_to_int("v")).collect()] == [None, 12, 12]
