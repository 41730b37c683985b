"""Quality checks pass on clean tables and count the right violations on dirty ones."""

from strata.operators import quality as Q
from strata.plans import audit as A
from strata.plans import load_queries as lq


def test_checks_on_built_tables(spark):
    clean = spark.createDataFrame([(1, "ativo", 30), (2, "ativo", 0)], "id int, status string, age bigint")
    # made-up dirty rows: a repeated key, a bad status, a NULL and a negative age
    dirty = spark.createDataFrame(
        [(1, "ativo", 30), (1, "inativo", None), (2, None, -1), (3, "ativo", 5)],
        "id int, status string, age bigint",
    )
    empty = spark.createDataFrame([], "id int, status string, age bigint")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    def checks(t):
        return [
            Q.not_empty(t), Q.unique(t, "id"), Q.allowed_values(t, "status", ["ativo"]),
            Q.in_range(t, "age", 0), Q.not_null(t, "status"), Q.references(t, "id", parent),
            Q.has_column(t, "age"), Q.has_type(t, "id", ["int", "bigint"]),
        ]

    tables = {"clean": clean, "dirty": dirty, "empty": empty}
    out = Q.run_checks(spark, tables, checks("clean") + checks("dirty") + checks("empty")).collect()
    got = {(r.table_name, r.check_name): r.violations for r in out}
    assert all(v == 0 for (t, _), v in got.items() if t == "clean")
    assert got[("dirty", "check_unique")] == 1
    assert got[("dirty", "check_allowed_values")] == 1
    assert got[("dirty", "check_range")] == 2
    assert got[("dirty", "check_not_null")] == 1
    assert got[("dirty", "check_references")] == 1
    assert got[("empty", "check_not_empty")] == 1
    assert all(r.passed == (r.violations == 0) for r in out)


def test_audit_after_load_reports_every_check(spark, sf001):
    out = lq.audit_layers(spark, sf001).collect()
    names = {r.check_name for r in out}
    assert names == set(A.AUDIT)
    got = {(r.table_name, r.check_name, r.column_name): r for r in out}
    assert got[("stage_clientes", "check_unique", "id_cliente")].violations == 0
    assert got[("analytics_clientes", "check_allowed_values", "status")].passed
    assert got[("raw_clientes", "check_not_empty", None)].passed


def test_pattern_and_parseable_count_padded_values(spark):
    # made-up stored values: padded, full-width and unpadded ones pass validation but not the strict checks
    t = spark.createDataFrame(
        [("12345-678", "2024-01-05 10:00:00"), (" 12345-678", "2024-1-5 10:00:00"),
         ("１２３４５-678", None), ("12345-678\n", "2024-01-05 10:00:00")],
        "cep string, data_evento string",
    )
    out = Q.run_checks(spark, {"raw_enderecos": t}, [
        Q.pattern("raw_enderecos", "cep", A.STRICT_CEP),
        Q.parseable("raw_enderecos", "data_evento", A.strict_datetime_ok("data_evento")),
    ]).collect()
    assert [r.violations for r in out] == [2, 2]
