"""Catalog tables over the layers. All rows here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from strata.plans import catalog_queries as cq
from strata.plans import jobs as J
from strata.plans.registry import MART_COLUMNS, STAGE_ADDRESS_COLUMNS, STAGE_CUSTOMER_COLUMNS
from strata.sources import catalog as C
from strata.sources.layers import workspace
from strata.sources.sheets import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, Sheets

from helpers import rows


def test_every_layer_is_described(spark, folder):
    found = {}
    for row in cq.catalog_describe(spark, folder).collect():
        found.setdefault(row.table_name, []).append((row.col_name, row.data_type, row.is_partition))
    ids = ["batch_id", "linha"]
    expected = {
        "raw_clientes": [*ids, *CUSTOMER_COLUMNS, "data_processamento"], "raw_enderecos": [*ids, *ADDRESS_COLUMNS, "data_processamento"],
        "stage_clientes": STAGE_CUSTOMER_COLUMNS, "stage_enderecos": STAGE_ADDRESS_COLUMNS, "analytics_clientes": MART_COLUMNS,
    }
    assert {t: [c for c, *_ in columns] for t, columns in found.items()} == expected
    assert ("data_processamento", "date", True) in found["raw_clientes"] and ("estado", "string", True) in found["analytics_clientes"]
    assert {"int": "id_cliente", "date": "data_nascimento", "timestamp": "data_evento"}.items() <= {t: c for c, t, _ in reversed(found["stage_clientes"]) if c in ("id_cliente", "data_nascimento", "data_evento")}.items()


def test_stage_views_hold_the_current_state(spark, folder):
    layout = J.Layout(workspace(spark, "test"))
    J.full_load(spark, Sheets.read(spark, folder), layout)
    cq.register_layers(spark, layout)
    for entity in J.STAGE_KEYS:
        assert rows(spark.table(f"clientes.stage_{entity}").collect()) == rows(J.stage_table(spark, layout, entity).read().collect())


@pytest.fixture
def table(spark, tmp_path):
    """A table of two partitions, and a function that replaces its files."""
    path, name = str(tmp_path / "people"), "refreshed.people"

    def write(columns, *states):
        spark.range(2).select(F.explode(F.array(*map(F.lit, states))).alias("state"), *columns).write.mode("overwrite").partitionBy("state").parquet(path)

    write([F.lit(1).alias("id"), F.lit("a").alias("name")], "PE", "SP")
    C.register_table(spark, name, path)
    C.recover_partitions(spark, name)
    yield name, path, write
    spark.sql(f"DROP TABLE {name}")


def test_added_columns_are_applied_and_removed_ones_reported(spark, table):
    name, path, write = table
    write([F.lit(1).alias("id"), F.lit(2.5).cast("double").alias("height")], "PE", "RJ")
    assert sorted(map(tuple, C.refresh_table(spark, name, path).collect())) == [
        ("column", "height", "added", None, "double"), ("column", "name", "removed", "string", None),
        ("partition", "state=RJ", "added", None, None), ("partition", "state=SP", "removed", None, None),
    ]
    assert {tuple(r) for r in spark.table(name).select("id", "name", "height", "state").collect()} == {(1, None, 2.5, "PE"), (1, None, 2.5, "RJ")}


def test_changed_types_are_applied(spark, table):
    name, path, write = table
    write([F.lit(2**40).alias("id")], "PE", "SP")
    assert sorted(map(tuple, C.refresh_table(spark, name, path).collect())) == [
        ("column", "id", "changed", "int", "bigint"), ("column", "name", "removed", "string", None),
    ]
    assert {tuple(r) for r in spark.table(name).select("id", "name").collect()} == {(2**40, None)}
    assert C.refresh_table(spark, name, path).where("change != 'removed'").isEmpty()


def test_refreshed_mart_has_all_rows(spark, folder):
    # All deliveries are early ones here, so the second build changes nothing.
    assert cq.catalog_refresh(spark, folder).isEmpty()
    assert spark.table(cq.MART_TABLE).count() == 2
