"""Layer jobs: loads, restarts, versions, upserts and the mart folder."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.operators.upsert import upsert
from strata.plans import jobs as J
from strata.plans import load_queries as lq
from strata.plans import stage_queries as sq
from strata.plans.registry import Flow
from strata.sources.layers import workspace
from strata.sources.sheets import Sheets

from helpers import rows


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    """The layers of a full load."""
    layout = J.Layout(workspace(spark, "test"))
    J.full_load(spark, Sheets.read(spark, sf001), layout)
    return layout


def test_full_load_equals_one_pass_mart(spark, sf001, loaded):
    sheets = Sheets.read(spark, sf001)
    assert rows(J.read_mart(spark, loaded.mart).collect()) == rows(Flow(sheets).stored_mart().collect())
    # One stage version per delivery and entity, in load order.
    batches = sheets.batches.orderBy("data_processamento", "batch_id").collect()
    for entity in ("clientes", "enderecos"):
        history = J.stage_table(spark, loaded, entity).history().orderBy("version").collect()
        assert [(r.version, r.batch_id) for r in history] == list(enumerate(b.batch_id for b in batches))


def test_later_loads_take_only_new_deliveries(spark, sf001, monkeypatch):
    sheets = Sheets.read(spark, sf001)
    layout = J.Layout(workspace(spark, "test"))
    first = sheets.batches.orderBy("data_processamento", "batch_id").limit(1)
    J.full_load(spark, sheets.restricted_to(first), layout)
    ingested = []
    monkeypatch.setattr(J, "ingest", lambda spark, new, *args, f=J.ingest: (ingested.append(new.batches.count()), f(spark, new, *args)))
    for _ in range(2):
        mart = J.full_load(spark, sheets, layout)
        assert rows(mart.collect()) == rows(Flow(sheets).stored_mart().collect())
        assert J.stage_table(spark, layout, "clientes").history().count() == sheets.batches.count()
        raw = J.read_raw(spark, layout, "clientes")
        assert raw.count() == raw.select("batch_id", "linha").distinct().count() == Flow(sheets).raw_customers().count()
    assert ingested == [sheets.batches.count() - 1]


def test_a_load_writes_nothing_of_earlier_ones_again(spark, sf001):
    sheets = Sheets.read(spark, sf001)
    layout = J.Layout(workspace(spark, "test"))
    first = sheets.batches.orderBy("data_processamento", "batch_id").limit(1)

    def stored():
        return {str(f): f.stat().st_mtime_ns for f in Path(layout.stage("clientes").removeprefix("file:")).rglob("*.parquet")}

    sq.load_customers(spark, sheets.restricted_to(first), layout)
    before = stored()
    table = sq.load_customers(spark, sheets, layout)
    after = stored()
    assert before and before.items() <= after.items() and len(after) > len(before)
    assert rows(table.read().collect()) == rows(Flow(sheets).stage_customers().collect())
    assert rows(table.read(0).collect()) == rows(sq.stage_initial_load(spark, sf001).collect())


def test_a_delivery_adds_one_file_to_a_table(spark, sf001, loaded):
    deliveries = Sheets.read(spark, sf001).batches.count()
    for entity in ("clientes", "enderecos"):
        for path in (loaded.raw(entity), loaded.rejects(entity), loaded.stage(entity)):
            assert 0 < len(list(Path(path.removeprefix("file:")).rglob("*.parquet"))) <= deliveries


def test_marts_of_some_deliveries_share_validation(spark, sf001):
    sheets = Sheets.read(spark, sf001)
    early = sheets.batches.where(F.col("data_processamento") < F.lit(sq.SPLIT_DATE))
    part = J.StoredFlow(spark, sheets).restricted_to(early)
    assert rows(part.stored_mart().collect()) == rows(Flow(sheets.restricted_to(early)).stored_mart().collect())


def test_unknown_version_is_an_error(spark, loaded):
    table = J.stage_table(spark, loaded, "enderecos")
    assert table.read(0).count() > 0
    with pytest.raises(ValueError):
        table.read(99)


def test_earlier_version_stays_readable_after_an_upsert(spark, sf001):
    sheets = Sheets.read(spark, sf001)
    split_date = sorted(r[0] for r in sheets.batches.select("data_processamento").collect())[1]
    early, late = (
        Flow(sheets.restricted_to(sheets.batches.where(condition))).stage_customers()
        for condition in (F.col("data_processamento") < F.lit(split_date), F.col("data_processamento") >= F.lit(split_date))
    )
    table = sq.upserted_customers(spark, sheets, split_date)
    assert rows(table.read(0).collect()) == rows(early.collect())
    assert rows(table.read().collect()) == rows(upsert(early, late, ["id_cliente"]).collect())


def test_checks_of_columns_and_types_see_damaged_files(spark, sf001, loaded):
    checks = ["check_columns", "check_types"]
    assert all(r.passed for r in lq.audit_stored(spark, loaded, checks).collect())
    damaged = J.Layout(workspace(spark, "test"))
    for path in ("raw/clientes", "raw/enderecos", "stage/clientes", "stage/enderecos", "mart/analytics_clientes"):
        shutil.copytree(f"{loaded.root}/{path}".removeprefix("file:"), f"{damaged.root}/{path}".removeprefix("file:"))
    spark.read.parquet(loaded.mart).drop("idade").write.mode("overwrite").partitionBy("estado").parquet(damaged.mart)
    stage = spark.read.parquet(loaded.stage("clientes")).withColumn("data_nascimento", F.col("data_nascimento").cast("string"))
    stage.write.mode("overwrite").partitionBy("data_processamento").parquet(damaged.stage("clientes"))
    failed = lq.audit_stored(spark, damaged, checks).where("not passed").collect()
    assert {(r.table_name, r.column_name) for r in failed} == {("analytics_clientes", "idade"), ("stage_clientes", "data_nascimento")}


def test_version_zero_is_first_delivery_alone(spark, sf001):
    sheets = Sheets.read(spark, sf001)
    first = sheets.batches.orderBy("data_processamento", "batch_id").first().batch_id
    v0 = sq.stage_as_of_version(spark, sf001)
    expected = Flow(sheets.only([first])).stage_addresses()
    assert rows(v0.collect()) == rows(expected.collect())


def test_history_counts(spark, sf001):
    h = sq.stage_load_history(spark, sf001).orderBy("version").collect()
    assert h[0].rows_updated == 0
    for prev, cur in zip(h, h[1:]):
        assert cur.rows_updated == prev.rows_total
        assert cur.rows_inserted + cur.rows_updated == cur.rows_total


def test_upsert_replaces_whole_rows_and_never_deletes(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    source = spark.createDataFrame([(2, None, "z"), (3, "c", None)], "k int, v string, w string")
    out = sorted(map(tuple, upsert(target, source, ["k"]).collect()))
    assert out == [(1, "a", "x"), (2, None, "z"), (3, "c", None)]
    again = sorted(map(tuple, upsert(upsert(target, source, ["k"]), source, ["k"]).collect()))
    assert again == out


def test_state_is_the_same_for_any_order_of_loads(spark, sf001):
    sheets = Sheets.read(spark, sf001)
    layout = J.Layout(workspace(spark, "test"))
    for batch in sheets.batches.orderBy(F.col("data_processamento").desc()).collect():
        table = sq.load_customers(spark, sheets.only([batch.batch_id]), layout)
    assert rows(table.read().collect()) == rows(Flow(sheets).stage_customers().collect())


def test_mart_overwrite_removes_old_partitions(spark, sf001):
    path = f"{workspace(spark, 'test')}/mart"
    old = spark.createDataFrame([(1, "ZZ")], "id_cliente int, estado string")
    old.write.partitionBy("estado").parquet(path)
    mart = Flow(Sheets.read(spark, sf001)).mart()
    back = J.write_mart(spark, mart, path)
    assert back.where(F.col("estado") == "ZZ").count() == 0
    assert back.count() == mart.count()


def test_parquet_scan_reads_one_partition(spark, sf001):
    df = lq.parquet_scan(spark, sf001)
    assert df.select("data_processamento").distinct().collect()[0][0] == dt.date(2024, 1, 8)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()


def test_catalog_register_is_idempotent_and_report_sees_all_rows(spark, sf001):
    from strata.plans import catalog_queries as cq

    cols = cq.catalog_register(spark, sf001).collect()
    assert [c.col_name for c in cols][-1] == "estado" and cols[-1].is_partition
    parts = cq.catalog_recover_partitions(spark, sf001)
    assert parts.agg(F.sum("rows")).first()[0] == Flow(Sheets.read(spark, sf001)).mart().count()
