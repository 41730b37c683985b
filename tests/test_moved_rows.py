"""Jobs move and store only what they need."""

from strata.plans import jobs, versions
from strata.plans import load_queries as lq
from strata.plans.registry import Flow
from strata.sources.layers import workspace
from strata.sources.sheets import Sheets

from helpers import rows


def stored_tables(monkeypatch):
    """The tables that flows store from now on."""
    stored, store = [], jobs.StoredFlow._store
    monkeypatch.setattr(jobs.StoredFlow, "_store", lambda self, *a: stored.append(store(self, *a)) or stored[-1])
    return stored


def test_a_mart_moves_only_the_address_columns_that_it_shows(spark, folder):
    flow = jobs.MartFlow(spark, Sheets.read(spark, folder))
    assert not {"cep", "numero", "complemento", "data_evento"} & set(flow.stage_addresses().columns)
    assert rows(flow.mart().collect()) == rows(Flow(Sheets.read(spark, folder)).mart().collect())


def test_traces_store_no_places(spark, folder, monkeypatch):
    stored = stored_tables(monkeypatch)
    assert lq.trace_rows(spark, folder).count() == 10
    places = [t for t in stored if "bairro" in t.columns]
    assert places and all(t.where("coalesce(logradouro, bairro, cidade, estado) is not null").isEmpty() for t in places)


def test_checks_of_raw_rows_build_no_stage_table(spark, folder, monkeypatch):
    stored = stored_tables(monkeypatch)
    assert [r.violations for r in lq.check_not_null(spark, folder).collect()] == [0, 0, 0]
    assert not [t for t in stored if "data_atualizacao" in t.columns]


def test_validated_rows_are_staged_where_they_are(spark, folder, monkeypatch):
    plans, append = [], versions.append_partitioned

    def seen(df, *a):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        append(df, *a)

    monkeypatch.setattr(versions, "append_partitioned", seen)
    versions.stage_deliveries(spark, Sheets.read(spark, folder), "enderecos")
    assert len(plans) == 1 and "hashpartitioning(version" not in plans[0]


def test_a_mart_stores_only_current_rows(spark, folder, monkeypatch):
    stored = stored_tables(monkeypatch)
    sheets = Sheets.read(spark, folder)
    twice = Sheets(sheets.customers.union(sheets.customers), sheets.addresses.union(sheets.addresses), sheets.batches)
    assert rows(jobs.MartFlow(spark, twice).mart().collect()) == rows(Flow(sheets).mart().collect())
    assert len(stored) >= 2 and not [t for t in stored if "_errors" in t.columns]


def test_both_joins_of_a_mart_share_one_shuffle_of_the_customers(spark, folder):
    thresholds = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in thresholds:
        spark.conf.set(name, "-1")
    try:
        mart = jobs.MartFlow(spark, Sheets.read(spark, folder)).mart()
        assert mart.collect()
        assert "ReusedExchange" in mart._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in thresholds:
            spark.conf.unset(name)


def test_owners_are_found_without_comparing_deliveries_first(spark, folder):
    plan = Flow(Sheets.read(spark, folder)).validated_addresses()._jdf.queryExecution().executedPlan().toString()
    assert "Sort [id_cliente" in plan and "Sort [batch_id" not in plan


def test_a_load_stages_rows_without_reading_them_back(spark, folder, monkeypatch):
    read, read_raw = [], jobs.read_raw
    monkeypatch.setattr(jobs, "read_raw", lambda *a: read.append(a) or read_raw(*a))
    sheets, layout = Sheets.read(spark, folder), jobs.Layout(workspace(spark, "test"))
    mart = jobs.full_load(spark, sheets, layout)
    assert not read and rows(mart.collect()) == rows(Flow(sheets).stored_mart().collect())


def test_a_load_asks_for_the_range_of_its_deliveries_alone(spark, folder, monkeypatch):
    plans, ingest = [], jobs.ingest

    def seen(spark, sheets, *a):
        plans.append(sheets.addresses._jdf.queryExecution().executedPlan().toString())
        ingest(spark, sheets, *a)

    monkeypatch.setattr(jobs, "ingest", seen)
    sheets, layout = Sheets.read(spark, folder), jobs.Layout(workspace(spark, "test"))
    for last in (2, 3):
        jobs.full_load(spark, Sheets(sheets.customers, sheets.addresses, sheets.batches.where(f"batch_id <= {last}")), layout)
    assert "GreaterThanOrEqual(batch_id,1), LessThanOrEqual(batch_id,2)" in plans[0]
    assert "GreaterThanOrEqual(batch_id,3), LessThanOrEqual(batch_id,3)" in plans[1]


def kept_reads(df):
    """How often a table is read from rows that are kept for the run."""
    return df._jdf.queryExecution().withCachedData().toString().count("InMemoryRelation")


def test_a_load_picks_current_addresses_once_for_both_joins_of_the_mart(spark, folder, monkeypatch):
    reads, write = [], jobs.write_mart
    monkeypatch.setattr(jobs, "write_mart", lambda spark, mart, path: reads.append(kept_reads(mart)) or write(spark, mart, path))
    sheets, kept = Sheets.read(spark, folder), len(spark.sparkContext._jsc.getPersistentRDDs())
    mart = jobs.full_load(spark, sheets, jobs.Layout(workspace(spark, "test")))
    assert reads == [2] and len(spark.sparkContext._jsc.getPersistentRDDs()) == kept
    assert rows(mart.collect()) == rows(Flow(sheets).stored_mart().collect())


def test_an_audit_picks_current_records_once_for_all_checks(spark, folder, monkeypatch):
    reads, expected, audit = [], [], lq.audit_stored

    def seen(spark, layout, **given):
        expected.extend(rows(audit(spark, layout).collect()))
        checks = audit(spark, layout, **given)
        reads.append(kept_reads(checks))
        return checks

    monkeypatch.setattr(lq, "audit_stored", seen)
    kept = len(spark.sparkContext._jsc.getPersistentRDDs())
    checks = lq.audit_layers(spark, folder)
    # Addresses are counted, keys compared in both tables, and the owners of addresses looked up among the customers.
    assert reads == [5] and len(spark.sparkContext._jsc.getPersistentRDDs()) == kept
    assert rows(checks.collect()) == expected
