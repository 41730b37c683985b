"""Streaming jobs end in the same state as their batch counterparts."""

from pyspark.sql import functions as F

from strata.plans import validation_queries as vq
from strata.plans.registry import Flow
from strata.sources.sheets import Sheets
from strata.streaming import queries as stq
from strata.streaming import streams

from helpers import rows
from test_rules import addresses, customers


def test_stream_ingest_equals_batch(spark, sf001):
    got = stq.stream_ingest_addresses(spark, sf001)
    assert rows(got.collect()) == rows(vq.stamp_load_date(spark, sf001).collect())


def test_stream_current_customers_equals_stage(spark, sf001):
    got = stq.stream_current_customers(spark, sf001)
    expected = Flow(Sheets.read(spark, sf001)).stage_customers().drop("data_atualizacao")
    assert rows(got.collect()) == rows(expected.collect())


def test_stream_reject_counts_equal_grouped_violations(spark, sf001):
    got = stq.stream_reject_counts(spark, sf001)
    expected = (
        vq.violation_rows(spark, sf001)
        .groupBy("entity", "batch_id", "campo", "motivo")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    assert rows(got.collect()) == rows(expected.collect())


def test_counts_fall_to_zero_when_the_owner_arrives(spark, tmp_path):
    sheets = {name: str(tmp_path / name) for name in ("customers", "addresses")}

    def counted():
        c = streams.read_stream(spark, sheets["customers"], streams.CUSTOMER_SHEET_SCHEMA)
        a = streams.read_stream(spark, sheets["addresses"], streams.ADDRESS_SHEET_SCHEMA)
        counts = streams.reject_counts_stream(spark, c, a, str(tmp_path / "out"))
        return [tuple(r) for r in streams.read_counts(spark, counts).collect()]

    customers(spark, {"batch_id": 9}).write.parquet(sheets["customers"])
    addresses(spark, {}).write.parquet(sheets["addresses"])
    assert counted() == [("endereco", 1, "id_cliente", "cliente inexistente", 1)]
    customers(spark, {}).write.mode("append").parquet(sheets["customers"])
    assert counted() == []
