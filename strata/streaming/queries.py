"""Streaming jobs over the sheet tables, run until all available rows are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import registry as R
from strata.sources.layers import workspace
from strata.sources.sheets import ROW_ID, Sheets
from strata.streaming import streams as S


def _stream(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """The table ``name`` of ``data_dir`` read as a stream of arriving files."""
    table = f"{data_dir}/{name}.parquet"
    if S.is_folder(spark, table):
        return S.read_stream(spark, table, schema, file_glob="*.parquet")
    return S.read_stream(spark, data_dir, schema, file_glob=f"{name}.parquet")


def stream_ingest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows streamed, validated and landed in raw; the raw layer read back."""
    sheets = Sheets.read(spark, data_dir)
    root = workspace(spark, "stream")
    stream = _stream(spark, data_dir, "address_sheet", S.ADDRESS_SHEET_SCHEMA)
    vc = R.validate_customers(sheets.distinct_customers())
    S.ingest_addresses_stream(spark, stream, vc, sheets.batches, root)
    return spark.read.parquet(f"{root}/raw/enderecos").select(
        *ROW_ID, *S.ADDRESS_COLUMNS, F.col("data_processamento").cast("date")
    )


def stream_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers maintained from a stream of customer rows."""
    sheets = Sheets.read(spark, data_dir)
    root = workspace(spark, "stream")
    stream = _stream(spark, data_dir, "customer_sheet", S.CUSTOMER_SHEET_SCHEMA)
    S.current_customers_stream(spark, stream, sheets.batches, root)
    return S.read_current_customers(spark, root)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts per delivery, field and reason over streams of both sheets."""
    root = workspace(spark, "stream")
    c = _stream(spark, data_dir, "customer_sheet", S.CUSTOMER_SHEET_SCHEMA)
    a = _stream(spark, data_dir, "address_sheet", S.ADDRESS_SHEET_SCHEMA)
    path = S.reject_counts_stream(spark, c, a, root)
    return S.read_counts(spark, path)
