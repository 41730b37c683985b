"""Loads straight from landed workbooks: each workbook is one delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.validation import annotate, is_valid, reasons
from strata.plans import registry as R
from strata.plans.rules import CUSTOMER_RULES_WITH_EMAIL
from strata.sources.layers import append_partitioned, workspace
from strata.sources.sheets import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, read_table
from strata.sources.workbooks import scan_workbooks

SHEETS = {"clientes": CUSTOMER_COLUMNS, "enderecos": ADDRESS_COLUMNS}

# Extra customer column that some workbooks carry and that is kept.
CUSTOMER_EXTRA = ["observacao"]


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of the customer and address sheets, as header -> text."""
    return scan_workbooks(read_table(spark, data_dir, "workbook_files"))


def sheet_rows(scanned: DataFrame, sheet: str, columns: list[str], extra: list[str] = ()) -> DataFrame:
    """Conform one sheet's rows to a fixed all-text schema (absent cells NULL)."""
    return scanned.where(F.col("sheet") == sheet).select(
        "path", "linha", *[F.col("cells")[c].alias(c) for c in [*columns, *extra]]
    )


def landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer sheet rows of the workbooks in the customer input schema, plus observacao."""
    return sheet_rows(workbook_scan(spark, data_dir), "clientes", CUSTOMER_COLUMNS, CUSTOMER_EXTRA)


def validate_workbook_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer row of the workbooks: valid and the rejection reasons, with e-mail required."""
    rows = sheet_rows(workbook_scan(spark, data_dir), "clientes", CUSTOMER_COLUMNS)
    v = annotate(rows, CUSTOMER_RULES_WITH_EMAIL)
    return v.select("path", "linha", is_valid().alias("valid"), reasons().alias("motivo_rejeicao"))


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, validate per workbook, land accepted rows and rejects; counts per workbook.

    The workbook path is the delivery key and its file date the load date.
    Decoded rows are written once to the workspace, so the workbooks are
    unzipped a single time for validation, landing and counting.
    """
    files = read_table(spark, data_dir, "workbook_files")
    root = workspace(spark, "workbooks")
    scanned = scan_workbooks(files)
    scanned.write.parquet(f"{root}/decoded")
    scanned = spark.read.parquet(f"{root}/decoded")
    dates = files.select(
        F.col("path").alias("batch_id"), F.to_date("modificationTime").alias("data_processamento")
    )
    cust = sheet_rows(scanned, "clientes", CUSTOMER_COLUMNS, CUSTOMER_EXTRA).withColumnRenamed("path", "batch_id")
    addr = sheet_rows(scanned, "enderecos", ADDRESS_COLUMNS).withColumnRenamed("path", "batch_id")
    vc = R.validate_customers(cust)
    va = R.validate_addresses(addr, vc)
    counts = []
    for entity, v in (("cliente", vc), ("endereco", va)):
        annotated = v.withColumn("motivo_rejeicao", reasons()).withColumn("_ok", is_valid())
        landed = R.stamp_load_date(annotated.drop("_errors"), dates)
        landed.write.partitionBy("data_processamento").parquet(f"{root}/landed/{entity}")
        back = spark.read.parquet(f"{root}/landed/{entity}")
        append_partitioned(
            back.where("_ok").drop("_ok", "motivo_rejeicao"), f"{root}/raw/{entity}", "data_processamento"
        )
        append_partitioned(
            back.where("NOT _ok").drop("_ok"), f"{root}/rejects/{entity}", "data_processamento"
        )
        counts.append(
            back.groupBy(F.col("batch_id").alias("path")).agg(
                F.count(F.lit(1)).alias("input_rows"),
                F.count_if("_ok").alias("accepted"),
                F.count_if(~F.col("_ok")).alias("rejected"),
            ).withColumn("entity", F.lit(entity))
        )
    # A sheet without data rows is reported with zeros.
    sheets = files.select("path", F.explode(F.array(F.lit("cliente"), F.lit("endereco"))).alias("entity"))
    found = counts[0].unionByName(counts[1])
    return sheets.join(found, ["path", "entity"], "left").na.fill(0, ["input_rows", "accepted", "rejected"]).select(
        "path", "entity", "input_rows", "accepted", "rejected"
    )
