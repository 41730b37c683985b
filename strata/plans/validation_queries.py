"""Reports over the validation of delivered sheets.

Each function takes a session and the folder holding the sheet tables and
returns a lazy DataFrame. Rows landed twice count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parse import is_calendar_date, is_datetime
from strata.functions.text import blank
from strata.operators.validation import error_texts, is_valid, reasons, split, violations
from strata.plans import registry as R
from strata.plans.rules import NO_CUSTOMER, cep_ok, cpf_ok, email_ok, status_ok
from strata.plans.versions import numbered_deliveries
from strata.sources.sheets import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, ROW_ID, Sheets


def _flow(spark: SparkSession, data_dir: str) -> R.Flow:
    return R.Flow(Sheets.read(spark, data_dir))


def _rule(df: DataFrame, ok) -> DataFrame:
    return df.select(*ROW_ID, F.coalesce(ok, F.lit(False)).alias("ok"))


def rule_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """ok is false when the customer name is blank (NULL, empty or whitespace)."""
    return _rule(_flow(spark, data_dir).customers(), ~blank("nome"))


def rule_cpf(spark: SparkSession, data_dir: str) -> DataFrame:
    """ok when the stripped taxpayer number is ddd.ddd.ddd-dd (any decimal digits)."""
    return _rule(_flow(spark, data_dir).customers(), cpf_ok(F.col("cpf")))


def rule_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """ok when the e-mail is absent or has one '@' and a dotted domain."""
    return _rule(_flow(spark, data_dir).customers(), email_ok(F.col("email")))


def rule_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """ok when the birth date is a real yyyy-M-d date, as typed."""
    return _rule(_flow(spark, data_dir).customers(), is_calendar_date("data_nascimento"))


def rule_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """ok when the status is exactly one of the allowed values."""
    return _rule(_flow(spark, data_dir).customers(), status_ok(F.col("status")))


def rule_cep(spark: SparkSession, data_dir: str) -> DataFrame:
    """ok when the stripped postal code is ddddd-ddd (any decimal digits)."""
    return _rule(_flow(spark, data_dir).addresses(), cep_ok(F.col("cep")))


def rule_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """ok when the address record time is a real yyyy-M-d H:m:s date-time."""
    return _rule(_flow(spark, data_dir).addresses(), is_datetime("data_evento"))


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer row: valid and the joined rejection reasons."""
    v = _flow(spark, data_dir).validated_customers()
    return v.select(*ROW_ID, is_valid().alias("valid"), reasons().alias("motivo_rejeicao"))


def validate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address row: valid and the joined rejection reasons."""
    v = _flow(spark, data_dir).validated_addresses()
    return v.select(*ROW_ID, is_valid().alias("valid"), reasons().alias("motivo_rejeicao"))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address row: the list of 'field: reason' texts, empty when valid."""
    v = _flow(spark, data_dir).validated_addresses()
    return v.select(*ROW_ID, error_texts().alias("errors"))


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected customer rows, unchanged, with their reasons.

    :func:`split_customers` gives both sides.
    """
    return split_customers(spark, data_dir)[1]


def split_customers(spark: SparkSession, data_dir: str):
    """``(accepted, rejected)`` customer rows."""
    return split(_flow(spark, data_dir).validated_customers())


def violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per failed field of every customer and address row."""
    f = _flow(spark, data_dir)
    vc = f.validated_customers()
    va = R.validate_addresses(f.addresses(), vc)
    parts = [
        violations(vc.select(*ROW_ID, "_errors"), ROW_ID).withColumn("entity", F.lit("cliente")),
        violations(va.select(*ROW_ID, "_errors"), ROW_ID).withColumn("entity", F.lit("endereco")),
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("entity", *ROW_ID, "campo", "valor", "motivo")


def foreign_key_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address row: is its owner an accepted customer of the same delivery?"""
    f = _flow(spark, data_dir)
    flagged = R.owner_flag(f.addresses(), f.validated_customers(), "found")
    return flagged.select(*ROW_ID, "found")


def stamp_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted address rows with their delivery's load date."""
    return _flow(spark, data_dir).raw_addresses()


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected row counts per delivery and entity."""
    f = _flow(spark, data_dir)
    vc = f.validated_customers()
    va = R.validate_addresses(f.addresses(), vc)
    parts = []
    for entity, v in (("cliente", vc), ("endereco", va)):
        parts.append(
            v.groupBy("batch_id").agg(
                F.count_if(is_valid()).alias("valid"), F.count_if(~is_valid()).alias("rejected")
            ).withColumn("entity", F.lit(entity))
        )
    return parts[0].unionByName(parts[1]).select("entity", "batch_id", "valid", "rejected")


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: distinct, accepted and twice-landed rows of both sheets.

    Every count is a partial-then-final hash aggregate by ``batch_id``;
    deliveries without rows show zeros.
    """
    sheets = Sheets.read(spark, data_dir)
    f = R.Flow(sheets)
    vc = f.validated_customers()
    va = R.validate_addresses(f.addresses(), vc)

    def copies(df):
        per_row = df.groupBy(*ROW_ID).agg(F.count(F.lit(1)).alias("n"))
        return per_row.where(F.col("n") > 1).select(*ROW_ID)

    twice = (
        copies(sheets.customers)
        .unionByName(copies(sheets.addresses))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("stored_twice"))
    )
    cust = vc.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("customer_rows"), F.count_if(is_valid()).alias("customer_valid")
    )
    addr = va.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("address_rows"), F.count_if(is_valid()).alias("address_valid")
    )
    out = (
        sheets.batches.select("batch_id", "source_file", "data_processamento")
        .join(cust, "batch_id", "left")
        .join(addr, "batch_id", "left")
        .join(twice, "batch_id", "left")
    )
    counts = ["customer_rows", "customer_valid", "address_rows", "address_valid", "stored_twice"]
    return out.fillna(0, subset=counts).select(
        "batch_id", "source_file", "data_processamento", *counts
    )


def late_parent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses rejected only for an unknown owner that another delivery accepted.

    The owner's accepted deliveries are reduced to their first and last
    position in load order per owner id (a hash aggregate), so the join
    never pairs an address with every delivery of its owner.
    """
    sheets = Sheets.read(spark, data_dir)
    f = R.Flow(sheets)
    vc = f.validated_customers()
    va = R.validate_addresses(f.addresses(), vc)
    order = sheets.batches.select(
        "batch_id", F.struct("data_processamento", "batch_id").alias("_pos")
    )
    only_owner = va.where(reasons() == F.lit("id_cliente: " + NO_CUSTOMER))
    span = (
        R.accepted_keys(vc)
        .join(order, "batch_id")
        .groupBy("id_cliente")
        .agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last"))
    )
    rows = only_owner.select(*ROW_ID, "id_cliente").join(order, "batch_id").join(span, "id_cliente")
    return rows.select(
        *ROW_ID,
        "id_cliente",
        (F.col("_first") < F.col("_pos")).alias("in_earlier"),
        (F.col("_last") > F.col("_pos")).alias("in_later"),
    )


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load month, how often each field and reason got rows rejected, and their share of all rejects."""
    f = _flow(spark, data_dir)
    vc = f.validated_customers()
    va = R.validate_addresses(f.addresses(), vc)
    month = F.trunc("data_processamento", "month").alias("month")
    months = f.sheets.batches.select("batch_id", month)
    errors = vc.select("batch_id", "_errors", F.lit("cliente").alias("entity")).unionByName(
        va.select("batch_id", "_errors", F.lit("endereco").alias("entity"))
    )
    # A rejected row counts once under the empty field, and once under each failing one.
    fields = F.transform("_errors", lambda e: F.struct(e["campo"].alias("campo"), e["motivo"].alias("motivo")))
    nothing = F.array(F.struct(F.lit("").alias("campo"), F.lit("").alias("motivo")))
    counts = (
        errors.where(~is_valid()).select("batch_id", "entity", F.inline(F.concat(nothing, fields)))
        .groupBy("batch_id", "entity", "campo", "motivo").agg(F.count(F.lit(1)).alias("n"))
        .join(months, "batch_id").groupBy("month", "entity", "campo", "motivo").agg(F.sum("n").alias("n"))
    )
    rejected = F.max(F.when(F.col("campo") == "", F.col("n"))).over(Window.partitionBy("month", "entity"))
    shares = counts.withColumn("rejected_rows", rejected).where("campo != ''")
    return shares.select("month", "entity", "campo", "motivo", "n", "rejected_rows", (F.col("n") / F.col("rejected_rows")).alias("share"))


def cell_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which formats the cells of each column arrive, per delivery, and which of them no earlier delivery had.

    A format is the cell's text with `a` for every run of letters and `9` for
    every digit; NULL cells have the format NULL.
    """
    sheets = Sheets.read(spark, data_dir)
    of_letters = F.regexp_replace("cell", r"[\p{L}\p{M}]+", "a")
    cells = [
        rows.unpivot("batch_id", columns, "coluna", "cell").withColumn("entity", F.lit(entity))
        for entity, rows, columns in (
            ("cliente", sheets.distinct_customers(), CUSTOMER_COLUMNS), ("endereco", sheets.distinct_addresses(), ADDRESS_COLUMNS),
        )
    ]
    formats = cells[0].unionByName(cells[1]).withColumn("formato", F.regexp_replace(of_letters, r"\p{Nd}", "9"))
    counted = formats.groupBy("entity", "batch_id", "coluna", "formato").agg(F.count(F.lit(1)).alias("n"))
    in_load_order = Window.partitionBy("entity", "coluna", "formato").orderBy("version")
    return counted.join(numbered_deliveries(sheets.batches), "batch_id").select(
        "entity", "batch_id", "coluna", "formato", "n", (F.row_number().over(in_load_order) == 1).alias("is_new")
    )
