"""End-to-end loads and the reports that need stored layers."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.validation import flag_parent, is_valid
from strata.plans import audit as A
from strata.plans import jobs as J
from strata.plans import registry as R
from strata.plans.stage_queries import SPLIT_DATE
from strata.sources.layers import workspace
from strata.sources.sheets import Sheets


def _layout(spark: SparkSession, name: str) -> J.Layout:
    return J.Layout(workspace(spark, name))


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and land every delivery; per input row, accepted and the reasons."""
    layout = _layout(spark, "ingest")
    J.ingest(spark, Sheets.read(spark, data_dir), layout)
    return J.ingest_result(spark, layout)


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted customers of all deliveries to raw; read raw back. Only the customer sheet is read."""
    layout = _layout(spark, "raw")
    J.ingest(spark, Sheets.read(spark, data_dir), layout, ["clientes"])
    return J.read_raw(spark, layout, "clientes")


def parquet_scan(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    """Raw addresses of one load date (default: the first), reading only that partition."""
    sheets = Sheets.read(spark, data_dir)
    layout = _layout(spark, "raw")
    J.ingest(spark, sheets, layout)
    if load_date is None:
        load_date = sheets.batches.agg(F.min("data_processamento")).first()[0]
    return J.read_raw(
        spark, layout, "enderecos", F.col("data_processamento") == F.lit(load_date)
    )


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery in order through raw, stage and mart; return the mart."""
    return J.full_load(spark, Sheets.read(spark, data_dir), _layout(spark, "full"))


def resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a load that stopped after the deliveries filed before the split date.

    The second call finds those deliveries in the table of loads and takes only
    the rest, so no raw row or stage version is written twice.
    """
    sheets = Sheets.read(spark, data_dir)
    layout = _layout(spark, "resume")
    J.full_load(spark, sheets.restricted_to(sheets.batches.where(F.col("data_processamento") < F.lit(SPLIT_DATE))), layout)
    return J.full_load(spark, sheets, layout)


def replay_late_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries, then land the addresses whose owner came in another one; return the mart."""
    layout = _layout(spark, "replay")
    J.full_load(spark, Sheets.read(spark, data_dir), layout)
    return J.replay_late_addresses(spark, layout)


def repair_rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all deliveries, then the rejected customers that a change of format makes valid."""
    layout = _layout(spark, "repair")
    J.ingest(spark, Sheets.read(spark, data_dir), layout)
    return J.repair_rejected_customers(spark, layout)


def stored_layers(spark: SparkSession, layout: J.Layout) -> dict[str, DataFrame]:
    """The five audited tables of a loaded registry, read from storage."""
    return {
        "raw_clientes": J.read_raw(spark, layout, "clientes"),
        "raw_enderecos": J.read_raw(spark, layout, "enderecos"),
        "stage_clientes": J.stage_table(spark, layout, "clientes").read(),
        "stage_enderecos": J.stage_table(spark, layout, "enderecos").read(),
        "analytics_clientes": J.read_mart(spark, layout.mart),
    }


def stored_files(spark: SparkSession, layout: J.Layout) -> dict[str, DataFrame]:
    """The files of the same tables with the columns and types that they really have."""
    paths = {"analytics_clientes": layout.mart}
    for entity in J.STAGE_KEYS:
        paths |= {f"raw_{entity}": layout.raw(entity), f"stage_{entity}": layout.stage(entity)}
    return {name: spark.read.option("mergeSchema", True).parquet(path) for name, path in paths.items()}


def computed_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The same five tables computed in one pass over the sheets."""
    f = J.StoredFlow(spark, Sheets.read(spark, data_dir))
    return {
        "raw_clientes": f.raw_customers(),
        "raw_enderecos": f.raw_addresses(),
        "stage_clientes": f.stage_customers(),
        "stage_enderecos": f.stage_addresses(),
        "analytics_clientes": f.stored_mart(),
    }


SCHEMA_CHECKS = ["check_columns", "check_types"]
# Checks that look at raw rows only, which need no stage table or mart.
RAW_CHECKS = ["check_not_null", "check_forbidden_values", "check_pattern", "check_parseable"]


def computed_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The two raw tables alone. Each is read once, so the validated addresses aren't stored."""
    f = J.MartFlow(spark, Sheets.read(spark, data_dir))
    return {"raw_clientes": f.raw_customers(), "raw_enderecos": f.raw_addresses()}


def audit_stored(spark: SparkSession, layout: J.Layout, names=A.AUDIT, layers: dict[str, DataFrame] | None = None) -> DataFrame:
    """Checks of a loaded registry; those of columns and types look at the stored files, others at ``layers`` if given."""
    by_schema = [n for n in names if n in SCHEMA_CHECKS]
    by_rows = [n for n in names if n not in SCHEMA_CHECKS]
    found = [A.audit(spark, stored_files(spark, layout), by_schema)] if by_schema else []
    found += [A.audit(spark, layers or stored_layers(spark, layout), by_rows)] if by_rows else []
    return reduce(DataFrame.unionByName, found)


def audit_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load, then every invariant over the stored layers, logged to a table."""
    layout = _layout(spark, "audit")
    J.full_load(spark, Sheets.read(spark, data_dir), layout)
    layers = stored_layers(spark, layout)
    # Several checks look at the ids of the current records, so these are picked once and kept until all are done.
    stage = [f"stage_{entity}" for entity in J.STAGE_KEYS]
    ids = {name: layers[name].select(*[c for c in layers[name].columns if c in J.STAGE_KEYS.values()]) for name in stage}
    for table in ids.values():
        table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = audit_stored(spark, layout, layers=layers | ids)
        results.coalesce(1).write.mode("append").parquet(layout.audit)
    finally:
        for table in ids.values():
            table.unpersist()
    return spark.read.schema(results.schema).parquet(layout.audit)


def _check(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        if name in SCHEMA_CHECKS:
            layout = _layout(spark, "audit")
            J.full_load(spark, Sheets.read(spark, data_dir), layout)
            return audit_stored(spark, layout, [name])
        tables = computed_raw if name in RAW_CHECKS else computed_layers
        return A.audit(spark, tables(spark, data_dir), [name])

    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} rows of the layer audit."
    return run


check_not_empty = _check("check_not_empty")
check_not_null = _check("check_not_null")
check_columns = _check("check_columns")
check_types = _check("check_types")
check_unique = _check("check_unique")
check_references = _check("check_references")
check_allowed_values = _check("check_allowed_values")
check_range = _check("check_range")
check_forbidden_values = _check("check_forbidden_values")
check_pattern = _check("check_pattern")
check_parseable = _check("check_parseable")


def offending_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw address rows behind the postal-code and record-time checks, one per failing field."""
    raw = R.Flow(Sheets.read(spark, data_dir)).raw_addresses()
    bad = {
        "cep": F.col("cep").isNotNull() & ~F.col("cep").rlike(A.STRICT_CEP),
        "data_evento": ~F.coalesce(A.strict_datetime_ok("data_evento"), F.lit(False)),
    }
    found = [F.when(b, F.struct(F.lit(c).alias("campo"), F.col(c).alias("valor"))) for c, b in bad.items()]
    rows = raw.select("batch_id", "linha", "id_endereco", F.inline(F.array_compact(F.array(*found))))
    return rows.select("batch_id", "linha", "campo", "id_endereco", "valor")


def trace_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every delivered row, and the record that is current for its key."""
    sheets = Sheets.read(spark, data_dir).without_places("logradouro", "numero", "complemento", "bairro", "cidade", "estado")
    f = J.StoredFlow(spark, sheets)
    active = R.active_customers(f.stage_customers())
    shown = flag_parent(f.stage_addresses(), active, ["id_cliente"], "_shown")
    customers = f.stage_customers().withColumn("_shown", F.col("status").eqNullSafe("ativo"))
    parts = []
    for entity, key, typed, current in (
        ("cliente", "id_cliente", R.cast_customers(f.validated_customers()), customers),
        ("endereco", "id_endereco", R.cast_addresses(f.validated_addresses()), shown),
    ):
        # Rows without a key, or rejected, meet no current record.
        kept = is_valid() & F.col("id_cliente").isNotNull()
        rows = typed.select("batch_id", "linha", is_valid().alias("_valid"), F.when(kept, F.col(key)).alias("_key"))
        now = current.select(F.col(key).alias("_key"), F.col("batch_id").alias("current_batch_id"), F.col("linha").alias("current_linha"), "_shown")
        itself = (F.col("batch_id") == F.col("current_batch_id")) & (F.col("linha") == F.col("current_linha"))
        outcome = (
            F.when(~F.col("_valid"), "rejected").when(F.col("_key").isNull(), "no_key")
            .when(~itself, "superseded").when(F.col("_shown"), "mart").otherwise("stage")
        )
        parts.append(rows.join(now, "_key", "left").select(
            F.lit(entity).alias("entity"), "batch_id", "linha", outcome.alias("outcome"), "current_batch_id", "current_linha"
        ))
    return parts[0].unionByName(parts[1])
