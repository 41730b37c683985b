"""Reports over typing, deduplication and the versioned stage tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.plans import jobs as J
from strata.plans import registry as R
from strata.plans.versions import LOADS_SCHEMA, StageTable, stage_deliveries
from strata.sources.layers import workspace
from strata.sources.sheets import ROW_ID, Sheets

# Deliveries filed before this date stand in for an earlier load.
SPLIT_DATE = dt.date(2024, 7, 1)


def _flow(spark: SparkSession, data_dir: str) -> R.Flow:
    return R.Flow(Sheets.read(spark, data_dir))


def cast_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted customer rows with stage types (bad text becomes NULL)."""
    f = _flow(spark, data_dir)
    return R.cast_customers(f.raw_customers()).drop("data_processamento")


def cast_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted address rows with stage types (bad text becomes NULL)."""
    f = _flow(spark, data_dir)
    return R.cast_addresses(f.raw_addresses()).drop("data_processamento")


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed address rows whose both ids converted."""
    return cast_addresses(spark, data_dir).dropna(subset=["id_endereco", "id_cliente"])


def latest_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning input row per customer id."""
    raw = _flow(spark, data_dir).raw_customers()
    typed = R.cast_customers(raw).dropna(subset=["id_cliente"])
    return latest_per_key(typed, ["id_cliente"], R.record_order()).select("id_cliente", *ROW_ID)


def latest_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning input row per address id, wherever its owner moved."""
    raw = _flow(spark, data_dir).raw_addresses()
    typed = R.cast_addresses(raw).dropna(subset=["id_endereco", "id_cliente"])
    return latest_per_key(typed, ["id_endereco"], R.record_order()).select(
        "id_endereco", *ROW_ID, "id_cliente"
    )


def stamp_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current customer with the run's update time."""
    return _flow(spark, data_dir).stage_customers().select("id_cliente", "data_atualizacao")


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose latest record is active."""
    return R.active_customers(_flow(spark, data_dir).stage_customers()).select("id_cliente")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer id texts present in two or more accepted rows, with counts."""
    raw = _flow(spark, data_dir).raw_customers()
    return (
        raw.groupBy("id_cliente")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current addresses whose owner is not a current customer."""
    f = _flow(spark, data_dir)
    owners = f.stage_customers().select("id_cliente")
    a = f.stage_addresses()
    return a.join(owners, "id_cliente", "left_anti").select("id_endereco", "id_cliente", *ROW_ID)


def orphan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current addresses with a non-NULL owner that is not a current customer."""
    o = orphan_rows(spark, data_dir)
    return o.agg(F.count_if(F.col("id_cliente").isNotNull()).alias("orphans"))


# ------------------------------------------------------------- versioned


def _versions(spark: SparkSession, data_dir: str, entity: str) -> StageTable:
    return stage_deliveries(spark, Sheets.read(spark, data_dir), entity)


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers after the last delivery; every earlier version is kept as well."""
    return _versions(spark, data_dir, "clientes").read()


def stage_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current addresses after the last delivery; every earlier version is kept as well."""
    return _versions(spark, data_dir, "enderecos").read()


def _staged_from_raw(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Land all deliveries, then stage each from its own raw rows alone."""
    layout = J.Layout(workspace(spark, "stage"))
    J.land_new(spark, Sheets.read(spark, data_dir), layout, [entity])
    return J.stage_new(spark, layout, entity).read()


def incremental_stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers from a stage table to which each delivery adds its own records only."""
    return _staged_from_raw(spark, data_dir, "clientes")


def incremental_stage_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current addresses from a stage table to which each delivery adds its own records only."""
    return _staged_from_raw(spark, data_dir, "enderecos")


def stage_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage address table read at its latest version."""
    return stage_addresses(spark, data_dir)


def stage_as_of_version(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """The stage address table as it was after load ``version``."""
    return _versions(spark, data_dir, "enderecos").read(version)


def load_customers(spark: SparkSession, sheets: Sheets, layout: J.Layout) -> StageTable:
    """Land and stage the customers of new deliveries: creates the stage table, or upserts into the one that is there."""
    J.land_new(spark, sheets, layout, ["clientes"])
    return J.stage_new(spark, layout, "clientes")


def stage_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new stage customer table created from the first delivery as version 0."""
    sheets = Sheets.read(spark, data_dir)
    first = sheets.batches.orderBy("data_processamento", "batch_id").limit(1)
    return load_customers(spark, sheets.restricted_to(first), J.Layout(workspace(spark, "stage"))).read()


def stage_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage customer version: its delivery and inserted, updated and total rows."""
    return _versions(spark, data_dir, "clientes").history()


def upserted_customers(spark: SparkSession, sheets: Sheets, split_date: dt.date = SPLIT_DATE) -> StageTable:
    """A stage table of two loads: the deliveries before a date, and the rest upserted into them.

    Matched ids take the later load's row whole, even if it is older.
    """
    loads = spark.createDataFrame([(0, None, split_date), (1, None, split_date)], LOADS_SCHEMA)
    table = StageTable(spark, f"{workspace(spark, 'upsert')}/clientes", "clientes", loads, replace=True)
    late = (F.col("data_processamento") >= F.lit(split_date)).cast("bigint")
    table.append(R.Flow(sheets).raw_customers().withColumn("version", late))
    return table


def stage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later deliveries' latest customers into the state of earlier ones, as a new version."""
    return upserted_customers(spark, Sheets.read(spark, data_dir)).read()


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose status changed between consecutive stage versions."""
    by_version = Window.partitionBy("id_cliente").orderBy("version")
    states = _versions(spark, data_dir, "clientes").changes().select(
        "version", "is_new", F.lag("status").over(by_version).alias("old_status"), F.col("status").alias("new_status")
    )
    changed = states.where(~F.col("is_new") & ~F.col("old_status").eqNullSafe(F.col("new_status")))
    return changed.groupBy("version", "old_status", "new_status").agg(F.count(F.lit(1)).alias("n"))


def stage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage version, the customers whose values changed, and which columns did."""
    by_version = Window.partitionBy("id_cliente").orderBy("version")
    columns = ["nome", "email", "cpf", "data_nascimento", "status"]
    before = F.lag(F.struct(*columns)).over(by_version)
    states = _versions(spark, data_dir, "clientes").changes().withColumn("_before", before).where(~F.col("is_new"))
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in columns]
    changed = states.select("version", "id_cliente", F.array_compact(F.array(*differing)).alias("changed_columns"))
    return changed.where(F.size("changed_columns") > 0)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which values held for each customer from when to when, however late a record arrived.

    Of records with one time only the highest-ranked counts; one without a time
    precedes all others. A record that repeats the values before it adds no period.
    """
    values = ["nome", "email", "cpf", "data_nascimento", "status"]
    typed = R.cast_customers(_flow(spark, data_dir).raw_customers()).dropna(subset=["id_cliente"])
    records = latest_per_key(typed, ["id_cliente", "data_evento"], R.record_order())
    in_time = Window.partitionBy("id_cliente").orderBy(F.col("data_evento").asc_nulls_first())
    records = records.withColumn("_values", F.struct(*values)).withColumn("_before", F.lag("_values").over(in_time))
    periods = records.where(~F.col("_values").eqNullSafe(F.col("_before")))
    valid_to = F.lead("data_evento").over(in_time).alias("valid_to")
    return periods.select("id_cliente", F.col("data_evento").alias("valid_from"), valid_to, *values)
