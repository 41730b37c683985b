"""Layer jobs of the registry: ingest, stage, mart and the full load.

A load takes all deliveries that no earlier one has finished, in one pass, and
each delivery is still judged on its own and gets a stage version of its own, in
order of load date, then ``batch_id``. A table of loads says which step has
finished for which delivery, so a load that is started again after a stop
repeats no finished step, and no row is landed twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.validation import flag_parent, is_valid, split
from strata.plans import registry as R
from strata.plans.rules import CUSTOMER_REPAIRS, NO_CUSTOMER
from strata.plans.versions import LOADS_SCHEMA, STAGE_KEYS, StageTable, numbered_deliveries
from strata.sources.layers import append_partitioned, exists, read_partitioned, workspace, write_partitioned_table
from strata.sources.sheets import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, ROW_ID, Sheets


def _schema(text_cols, extra) -> T.StructType:
    fields = [T.StructField("batch_id", T.LongType()), T.StructField("linha", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in text_cols]
    fields += extra
    return T.StructType(fields)


LOAD_DATE = T.StructField("data_processamento", T.DateType())
REASON = T.StructField("motivo_rejeicao", T.StringType())

RAW_SCHEMAS = {
    "clientes": _schema(CUSTOMER_COLUMNS, [LOAD_DATE]),
    "enderecos": _schema(ADDRESS_COLUMNS, [LOAD_DATE]),
}
REJECT_SCHEMAS = {
    "clientes": _schema(CUSTOMER_COLUMNS, [REASON, LOAD_DATE]),
    "enderecos": _schema(ADDRESS_COLUMNS, [REASON, LOAD_DATE]),
}
MART_SCHEMA = T.StructType(
    [
        T.StructField("id_cliente", T.IntegerType()),
        T.StructField("id_endereco", T.IntegerType()),
        T.StructField("nome", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("cpf", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("data_nascimento", T.DateType()),
        T.StructField("logradouro", T.StringType()),
        T.StructField("bairro", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("data_atualizacao", T.TimestampType()),
        T.StructField("idade", T.LongType()),
        T.StructField("estado", T.StringType()),
    ]
)

ENTITY_NAMES = {"clientes": "cliente", "enderecos": "endereco"}


@dataclass
class Layout:
    """Folder layout of one registry under ``root``."""

    root: str

    def raw(self, entity: str) -> str:
        return f"{self.root}/raw/{entity}"

    def rejects(self, entity: str) -> str:
        return f"{self.root}/rejects/{entity}"

    def rejects_copy(self, entity: str) -> str:
        """A copy of the rejects while these are rewritten."""
        return f"{self.root}/rejects_copy/{entity}"

    def stage(self, entity: str) -> str:
        return f"{self.root}/stage/{entity}"

    @property
    def mart(self) -> str:
        return f"{self.root}/mart/analytics_clientes"

    @property
    def loads(self) -> str:
        return f"{self.root}/loads"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit/checks"


class StoredFlow(R.Flow):
    """The same tables, each written to the workspace when first asked for and read from there.

    Whatever builds on them scans the sheets once.
    """

    def __init__(self, spark: SparkSession, sheets: Sheets):
        super().__init__(sheets)
        self._spark, self._root, self._stored = spark, workspace(spark, "flow"), {}

    def _store(self, name: str, table) -> DataFrame:
        if name not in self._stored:
            table().write.parquet(f"{self._root}/{name}")
            self._stored[name] = self._spark.read.parquet(f"{self._root}/{name}")
        return self._stored[name]

    def validated_customers(self) -> DataFrame:
        return self._store("validated_customers", super().validated_customers)

    def validated_addresses(self) -> DataFrame:
        return self._store("validated_addresses", super().validated_addresses)

    def stage_customers(self) -> DataFrame:
        return self._store("stage_customers", super().stage_customers)

    def stage_addresses(self) -> DataFrame:
        return self._store("stage_addresses", super().stage_addresses)

    def restricted_to(self, batches: DataFrame) -> StoredFlow:
        """The same tables over some of the deliveries. Each was judged on its own, so none is validated again."""
        part = StoredFlow(self._spark, self.sheets.restricted_to(batches))
        for name, table in (("validated_customers", self.validated_customers()), ("validated_addresses", self.validated_addresses())):
            part._stored[name] = table.join(batches.select("batch_id"), "batch_id", "left_semi")
        return part


class MartFlow(StoredFlow):
    """The same for a mart alone: of the current customers and addresses it has only the columns that a mart shows.

    Copies of a row go when the latest record of each key is picked, so they
    aren't looked for before.
    """

    def validated_addresses(self) -> DataFrame:
        return R.Flow.validated_addresses(self)

    def stage_customers(self) -> DataFrame:
        def shown() -> DataFrame:
            accepted = R.raw_customers(R.validate_customers(self.sheets.customers), self.sheets.batches)
            return R.stage_customers(accepted, self.run_ts).select("id_cliente", "nome", "email", "cpf", "data_nascimento", "status")

        return self._store("stage_customers", shown)

    def stage_addresses(self) -> DataFrame:
        def shown() -> DataFrame:
            accepted = R.accepted_addresses(self.sheets.addresses, R.validate_customers(self.sheets.customers))
            current = R.current_addresses(R.stamp_load_date(accepted, self.sheets.batches), self.run_ts)
            return current.select("id_endereco", "id_cliente", "logradouro", "bairro", "cidade", "estado")

        # The same time in every row, so joins need not move it.
        return self._store("stage_addresses", shown).withColumn("data_atualizacao", F.lit(self.run_ts).cast("timestamp"))


# -------------------------------------------------------------------- loads


def finished(spark: SparkSession, layout: Layout, step: str) -> DataFrame:
    """The loads for which a step has finished: version, delivery and load date."""
    if not exists(spark, layout.loads):
        return spark.createDataFrame([], LOADS_SCHEMA)
    loads = spark.read.schema(f"{LOADS_SCHEMA}, step string").parquet(layout.loads)
    return loads.where(F.col("step") == step).drop("step").distinct()


def finish(loads: DataFrame, layout: Layout, step: str) -> None:
    loads.withColumn("step", F.lit(step)).write.mode("append").parquet(layout.loads)


def next_version(spark: SparkSession, layout: Layout) -> int:
    last = finished(spark, layout, "received").agg(F.max("version")).first()[0]
    return 0 if last is None else last + 1


def unfinished(spark: SparkSession, layout: Layout, steps: Sequence[str], after: str) -> DataFrame:
    """The loads that have finished the step ``after`` but not all of ``steps``."""
    loads = done = finished(spark, layout, after)
    for step in steps:
        done = done.join(finished(spark, layout, step).select("version"), "version", "left_semi")
    return loads.join(done.select("version"), "version", "left_anti")


def within(loads: DataFrame, column: str) -> Column:
    """Whether a row's ``column`` lies between the least and the greatest of ``loads``; lets scans skip what lies outside."""
    least, greatest = loads.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(F.lit(least), F.lit(greatest))


def within_dates(loads: DataFrame) -> Column:
    """Whether a row is filed under a load date from the first to the last of ``loads``; prunes partitions."""
    return within(loads, LOAD_DATE.name)


# ------------------------------------------------------------------- ingest

INPUT_COLUMNS = {"clientes": CUSTOMER_COLUMNS, "enderecos": ADDRESS_COLUMNS}


def land(spark: SparkSession, validated: DataFrame, entity: str, batches: DataFrame, layout: Layout) -> None:
    """Append accepted rows to raw and rejected ones, with their reasons, to the rejects.

    Rows that a stopped load has landed already are left out. A side without
    rows adds no partition folder and no data file.
    """
    restore_rejects(spark, layout, entity)
    accepted, rejected = split(validated)
    for rows, schema, read, path in (
        (accepted, RAW_SCHEMAS[entity], read_raw, layout.raw(entity)),
        (rejected, REJECT_SCHEMAS[entity], read_rejects, layout.rejects(entity)),
    ):
        rows = R.stamp_load_date(rows, batches).select(*schema.fieldNames())
        if exists(spark, path):
            rows = rows.join(read(spark, layout, entity, within_dates(batches)).select(*ROW_ID), ROW_ID, "left_anti")
        append_partitioned(rows, path, LOAD_DATE.name)


def ingest(
    spark: SparkSession, sheets: Sheets, layout: Layout, entities: Sequence[str] = tuple(STAGE_KEYS), stage: bool = False
) -> None:
    """Validate deliveries and land their rows.

    Each delivery is judged on its own (owners must be accepted customers
    of the same delivery) even when many are passed at once. With ``stage``
    the accepted rows go to the stage tables too, while they are at hand; then
    ``sheets.batches`` must have the ``version`` of each delivery.
    """

    def take(validated: DataFrame, entity: str) -> None:
        land(spark, validated, entity, sheets.batches, layout)
        if stage:
            accepted, _ = split(validated)
            stage_table(spark, layout, entity).append(accepted.join(sheets.batches, "batch_id"))

    customers = R.validate_customers(sheets.distinct_customers()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if "clientes" in entities:
            take(customers, "clientes")
        if "enderecos" in entities:
            addresses = R.validate_delivered_addresses(sheets.addresses, customers).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                take(addresses, "enderecos")
            finally:
                addresses.unpersist()
    finally:
        customers.unpersist()


def landed_before(spark: SparkSession, layout: Layout, entity: str, loads: DataFrame) -> bool:
    """Whether raw has rows of ``loads`` already, from a stopped load or a repair."""
    if not exists(spark, layout.raw(entity)):
        return False
    raw = read_raw(spark, layout, entity, within_dates(loads))
    return not raw.join(loads.select("batch_id"), "batch_id", "left_semi").isEmpty()


def land_new(
    spark: SparkSession, sheets: Sheets, layout: Layout, entities: Sequence[str] = tuple(STAGE_KEYS), stage: bool = False
) -> None:
    """Land the deliveries that no earlier load has finished landing, and give each a version.

    With ``stage`` they are staged at once, unless raw has rows of them already:
    then :func:`stage_new` has to read raw, which may hold more than the sheets give.
    """
    known = finished(spark, layout, "received").select("batch_id")
    new = numbered_deliveries(sheets.batches.join(known, "batch_id", "left_anti"), next_version(spark, layout)).checkpoint()
    if not new.isEmpty():
        finish(new, layout, "received")
    steps = [f"raw_{entity}" for entity in entities]
    fresh = unfinished(spark, layout, steps, "received")
    # A delivery that an earlier load received may be missing from these sheets.
    fresh = fresh.join(sheets.batches.select("batch_id"), "batch_id", "left_semi").select(*fresh.columns).checkpoint()
    if not fresh.isEmpty():
        stage = stage and not any(landed_before(spark, layout, entity, fresh) for entity in entities)
        # Deliveries are landed one after another, so most files of a sheet table hold a few of them.
        near = within(fresh, "batch_id")
        sheets = Sheets(sheets.customers.where(near), sheets.addresses.where(near), sheets.batches)
        ingest(spark, sheets.restricted_to(fresh), layout, entities, stage)
        for step in [*steps, *entities] if stage else steps:
            finish(fresh, layout, step)


def read_raw(spark: SparkSession, layout: Layout, entity: str, where=None) -> DataFrame:
    if not exists(spark, layout.raw(entity)):
        return spark.createDataFrame([], RAW_SCHEMAS[entity])
    return read_partitioned(spark, layout.raw(entity), RAW_SCHEMAS[entity], where)


def read_rejects(spark: SparkSession, layout: Layout, entity: str, where=None) -> DataFrame:
    if not exists(spark, layout.rejects(entity)):
        return spark.createDataFrame([], REJECT_SCHEMAS[entity])
    return read_partitioned(spark, layout.rejects(entity), REJECT_SCHEMAS[entity], where)


def ingest_result(spark: SparkSession, layout: Layout) -> DataFrame:
    """``entity, batch_id, linha, accepted, motivo_rejeicao`` read back from raw and rejects."""
    parts = []
    for entity, name in ENTITY_NAMES.items():
        parts.append(
            read_raw(spark, layout, entity).select(
                F.lit(name).alias("entity"), *ROW_ID, F.lit(True).alias("accepted"),
                F.lit(None).cast("string").alias("motivo_rejeicao"),
            )
        )
        parts.append(
            read_rejects(spark, layout, entity).select(
                F.lit(name).alias("entity"), *ROW_ID, F.lit(False).alias("accepted"), "motivo_rejeicao"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------------- stage


def stage_table(spark: SparkSession, layout: Layout, entity: str, run_ts: dt.datetime = R.DEFAULT_RUN_TS) -> StageTable:
    return StageTable(spark, layout.stage(entity), entity, finished(spark, layout, entity), run_ts)


def stage_new(spark: SparkSession, layout: Layout, entity: str, run_ts: dt.datetime = R.DEFAULT_RUN_TS) -> StageTable:
    """Add the landed deliveries that the stage table lacks, one version each; the first load creates the table.

    Reads only the raw partitions of those deliveries, and none of the table.
    """
    fresh = unfinished(spark, layout, [entity], f"raw_{entity}").checkpoint()
    if not fresh.isEmpty():
        raw = read_raw(spark, layout, entity, within_dates(fresh))
        stage_table(spark, layout, entity).append(raw.join(fresh.select("batch_id", "version"), "batch_id"))
        finish(fresh, layout, entity)
    return stage_table(spark, layout, entity, run_ts)


# --------------------------------------------------------------------- mart


def write_mart(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    """Overwrite the mart folder by state and return it as read back."""
    write_partitioned_table(mart.select(*R.MART_COLUMNS), path, "estado")
    return read_mart(spark, path)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MART_SCHEMA).parquet(path).select(*R.MART_COLUMNS)


def build_mart_from_stage(
    spark: SparkSession,
    layout: Layout,
    run_ts: dt.datetime = R.DEFAULT_RUN_TS,
    as_of: dt.date = R.DEFAULT_AS_OF,
) -> DataFrame:
    """Build the mart from the current state of both stage tables.

    Its two joins both need the current addresses, so these are picked once and kept until the mart is written.
    """
    customers, addresses = (stage_table(spark, layout, entity, run_ts).read() for entity in STAGE_KEYS)
    shown = addresses.select("id_endereco", "id_cliente", "logradouro", "bairro", "cidade", "estado").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The same time in every row, so it need not be kept.
        addresses = shown.withColumn("data_atualizacao", F.lit(run_ts).cast("timestamp"))
        return write_mart(spark, R.build_mart(customers, addresses, run_ts, as_of), layout.mart)
    finally:
        shown.unpersist()


# ---------------------------------------------------------------- full load


def full_load(
    spark: SparkSession,
    sheets: Sheets,
    layout: Layout,
    run_ts: dt.datetime = R.DEFAULT_RUN_TS,
    as_of: dt.date = R.DEFAULT_AS_OF,
) -> DataFrame:
    """Take every delivery that is not loaded yet through raw and stage, rebuild the mart and return it.

    The cost follows the new deliveries, but for the mart, which is built once.
    Any failing step raises and stops the load; the next call goes on there.
    """
    land_new(spark, sheets, layout, stage=True)
    for entity in STAGE_KEYS:
        stage_new(spark, layout, entity, run_ts)
    return build_mart_from_stage(spark, layout, run_ts, as_of)


# ------------------------------------------------------------ second chances


def restore_rejects(spark: SparkSession, layout: Layout, entity: str) -> None:
    """Put the rejects back if a stop left them half rewritten; Spark marks a whole folder by ``_SUCCESS``."""
    copy = layout.rejects_copy(entity)
    if exists(spark, f"{copy}/_SUCCESS") and not exists(spark, f"{layout.rejects(entity)}/_SUCCESS"):
        rows = read_partitioned(spark, copy, REJECT_SCHEMAS[entity])
        write_partitioned_table(rows, layout.rejects(entity), LOAD_DATE.name)


def second_chance(spark: SparkSession, layout: Layout, entity: str, rows: DataFrame) -> DataFrame:
    """Append rejected rows, with their text as it is to be landed, to raw, and return them.

    A row that is in raw already isn't landed again. The rows stay in the
    rejects until :func:`clear_rejects` takes them out, as the last step of a
    job, so that the job finds them again after a stop.
    """
    path = f"{workspace(spark, 'rejects')}/{entity}"
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    landed = read_raw(spark, layout, entity).select(*ROW_ID)
    new = rows.select(*RAW_SCHEMAS[entity].fieldNames()).join(landed, ROW_ID, "left_anti")
    append_partitioned(new.hint("rebalance", LOAD_DATE.name), layout.raw(entity), LOAD_DATE.name)
    return rows


def clear_rejects(spark: SparkSession, layout: Layout, entity: str, rows: DataFrame) -> None:
    """Take ``rows`` out of the rejects. All of these are copied first, so after a stop they are as before."""
    copy = layout.rejects_copy(entity)
    write_partitioned_table(read_rejects(spark, layout, entity), copy, LOAD_DATE.name)
    rest = read_partitioned(spark, copy, REJECT_SCHEMAS[entity]).join(rows.select(*ROW_ID), ROW_ID, "left_anti")
    write_partitioned_table(rest, layout.rejects(entity), LOAD_DATE.name)


def replay_late_addresses(
    spark: SparkSession,
    layout: Layout,
    run_ts: dt.datetime = R.DEFAULT_RUN_TS,
    as_of: dt.date = R.DEFAULT_AS_OF,
) -> DataFrame:
    """Land addresses rejected only because another delivery brought their owner; return the new mart.

    The replayed rows are a further stage version, which belongs to no delivery.
    Without any, raw and stage stay as they are.
    """
    restore_rejects(spark, layout, "enderecos")
    late = read_rejects(spark, layout, "enderecos").where(F.col("motivo_rejeicao") == f"id_cliente: {NO_CUSTOMER}")
    late = flag_parent(late, read_raw(spark, layout, "clientes"), ["id_cliente"], "_found").where("_found").drop("_found")
    late = second_chance(spark, layout, "enderecos", late)
    if not late.isEmpty():
        version = next_version(spark, layout)
        load = spark.createDataFrame([(version, None, run_ts.date())], LOADS_SCHEMA)
        finish(load, layout, "received")
        stage_table(spark, layout, "enderecos").append(late.withColumn("version", F.lit(version)))
        finish(load, layout, "enderecos")
        clear_rejects(spark, layout, "enderecos", late)
    return build_mart_from_stage(spark, layout, run_ts, as_of)


def repair_rejected_customers(spark: SparkSession, layout: Layout) -> DataFrame:
    """Land rejected customers whose faults are slips of format, with the repaired fields listed."""
    restore_rejects(spark, layout, "clientes")
    failing = R.validate_customers(read_rejects(spark, layout, "clientes"))
    fields = {c: fix(F.col(c)) for c, fix in CUSTOMER_REPAIRS.items()}
    named = F.transform("_errors", lambda e: e["campo"])
    fixed = failing.withColumns({f"_{c}": F.when(F.array_contains(named, c), new).otherwise(F.col(c)) for c, new in fields.items()})
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in fields]
    fixed = fixed.withColumn("repaired", F.array_compact(F.array(*changed))).withColumns({c: F.col(f"_{c}") for c in fields})
    passed = R.validate_customers(fixed.drop("_errors", *[f"_{c}" for c in fields])).where(is_valid())
    repaired = second_chance(spark, layout, "clientes", passed.select(*RAW_SCHEMAS["clientes"].fieldNames(), "repaired"))
    if not repaired.isEmpty():
        clear_rejects(spark, layout, "clientes", repaired)
    return repaired
