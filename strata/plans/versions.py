"""Stage tables, kept as a log of the records that each load brought.

A load appends the latest record of every key that it brings, and nothing else:
what is stored already is neither read nor written again. The state after any
load is the best record of each key among those of all loads up to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedup import latest_per_key
from strata.plans import registry as R
from strata.sources.layers import append_partitioned, workspace
from strata.sources.sheets import Sheets

LOAD_DATE = "data_processamento"

STAGE_KEYS = {"clientes": "id_cliente", "enderecos": "id_endereco"}
STAGE_COLUMNS = {"clientes": R.STAGE_CUSTOMER_COLUMNS, "enderecos": R.STAGE_ADDRESS_COLUMNS}
LOADS_SCHEMA = "version bigint, batch_id bigint, data_processamento date"

STAGE_TYPES = {
    "id_cliente": T.IntegerType(), "id_endereco": T.IntegerType(), "data_nascimento": T.DateType(), "data_evento": T.TimestampType(),
    "batch_id": T.LongType(), "linha": T.LongType(), LOAD_DATE: T.DateType(), "data_atualizacao": T.TimestampType(),
}


def record_schema(entity: str) -> T.StructType:
    """The stored columns: those of the stage table and the version, without the update time."""
    names = [c for c in STAGE_COLUMNS[entity] if c != "data_atualizacao"]
    return T.StructType([T.StructField(c, STAGE_TYPES.get(c, T.StringType())) for c in names] + [T.StructField("version", T.LongType())])


def typed_records(raw: DataFrame, entity: str) -> DataFrame:
    """Accepted rows with stage types, without those that lack a key."""
    if entity == "clientes":
        return R.cast_customers(raw).dropna(subset=["id_cliente"])
    return R.cast_addresses(raw).dropna(subset=["id_endereco", "id_cliente"])


def running_total(rows: DataFrame, value: Column, name: str, part: str, order: str) -> DataFrame:
    """Add the sum of ``value`` over each row and all before it, by ``part`` and then ``order``.

    Parts are added up first: a window holds the rows of one part, or one row
    per part.
    """
    valued = rows.withColumn(name, value)
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = valued.groupBy(part).agg(F.sum(name).alias("_part"))
    parts = parts.select(part, F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return valued.join(parts, part).withColumn(name, F.col("_before") + F.sum(name).over(so_far)).drop("_before")


def numbered_deliveries(batches: DataFrame, first: int = 0) -> DataFrame:
    """``version``, the place in load order counted from ``first``, with ``batch_id`` and load date."""
    numbered = running_total(batches.select("batch_id", LOAD_DATE), F.lit(1), "version", LOAD_DATE, "batch_id")
    return numbered.select((F.col("version") - 1 + first).cast("bigint").alias("version"), "batch_id", LOAD_DATE)


def changes(records: DataFrame, keys: list[str]) -> DataFrame:
    """The records that became current, from typed records with their ``version``.

    ``replaced_in`` is the version in which the next one took over (NULL for the
    current record), ``is_new`` marks the first record of a key. A record that
    ranks below one of an earlier delivery never becomes current.
    """
    rank = F.struct("data_evento", LOAD_DATE, "batch_id", "linha")
    by_version = Window.partitionBy(*keys).orderBy("version")
    highest = F.max(rank).over(by_version.rowsBetween(Window.unboundedPreceding, -1))
    best = latest_per_key(records, [*keys, "version"], R.record_order()).withColumn("_highest", highest)
    current = best.where(F.col("_highest").isNull() | (rank > F.col("_highest")))
    return current.withColumns(
        {"is_new": F.col("_highest").isNull(), "replaced_in": F.lead("version").over(by_version)}
    ).drop("_highest")


class StageTable:
    """The stage table of ``clientes`` or ``enderecos``, and every earlier version of it.

    ``loads`` lists the finished loads (version, delivery, load date); records
    of others are not read. Records of one load may be stored twice, after a
    restart, without any effect. With ``replace`` a later load's record wins
    even if it is older, as in a plain upsert.
    """

    def __init__(self, spark: SparkSession, path: str, entity: str, loads: DataFrame, run_ts: dt.datetime = R.DEFAULT_RUN_TS, replace: bool = False):
        self.spark, self.path, self.entity, self.loads, self.run_ts = spark, path, entity, loads, run_ts
        self.key, self.columns = STAGE_KEYS[entity], STAGE_COLUMNS[entity]
        self.order = [F.col("version").desc()] * replace + R.record_order()

    def append(self, raw: DataFrame) -> None:
        """Store the latest record of each key and delivery in accepted rows that carry the ``version`` of their load.

        Rows of a delivery share a task, so that they make one file. Rows that
        were validated just before are dealt like this already and don't move.
        """
        records = typed_records(raw, self.entity).repartition("batch_id")
        # The key comes first, since sorting by it tells most rows of a delivery apart.
        latest = latest_per_key(records, [self.key, "batch_id", LOAD_DATE, "version"], R.record_order())
        append_partitioned(latest.select(*record_schema(self.entity).fieldNames()), self.path, LOAD_DATE)

    def records(self) -> DataFrame:
        """All stored records of finished loads."""
        stored = self.spark.read.schema(record_schema(self.entity)).parquet(self.path)
        return stored.join(self.loads.select("version"), "version", "left_semi")

    def read(self, version: int | None = None) -> DataFrame:
        """The table after the load ``version``, or after the last; an unknown version is an error."""
        records = self.records()
        if version is not None:
            if self.loads.where(F.col("version") == version).isEmpty():
                raise ValueError(f"{self.path} has no version {version}")
            records = records.where(F.col("version") <= version)
        # No stored key is NULL. Saying so lets joins of the table with others share one scan.
        latest = latest_per_key(records.where(F.col(self.key).isNotNull()), [self.key], self.order)
        return latest.withColumn("data_atualizacao", F.lit(self.run_ts).cast("timestamp")).select(*self.columns)

    def changes(self) -> DataFrame:
        """The records that became current, each with the version that replaced it; stored, since reports read them repeatedly."""
        path = f"{workspace(self.spark, 'changes')}/{self.entity}"
        changes(self.records(), [self.key]).write.parquet(path)
        return self.spark.read.parquet(path)

    def history(self) -> DataFrame:
        """Inserted, rewritten and total rows of every version."""
        new = self.records().groupBy(self.key).agg(F.min("version").alias("version"))
        new = new.groupBy("version").agg(F.count(F.lit(1)).alias("rows_inserted"))
        counted = self.loads.join(new, "version", "left").fillna(0, subset=["rows_inserted"])
        counted = counted.withColumn("_thousand", F.floor(F.col("version") / 1000))
        return running_total(counted, F.col("rows_inserted"), "rows_total", "_thousand", "version").select(
            "version", "batch_id", LOAD_DATE, "rows_inserted",
            (F.col("rows_total") - F.col("rows_inserted")).alias("rows_updated"), "rows_total",
        )


def stage_deliveries(spark: SparkSession, sheets: Sheets, entity: str) -> StageTable:
    """A new stage table with a version for each delivery, straight from the sheets."""
    flow = R.Flow(sheets)
    raw = flow.raw_customers() if entity == "clientes" else flow.raw_addresses()
    loads = numbered_deliveries(sheets.batches)
    table = StageTable(spark, f"{workspace(spark, 'stage')}/{entity}", entity, loads)
    table.append(raw.join(loads.select("batch_id", "version"), "batch_id"))
    return table
