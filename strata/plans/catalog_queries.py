"""Catalog publication of the layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import jobs as J
from strata.plans.load_queries import _layout
from strata.plans.mart_queries import MART_TABLE
from strata.plans.stage_queries import SPLIT_DATE
from strata.plans.versions import StageTable
from strata.sources import catalog as C
from strata.sources.layers import workspace
from strata.sources.sheets import Sheets

DATABASE = "clientes"


def _mart_folder(spark: SparkSession, data_dir: str) -> str:
    path = f"{workspace(spark, 'mart')}/analytics_clientes"
    J.write_mart(spark, J.MartFlow(spark, Sheets.read(spark, data_dir)).mart(), path)
    return path


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the written mart as ``clientes.analytics_clientes``; list its columns."""
    path = _mart_folder(spark, data_dir)
    C.register_table(spark, MART_TABLE, path)
    C.register_table(spark, MART_TABLE, path)
    return C.describe_table(spark, MART_TABLE)


def catalog_recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per state partition of the mart table after recovering its partitions."""
    path = _mart_folder(spark, data_dir)
    C.register_table(spark, MART_TABLE, path)
    C.recover_partitions(spark, MART_TABLE)
    # Stored at once, since a later build can point the table elsewhere.
    counts = f"{workspace(spark, 'catalog')}/partition_rows"
    spark.table(MART_TABLE).groupBy("estado").agg(F.count(F.lit(1)).alias("rows")).write.parquet(counts)
    return spark.read.parquet(counts)


def current_state_sql(table: StageTable, layout: J.Layout) -> str:
    """The current state of a stage table as a query over its stored records."""
    columns = ", ".join(c for c in table.columns if c != "data_atualizacao")
    return f"""
        SELECT {columns}, TIMESTAMP '{table.run_ts}' AS data_atualizacao
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY {table.key}
                ORDER BY data_evento DESC NULLS LAST, data_processamento DESC NULLS LAST, batch_id DESC, linha DESC
            ) AS place
            FROM parquet.`{table.path}`
            WHERE version IN (SELECT version FROM parquet.`{layout.loads}` WHERE step = '{table.entity}')
        )
        WHERE place = 1"""


def register_layers(spark: SparkSession, layout: J.Layout) -> list[str]:
    """Register raw, stage and mart of a loaded registry in the catalog; a stage table is a view of its current state."""
    raw, stage = ([f"{DATABASE}.{layer}_{entity}" for entity in J.STAGE_KEYS] for layer in ("raw", "stage"))
    for name, entity in zip(raw, J.STAGE_KEYS, strict=True):
        C.register_table(spark, name, layout.raw(entity), schema=J.RAW_SCHEMAS[entity], partition_by=["data_processamento"])
        C.recover_partitions(spark, name)
    for name, entity in zip(stage, J.STAGE_KEYS, strict=True):
        C.register_view(spark, name, current_state_sql(J.stage_table(spark, layout, entity), layout))
    C.register_table(spark, MART_TABLE, layout.mart)
    C.recover_partitions(spark, MART_TABLE)
    return [*raw, *stage, MART_TABLE]


def catalog_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and partition columns of every layer table after a full load."""
    layout = _layout(spark, "catalog")
    J.full_load(spark, Sheets.read(spark, data_dir), layout)
    described = [
        C.describe_table(spark, t).select(F.lit(t.split(".")[1]).alias("table_name"), "col_name", "data_type", "is_partition")
        for t in register_layers(spark, layout)
    ]
    return reduce(DataFrame.unionByName, described)


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the mart of the earlier deliveries, rebuild it over all, and align the catalog table with it.

    Returns one row per added, changed or removed column or partition.
    """
    sheets = Sheets.read(spark, data_dir)
    early = sheets.batches.where(F.col("data_processamento") < F.lit(SPLIT_DATE))
    path = f"{workspace(spark, 'mart')}/analytics_clientes"
    f = J.StoredFlow(spark, sheets)
    J.write_mart(spark, f.restricted_to(early).mart(), path)
    C.register_table(spark, MART_TABLE, path)
    C.recover_partitions(spark, MART_TABLE)
    J.write_mart(spark, f.mart(), path)
    return C.refresh_table(spark, MART_TABLE, path)
