"""Publishing layer folders as catalog tables with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.layers import exists


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(table)}").where(
        F.col("col_name") == "Location"
    ).collect()
    return rows[0].data_type if rows else None


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    partition_by: list[str] | None = None,
    schema: T.StructType | None = None,
) -> None:
    """Create the database and an external Parquet table over ``path`` if absent.

    The schema is taken from the files unless given. Running again with the
    same location changes nothing; a table that points elsewhere is
    re-pointed, since the folder it named was replaced by a new build.
    """
    db = table.split(".")[0] if "." in table else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(db)}")
    if spark.catalog.tableExists(table):
        loc = table_location(spark, table)
        if loc is not None and loc.rstrip("/").split(":", 1)[-1] == path.rstrip("/").split(":", 1)[-1]:
            return
        spark.sql(f"DROP TABLE {_q(table)}")
    cols = ""
    if schema is not None:
        cols = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
    parts = ""
    if partition_by:
        parts = "PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_q(table)} {cols} USING PARQUET {parts} LOCATION '{path}'"
    )


def register_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a catalog view, and its database if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(view.split('.')[0])}")
    spark.sql(f"CREATE OR REPLACE VIEW {_q(view)} AS {query}")


def recover_partitions(spark: SparkSession, table: str, drop_missing: bool = True) -> None:
    """Register every partition folder found under the table's location; take out those without a folder if asked to."""
    spark.sql(f"MSCK REPAIR TABLE {_q(table)} {'SYNC' if drop_missing else 'ADD'} PARTITIONS")


def refresh_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Align a catalog table with the files in its folder, and return what differed.

    One row per added, changed or removed column or partition. Added columns,
    changed types and added partitions are applied. Removed ones are only
    reported: their columns stay and read as NULL, their partitions have no rows.
    """
    before = {c.name: c.dataType for c in spark.catalog.listColumns(table)}
    known = set(partition_values(spark, table))
    keys = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    files = {f.name: f.dataType.simpleString() for f in spark.read.option("mergeSchema", True).parquet(path).schema.fields}
    added = {c: t for c, t in files.items() if c not in before}
    changed = {c: t for c, t in files.items() if c in before and before[c] != t}
    if changed:
        # Spark can't change a type in place; the definition of an external table is replaced, its files stay.
        types = before | files
        schema = ", ".join(f"`{c}` {types[c]}" for c in [*[c for c in types if c not in keys], *keys])
        spark.sql(f"DROP TABLE {_q(table)}")
        register_table(spark, table, path, partition_by=keys, schema=T.StructType.fromDDL(schema))
    elif added:
        spark.sql(f"ALTER TABLE {_q(table)} ADD COLUMNS ({', '.join(f'`{c}` {t}' for c, t in added.items())})")
    if keys:
        recover_partitions(spark, table, drop_missing=False)
    spark.catalog.refreshTable(table)
    rows = [("column", c, "added", None, t) for c, t in added.items()]
    rows += [("column", c, "changed", before[c], t) for c, t in changed.items()]
    rows += [("column", c, "removed", t, None) for c, t in before.items() if c not in files]
    rows += [("partition", p, "added", None, None) for p in sorted(set(partition_values(spark, table)) - known)]
    rows += [("partition", p, "removed", None, None) for p in sorted(known) if not exists(spark, f"{path}/{p}")]
    return spark.createDataFrame(rows, "kind string, name string, change string, old_type string, new_type string")


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """``position, col_name, data_type, is_partition`` of a catalog table."""
    cols = spark.catalog.listColumns(table)
    rows = [
        (i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)
    ]
    return spark.createDataFrame(
        rows, "position bigint, col_name string, data_type string, is_partition boolean"
    )


def partition_values(spark: SparkSession, table: str) -> list[str]:
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {_q(table)}").collect()]
