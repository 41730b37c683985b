"""Streaming jobs of the registry.

Sheets arrive as an unbounded stream of rows in any order and any
micro-batch split. Each job checkpoints its progress, and every sink write
is idempotent (rows already landed are skipped by an anti join on the row
identity), so a restarted query neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.validation import annotate, flag_parent, is_valid, reasons, violations
from strata.plans.rules import ADDRESS_RULES, CUSTOMER_RULES, OWNER_FOUND
from strata.plans import registry as R
from strata.operators.dedup import latest_per_key
from strata.plans.versions import record_schema, typed_records
from strata.sources.layers import append_partitioned, exists
from strata.sources.sheets import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, ROW_ID

CUSTOMER_SHEET_SCHEMA = (
    "batch_id bigint, linha bigint, "
    + ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)
)
ADDRESS_SHEET_SCHEMA = (
    "batch_id bigint, linha bigint, "
    + ", ".join(f"{c} string" for c in ADDRESS_COLUMNS)
)


def read_stream(
    spark: SparkSession, folder: str, schema: str, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally matching ``file_glob``) as a stream."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def new_rows(spark: SparkSession, batch: DataFrame, landed_paths: list[str]) -> DataFrame:
    """Rows of a micro-batch not yet landed in any of ``landed_paths``.

    Copies inside the micro-batch are merged first. Where both have load dates,
    landed rows are read only from the first to the last date of the micro-batch.
    """
    rows = batch.dropDuplicates(ROW_ID)
    dated = "data_processamento" in batch.columns
    if dated:
        first, last = batch.agg(F.min("data_processamento"), F.max("data_processamento")).first()
    for path in landed_paths:
        if exists(spark, path):
            landed = spark.read.parquet(path)
            if dated:
                landed = landed.where(F.col("data_processamento").between(F.lit(first), F.lit(last)))
            rows = rows.join(landed.select(*ROW_ID), ROW_ID, "left_anti")
    return rows


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_addresses_stream(
    spark: SparkSession,
    addresses: DataFrame,
    validated_customers: DataFrame,
    batches: DataFrame,
    root: str,
) -> None:
    """Validate streaming address rows and land them in raw, rejects aside.

    ``validated_customers`` (static) decides which owners each delivery
    accepted; it is written once so every micro-batch joins a stored table.
    """
    keys_path = f"{root}/accepted_customers"
    if not exists(spark, f"{keys_path}/_SUCCESS"):  # a restart goes on with the stored owners
        R.accepted_keys(validated_customers).distinct().write.mode("overwrite").parquet(keys_path)
    raw_path, rej_path = f"{root}/raw/enderecos", f"{root}/rejects/enderecos"

    def land(batch: DataFrame, epoch: int) -> None:
        keys = spark.read.parquet(keys_path)
        rows = new_rows(spark, R.stamp_load_date(batch, batches), [raw_path, rej_path])
        flagged = flag_parent(rows, keys, ["batch_id", "id_cliente"], OWNER_FOUND)
        v = annotate(flagged, ADDRESS_RULES).drop(OWNER_FOUND).persist()
        try:
            acc = v.where(is_valid()).drop("_errors")
            rej = v.where(~is_valid()).withColumn("motivo_rejeicao", reasons()).drop("_errors")
            for df, path in ((acc, raw_path), (rej, rej_path)):
                append_partitioned(df, path, "data_processamento")
        finally:
            v.unpersist()

    _run(addresses.writeStream.foreachBatch(land), f"{root}/_checkpoints/ingest_addresses")


def current_customers_stream(spark: SparkSession, customers: DataFrame, batches: DataFrame, root: str) -> None:
    """Keep the latest accepted record per customer from a stream of rows.

    Each micro-batch appends its latest record of every customer that it
    brings; :func:`read_current_customers` ranks them. So the state is the same
    for any order of arrival, a repeated micro-batch changes nothing, and the
    cost of one follows its own rows.
    """

    def append(batch: DataFrame, epoch: int) -> None:
        accepted = annotate(batch, CUSTOMER_RULES).where(is_valid()).drop("_errors")
        typed = typed_records(R.stamp_load_date(accepted, batches), "clientes").withColumn("version", F.lit(epoch))
        latest = latest_per_key(typed, ["id_cliente"], R.record_order())
        append_partitioned(latest.select(*record_schema("clientes").fieldNames()), f"{root}/stage/clientes", "data_processamento")

    _run(customers.writeStream.foreachBatch(append), f"{root}/_checkpoints/current_customers")


def read_current_customers(spark: SparkSession, root: str) -> DataFrame:
    """The latest record of every customer among those that :func:`current_customers_stream` has stored."""
    records = spark.read.schema(record_schema("clientes")).parquet(f"{root}/stage/clientes")
    return latest_per_key(records, ["id_cliente"], R.record_order()).select(*[c for c in R.STAGE_CUSTOMER_COLUMNS if c != "data_atualizacao"])


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The failure counts that :func:`reject_counts_stream` keeps."""
    return spark.read.parquet(path).where("n > 0").select("entity", "batch_id", "campo", "motivo", "n")


def reject_counts_stream(
    spark: SparkSession, customers: DataFrame, addresses: DataFrame, root: str
) -> str:
    """Running failure counts per (entity, batch, field, reason) from two row streams.

    Each stream lands its new rows; after every micro-batch the counts of
    the deliveries it touched are recomputed from the landed rows of both
    sheets and replace those deliveries' count partitions. An address's
    owner check depends on customers of the same delivery, so a late
    customer row correctly changes that delivery's address counts. Returns the
    folder of the counts, for :func:`read_counts`.
    """
    cust_path, addr_path = f"{root}/landed/clientes", f"{root}/landed/enderecos"
    counts_path = f"{root}/counts"

    def recount(ids: list[int]) -> None:
        if not ids:
            return
        c = (spark.read.parquet(cust_path).where(F.col("batch_id").isin(ids))
             if exists(spark, cust_path) else spark.createDataFrame([], CUSTOMER_SHEET_SCHEMA))
        a = (spark.read.parquet(addr_path).where(F.col("batch_id").isin(ids))
             if exists(spark, addr_path) else spark.createDataFrame([], ADDRESS_SHEET_SCHEMA))
        vc = R.validate_customers(c)
        va = R.validate_addresses(a, vc)
        rows = violations(vc, ROW_ID).withColumn("entity", F.lit("cliente")).unionByName(
            violations(va.select(*ROW_ID, "_errors"), ROW_ID).withColumn("entity", F.lit("endereco"))
        )
        counts = rows.groupBy("entity", "batch_id", "campo", "motivo").agg(F.count(F.lit(1)).alias("n"))
        # A row without failures per delivery replaces its old counts when none is left.
        none_left = spark.createDataFrame([(i, 0) for i in ids], "batch_id bigint, n bigint")
        counts = counts.unionByName(none_left, allowMissingColumns=True)
        (
            counts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(counts_path)
        )

    def lander(path: str):
        def land(batch: DataFrame, epoch: int) -> None:
            rows = new_rows(spark, batch, [path]).persist()
            try:
                rows.write.mode("append").parquet(path)
            finally:
                rows.unpersist()
            # A replayed micro-batch may find its rows landed but not yet counted.
            recount([r.batch_id for r in batch.select("batch_id").distinct().collect()])

        return land

    _run(customers.writeStream.foreachBatch(lander(cust_path)), f"{root}/_checkpoints/counts_clientes")
    _run(addresses.writeStream.foreachBatch(lander(addr_path)), f"{root}/_checkpoints/counts_enderecos")
    return counts_path
