"""Sharding along a Hilbert curve through the metadata of the documents.

Several metadata columns are quantised to a few bits each and become the
coordinates of a cell. Rows sorted by the cell's place on the Hilbert curve are
near in every column at once, so shards cut from that order hold narrow ranges
of all of them, and readers that filter on any one can skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITS = 5
#: Rows of one cell that a single task puts in order, about.
ROWS_PER_BUCKET = 500_000


def _curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """Per state of the curve and corner of the cube: the place of the corner, and the next state.

    A state is the corner where the curve enters a cube and the axis along
    which it leaves, numbered `entry * dims + axis`.
    """
    corners, mask = 1 << dims, (1 << dims) - 1

    def turned(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & mask

    gray = [i ^ (i >> 1) for i in range(corners)]
    place_of = {g: i for i, g in enumerate(gray)}
    places, states = [], []
    for state in range(corners * dims):
        entry, axis = divmod(state, dims)
        for corner in range(corners):
            i = place_of[turned(corner ^ entry, dims - (axis + 1) % dims)]
            start = 0 if i == 0 else gray[2 * ((i - 1) // 2)]
            odd = i if i % 2 else i - 1
            along = 0 if i == 0 else (odd ^ (odd + 1)).bit_length() - 1
            places.append(i)
            states.append((entry ^ turned(start, axis + 1)) * dims + (axis + along + 1) % dims)
    return places, states


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell given by whole numbers below 2**bits."""
    dims = len(cells)
    places, states = (F.array(*map(F.lit, x)) for x in _curve_steps(dims))

    def step(so_far: Column, bit: Column) -> Column:
        corner = F.lit(0)
        for i, cell in enumerate(cells):
            corner = corner + F.when(cell.cast("int").bitwiseAND(bit) != 0, F.lit(1 << i)).otherwise(F.lit(0))
        at = so_far["state"] * (1 << dims) + corner + 1
        return F.struct(F.element_at(states, at).alias("state"), (so_far["index"] * (1 << dims) + F.element_at(places, at)).alias("index"))

    masks = F.array(*[F.lit(1 << b) for b in reversed(range(bits))])
    return F.aggregate(masks, F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index")), step)["index"]


def share_cells(rows: DataFrame, column: str, bits: int) -> DataFrame:
    """One row per value of a column with its cell: the share of rows with smaller values, quantised."""
    before = Window.orderBy(F.col(column).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum("n").over(before), F.lit(0)) / F.sum("n").over(Window.partitionBy())
    return rows.groupBy(column).agg(F.count("*").alias("n")).select(F.col(column).alias("_value"), F.floor(share * (1 << bits)).alias("_cell"))


def hilbert_shards(rows: DataFrame, categories: list[str], sizes: list[str], tie: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """Cut rows into `shards` runs along the Hilbert curve, with row counts at most one apart.

    `categories` are columns quantised by the order of their values, `sizes`
    are whole numbers quantised by their logarithm, and `tie` orders the rows of
    a cell by a hash. Adds `curve` (place of the cell on the curve), `shard`
    (from 0) and `slot` (place in the shard, gapless from 0) to the input,
    replacing columns so named. Null is a value of its own among categories and
    counts as 0 among sizes. Rows equal in all of `tie` may swap places. An
    empty table gives no rows.

    No task orders more than about one bucket of a cell: places in the total
    order are the sums over earlier cells and buckets plus the place in the bucket.
    """
    given = [c for c in rows.columns if c not in ("curve", "shard", "slot")]
    rows = rows.select(*given)
    cells = []
    for i, column in enumerate(categories):
        table = share_cells(rows, column, bits).withColumnsRenamed({"_value": f"_value{i}", "_cell": f"_cell{i}"})
        rows = rows.join(table, F.col(column).eqNullSafe(F.col(f"_value{i}")))
        cells.append(F.col(f"_cell{i}"))
    for column in sizes:
        steps = F.log2(F.coalesce(F.col(column), F.lit(0)) + 1) * ((1 << bits) / 32)
        cells.append(F.least(F.floor(steps * 2), F.lit((1 << bits) - 1)))
    placed = rows.select(*given, hilbert_index(cells, bits).alias("curve"), F.xxhash64(*tie).alias("_order")).checkpoint()

    n = placed.count()
    buckets = n // ROWS_PER_BUCKET + 1
    bucket = F.floor((F.col("_order") / F.lit(float(2**64)) + 0.5) * buckets)
    placed = placed.withColumn("_bucket", bucket)
    counts = placed.groupBy("curve", "_bucket").agg(F.count("*").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = counts.groupBy("curve").agg(F.sum("n").alias("n")).select(
        "curve", F.coalesce(F.sum("n").over(before.orderBy("curve")), F.lit(0)).alias("_cell_start")
    )
    starts = counts.join(cell_starts, "curve").select(
        "curve", "_bucket",
        (F.col("_cell_start") + F.coalesce(F.sum("n").over(before.partitionBy("curve").orderBy("_bucket")), F.lit(0))).alias("_start"),
    )
    in_bucket = F.row_number().over(Window.partitionBy("curve", "_bucket").orderBy("_order", *tie)) - 1
    place = F.col("_start") + F.col("_in_bucket")
    # The first `longer` shards hold one row more than the others.
    least, longer = divmod(n, shards)
    border = longer * (least + 1)
    in_longer = F.col("_place") < border
    shard = F.when(in_longer, F.floor(F.col("_place") / (least + 1))).otherwise(longer + F.floor((F.col("_place") - border) / max(least, 1)))
    slot = F.when(in_longer, F.col("_place") % (least + 1)).otherwise((F.col("_place") - border) % max(least, 1))
    return (
        placed.withColumn("_in_bucket", in_bucket).join(starts, ["curve", "_bucket"]).withColumn("_place", place)
        .select(*given, "curve", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, cut along language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    placed = hilbert_shards(docs, ["lang", "source"], ["size"], ["doc_id", "text_crc32", "size"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )
