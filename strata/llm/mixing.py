"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but no more
than `max_epochs` times its own size; what a capped source cannot take flows to
the others by weight. Sources are then repeated whole as often as the target
allows, and the rest is filled from their documents in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents of one source that are put in order by a single task, about.
ROWS_PER_BUCKET = 200_000
#: Size of the plan, one row per source, up to which it is sent to every executor.
BROADCAST_BYTES = 10 << 20


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add the column `target` to one row per source with `weight` and `source_size`.

    The water level is the one at which the capped targets add up to the sum of
    all sizes. Sources are visited by the level at which they fill up; the first
    that stays below its cap fixes the level for all that follow. This equals
    clamping and resharing the excess until no target is above its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    before = Window.orderBy(cap / F.col("weight"), "weight", "source_size", "source").rowsBetween(Window.unboundedPreceding, -1)
    room = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("_level", room / weight)
        .withColumn("_open", cap > F.col("weight") * F.col("_level"))
        .withColumn("_water", F.max(F.when(F.col("_open"), F.col("_level"))).over(everything))
        .withColumn("target", F.when(F.col("_open"), F.col("weight") * F.col("_water")).otherwise(cap))
        .drop("_level", "_open", "_water")
    )


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh sources in turn, in the order of their names' code points with null last."""
    at = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (at + 1).cast("int")))


def _sent_whole(plan: DataFrame, source: str) -> Callable[[DataFrame], DataFrame]:
    """A hint to broadcast tables with a row for each source of `plan`, if they are small.

    The rows of a large source then stay where they are. With too many sources for
    that, the join shuffles, and adaptive execution splits large ones.
    """
    size = plan.agg(F.sum(100 + F.coalesce(F.octet_length(source), F.lit(0)))).first()[0] or 0
    return F.broadcast if size <= BROADCAST_BYTES else lambda table: table


def mix_sources(
    docs: DataFrame, source: str = "source", text: str = "text", id_col: str = "doc_id",
    weights: tuple[int, ...] = (1, 2, 3), max_epochs: float = 3.0, seed: int = 0,
) -> DataFrame:
    """How many words the mix takes from every document.

    Returns the input with a struct column `mix` (in place of one so named):
    `size` (words), `source_size`, `target` (words that the mix takes from the
    source) and `taken`. A document is taken whole as often as the target covers
    the source whole; the words still missing come from the source's documents in
    a random order, the last of them in part. The taken words of a source thus
    add up to its rounded target, up to a word for each repeated row at the cut.
    The order depends on the seed, the id and the text only, so reruns agree.

    Null text counts as empty and takes 0 words; null is a source of its own;
    repeated rows share alike; an empty table gives no rows.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text)), 1)
    measured = docs.withColumn("mix", F.struct(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), order.alias("order")))
    rows = measured.select("mix.*").checkpoint()

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    want = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(want / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    plan = (
        source_targets(cyclic_weights(sizes, weights), max_epochs)
        .withColumn("whole", whole)
        .withColumn("rest", want - F.col("whole") * F.col("source_size"))
        .withColumn("buckets", F.ceil(F.col("rows") / ROWS_PER_BUCKET))
        .select(F.col("source").alias("of"), "source_size", "target", "whole", "rest", "buckets")
        .checkpoint()
    )
    whole_plan = _sent_whole(plan, "of")
    # The document at which a source reaches its target: first its bucket by the
    # buckets' sums, then its place among the rows of that bucket alone.
    same_source = F.col("source").eqNullSafe(F.col("of"))
    bucket = F.floor(F.col("order") / F.lit(float(2**63)) * F.col("buckets"))
    dealt = rows.join(whole_plan(plan), same_source).withColumn("bucket", bucket)
    earlier = Window.partitionBy("of").rowsBetween(Window.unboundedPreceding, -1)

    def reaching(sums: DataFrame, by: str) -> DataFrame:
        before = F.coalesce(F.sum("words").over(earlier.orderBy(by)), F.lit(0))
        return sums.withColumn("missing", F.col("rest") - before).where("missing >= 0 and missing < words")

    buckets = reaching(dealt.groupBy("of", "rest", "bucket").agg(F.sum("size").alias("words")), "bucket")
    last = buckets.select(F.col("of").alias("last_of"), F.col("bucket").alias("last_bucket"), F.col("missing").alias("last_rest"))
    in_last = dealt.join(whole_plan(last), F.col("of").eqNullSafe(F.col("last_of")) & (F.col("bucket") == F.col("last_bucket")))
    in_last = in_last.groupBy("of", F.col("last_rest").alias("rest"), "order").agg(F.sum("size").alias("words"), F.count("*").alias("alike"))
    cut = reaching(in_last, "order").select(
        F.col("of").alias("cut_of"), F.col("order").alias("cut"), F.floor(F.col("missing") / F.col("alike")).alias("part")
    )
    plan = plan.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left")
    extra = F.when(F.col("mix.order") < F.col("_plan.cut"), F.col("mix.size")).when(F.col("mix.order") == F.col("_plan.cut"), F.col("_plan.part")).otherwise(F.lit(0))
    plan = plan.select(F.struct("*").alias("_plan"))
    return measured.join(whole_plan(plan), F.col("mix.source").eqNullSafe(F.col("_plan.of"))).withColumn(
        "mix",
        F.struct(
            F.col("mix.size").alias("size"), F.col("_plan.source_size").alias("source_size"), F.col("_plan.target").cast("double").alias("target"),
            (F.col("_plan.whole") * F.col("mix.size") + extra).cast("long").alias("taken"),
        ),
    ).drop("_plan")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The documents of the mix themselves, with the columns of the input.

    A document stands as often as the mix takes it. Where the mix takes a part
    of it, a last row holds that many of its first words, joined by spaces, and
    `n_chars`, if there, is the length of that part.
    """
    size, taken = F.col("mix.size"), F.col("mix.taken")
    copies = F.when(taken > 0, F.ceil(taken / size)).otherwise(F.lit(0)).cast("int")
    part = F.when(F.col("_copy") * size > taken, (taken % size).cast("int"))
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    rows = (
        mix_sources(docs, weights=weights, max_epochs=max_epochs, seed=seed)
        .where(taken > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
        .withColumn("text", F.when(part.isNull(), F.col("text")).otherwise(F.array_join(F.slice(words, F.lit(1), part), " ")))
    )
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(part.isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return rows.select(*docs.columns)


def mixed_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document of `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "mix.*")
