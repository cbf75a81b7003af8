"""Mix sources to target weights.

Every source is put in a random order that depends on its documents alone, and
is read from the start until its budget of words is spent; a budget beyond the
source's own size starts further passes over it. The order is cut into blocks
of similar size. Running totals of the blocks show in which one a budget ends,
and only that block has to be sorted to find the document at the border. All
others lie before or after it, so the documents themselves never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.native_text import count_words
from tripledger.llm.storage import stored

#: Words that one block of a source's random order holds, about.
BLOCK_WORDS = 1_000_000

#: Most passes over a source.
MAX_EPOCHS = 3


def cycled_weights(rank: Column) -> Column:
    """Weights 5, 2, 1, repeating, for sources numbered from 1."""
    return F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), F.pmod(rank - 1, F.lit(3)).cast("int") + 1)


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the words of all sources by weight: adds ``target`` and the whole number ``budget``.

    ``sizes`` has ``source``, ``source_size`` and ``weight``. No target exceeds
    ``max_epochs`` times its source; what is cut off goes to the others by
    weight. Sources fill up in the order of their size per weight, so with the
    sources in that order, the first ones are full and the rest share what is
    left; running sums find the border without repeated rounds.
    """
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    df = sizes.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    df = df.withColumn("total", F.sum("source_size").over(everything)).withColumn(
        "left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))).withColumn(
        "weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    df = df.withColumn("level", F.col("left") / F.col("weight_left"))
    df = df.withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(level["level"] * F.col("weight"))
    return df.select("source", "source_size", target.alias("target")).withColumn(
        "budget", F.least(F.round("target").cast("long"), F.col("source_size") * max_epochs))


def mix(docs: DataFrame, source: str = "source", text: str = "text", carry: list[str] | None = None,
        max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``row`` (a struct of the ``carry`` columns, by default all),
    ``size``, ``source_size``, ``target`` and ``taken``: whole passes over the
    document plus, in the last pass, all of it, none of it or, for the one
    document at the border, its first words. Documents without a source form
    the last source. Repeated rows are taken one by one; equal rows may swap
    places. The same table gives the same mix every time.
    """
    carry = docs.columns if carry is None else carry
    sized = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(source).cast("string").alias("source"),
        count_words(F.col(text)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(17), *[F.col(f"`{c}`") for c in carry]), 1).alias("key"),
        F.monotonically_increasing_id().alias("tie")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sizes.withColumn("weight", cycled_weights(
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    targets = stored(source_targets(ranked, max_epochs).select(
        F.col("source").alias("target_source"), "source_size", "target",
        F.expr("coalesce(budget div nullif(source_size, 0), 0)").alias("passes"),
        F.expr("coalesce(budget % nullif(source_size, 0), 0)").alias("rest"),
        F.ceil(F.col("source_size") / BLOCK_WORDS).alias("blocks")), "mix-targets")
    cuts = stored(targets.join(
        _borders(sized, targets), F.col("target_source").eqNullSafe(F.col("border_source")), "left"), "mix-cuts")

    place = F.struct("key", "size", "tie")
    last_pass = F.when(place < F.col("border"), F.col("size")).when(place == F.col("border"), F.col("part")).otherwise(0)
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "row", "size", "source_size", "target", (F.col("passes") * F.col("size") + last_pass).alias("taken"))


def _borders(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For every source with words, the document in which its last pass ends and the words taken of it."""
    # The upper bits of the key name the block, so blocks follow each other in the order of the keys.
    block = F.floor(F.shiftright("key", 31) / F.lit(2.0**32) * F.col("blocks"))
    placed = sized.where("size > 0").select("source", "key", "size", "tie").join(
        targets, F.col("source").eqNullSafe(F.col("target_source"))).withColumn("block", block)
    in_order = Window.partitionBy("source").orderBy("block")
    ends = placed.groupBy("source", "rest", "block").agg(F.sum("size").alias("block_size")).withColumn(
        "start", F.sum("block_size").over(in_order) - F.col("block_size")).where(
        "start <= rest AND rest < start + block_size")
    ends = stored(ends.select(F.col("source").alias("end_source"), F.col("block").alias("end_block"), "start"), "mix-ends")

    inside = Window.partitionBy("source").orderBy("key", "size", "tie")
    return placed.join(
        ends, F.col("source").eqNullSafe(F.col("end_source")) & (F.col("block") == F.col("end_block"))).withColumn(
        "before", F.col("start") + F.sum("size").over(inside) - F.col("size")).where(
        "before <= rest AND rest < before + size").select(
        F.col("source").alias("border_source"), F.struct("key", "size", "tie").alias("border"), (F.col("rest") - F.col("before")).alias("part"))
